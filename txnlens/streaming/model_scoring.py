"""Streaming model inference that predicts a fraud probability for each valid message."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType

from txnlens import schemas
from txnlens.models.classifier import stateless_features, predict, train
from txnlens.operators.ledger import deduplicate_payments, labels
from txnlens.operators.messages import select_accepted, decode
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.topics import replay
from txnlens.streaming.runner import (
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Sink,
    await_completion,
    start_writing,
)
from txnlens.workspace import new_output_path

MODEL_SCORE = schemas.record(
    txn_id=LongType(),
    user_id=LongType(),
    amount=DoubleType(),
    fraud_probability=DoubleType(),
)


def train_message_model(
    history: DataFrame, reviews: DataFrame, model_path: str
) -> None:
    """Train and save a model using only stateless features: amount, merchant category and location."""
    payments = deduplicate_payments(
        history.select("txn_id", "amount", "merchant_category", "location")
    )
    train(payments.join(labels(reviews), "txn_id"), stateless_features()).save(
        model_path
    )


def start_model_scoring(
    messages: DataFrame,
    model_path: str,
    sink: Sink,
    checkpoint: str,
    trigger: timedelta | None = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a query that scores each valid message with a model saved by ``train_message_model``."""
    scored_df = predict(
        PipelineModel.load(model_path),
        select_accepted(decode(messages)),
        stateless_features(),
    )
    return start_writing(scored_df.select(MODEL_SCORE.names), sink, checkpoint, trigger)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed historical payments, then score the stored topic with the saved model."""
    output_dir = new_output_path(spark, "model-scoring")
    train_message_model(
        tables.history(spark, data_dir),
        tables.reviews(spark, data_dir),
        f"{output_dir}/model",
    )
    scores_table = AppendTable(spark, f"{output_dir}/scores", MODEL_SCORE)
    stream_df = replay(tables.messages(spark, data_dir), ARRIVAL_ORDER)
    await_completion(
        start_model_scoring(
            stream_df,
            f"{output_dir}/model",
            scores_table,
            f"{output_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return scores_table.read()
