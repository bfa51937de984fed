"""Logistic regression fraud classifier trained on analyst review labels.

Features are hashed, so there is no vocabulary to collect, and unseen or missing values need no
special handling. Reviews over-represent fraud, so the probabilities rank payments well but
overestimate the true rate.
"""

import math
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    format_string,
    log,
    log1p,
    tanh,
    try_divide,
    when,
)

from txnlens.functions.rules import is_high_value
from txnlens.functions.text import normalize_text
from txnlens.functions.times import utc_hour
from txnlens.models.features import amount_band, is_held_out, with_user_history
from txnlens.operators.ledger import labels
from txnlens.session import cached, run_concurrently
from txnlens.sources import tables
from txnlens.workspace import materialize, new_output_path

HASHED_FEATURES = 2**12
TRAINING_ROWS_PER_TASK = 250_000


def stateless_features() -> dict[str, Column]:
    """Return the features that depend only on the payment's amount, category and location."""
    return {
        "f_band": amount_band().cast("string"),
        "f_high_value": is_high_value(),
        "f_category": normalize_text("merchant_category"),
        "f_location": normalize_text("location"),
    }


def behaviour_features() -> dict[str, Column]:
    """Return ``stateless_features`` plus time-of-day and user history features; see ``with_user_history``."""
    is_rapid_repeat = col("minutes_since_previous") <= 10
    return stateless_features() | {
        "f_day_part": floor(utc_hour("timestamp") / 6).cast("string"),
        "f_travel": format_string("%s/%s/%s", "away", "moved", is_rapid_repeat),
        "f_pause": log1p("minutes_since_previous") / 10,
        "f_experience": log1p("past_count") / 10,
        "f_jump": tanh(log("times_usual") / 4),
    }


def train(labelled: DataFrame, features: Mapping[str, Column]) -> PipelineModel:
    """Fit a model to payments with a ``txn_id`` and a boolean ``label``."""
    target = col("label").cast("double").alias("target")
    # Add one featureless example per class as a prior, so the fit is defined even without labels.
    prior = labelled.sparkSession.range(2).select(
        col("id").cast("double").alias("target")
    )
    feature_rows = labelled.withColumns(dict(features)).select(
        "txn_id", target, *features
    )
    with cached(feature_rows.unionByName(prior, allowMissingColumns=True)) as examples:
        row_count = examples.count()
        partitioned = examples.repartition(
            math.ceil(row_count / TRAINING_ROWS_PER_TASK), "txn_id"
        )
        hasher = FeatureHasher(
            numFeatures=HASHED_FEATURES, inputCols=list(features), outputCol="features"
        )
        regression = LogisticRegression(
            labelCol="target", regParam=2 / row_count, standardization=False, tol=1e-4
        )
        return Pipeline(stages=[hasher, regression]).fit(
            partitioned.sortWithinPartitions("txn_id", "target")
        )


def predict(
    model: PipelineModel, payments: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add ``fraud_probability`` to a batch or streaming DataFrame."""
    scored = model.transform(payments.withColumns(dict(features)))
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("fraud_probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating ``fraud_probability`` against ``label``, ignoring unlabelled rows."""
    labelled = predictions.filter(col("label").isNotNull()).withColumn(
        "target", col("label").cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="target"
    ).evaluate(labelled)
    predicted_fraud = col("fraud_probability") >= 0.5
    true_positives = count_if(predicted_fraud & col("label"))
    return labelled.agg(
        count("*").alias("labelled_count"),
        count_if("label").alias("fraud_count"),
        when(F.min("label") != F.max("label"), roc_auc).alias("roc_auc"),
        avg((col("fraud_probability") - col("target")) ** 2).alias("brier_score"),
        try_divide(true_positives, count_if(predicted_fraud)).alias("precision"),
        try_divide(true_positives, count_if("label")).alias("recall"),
    )


def train_and_score(
    history: DataFrame, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Train on all but the last week of arrivals, and score that week.

    Saves the model to ``output_dir/model`` and its holdout metrics to ``output_dir/quality``.
    """
    enriched = (
        with_user_history(history)
        .withColumn("held_out", is_held_out(history))
        .join(labels(reviews), "txn_id", "left")
    )
    dataset = materialize(
        enriched.filter(col("held_out") | col("label").isNotNull()), "features"
    )
    features = behaviour_features()
    model = train(dataset.filter(~col("held_out")), features)
    predictions = predict(model, dataset.filter("held_out"), features).select(
        "txn_id", "label", "fraud_probability"
    )
    run_concurrently(
        history.sparkSession,
        lambda: model.save(f"{output_dir}/model"),
        lambda: quality(predictions).write.json(f"{output_dir}/quality"),
    )
    return predictions


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the reviewed archive, and score its latest week."""
    history = tables.history(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    return train_and_score(history, reviews, new_output_path(spark, "classifier"))
