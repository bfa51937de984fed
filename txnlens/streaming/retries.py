"""Streaming deduplication of producer retries, so that messages are not scored twice."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, TimestampType

from txnlens import schemas
from txnlens.functions.times import timestamp_literal, micros, micros_between
from txnlens.operators.ledger import latest_time
from txnlens.operators.timeline import Timeline, greatest
from txnlens.session import run_concurrently
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.topics import RECEIPT_ORDER, replay
from txnlens.streaming.runner import (
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    CheckpointedState,
    Sink,
    await_completion,
    start_foreach_batch,
)
from txnlens.workspace import new_output_path

SEEN_MESSAGE = schemas.record(digest=BinaryType(), received_at=TimestampType())


def start_deduplication(
    messages: DataFrame,
    kept: Sink,
    checkpoint: str,
    within: timedelta = timedelta(minutes=10),
    trigger: timedelta | None = LIVE_TRIGGER,
) -> StreamingQuery:
    """Write each message to ``kept`` unless an identical payload arrived at most ``within`` earlier.

    Unlike ``dropDuplicatesWithinWatermark``, each dropped duplicate extends the deduplication window.
    The state holds one SHA-256 digest per distinct payload seen in that window. Messages must arrive
    in ``received_at`` order.
    """
    digest_state = CheckpointedState(
        messages.sparkSession, checkpoint, "recent", SEEN_MESSAGE
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.keep(
            batch.rows.withColumn("digest", unhex(sha2("value", 256)))
        )
        cutoff = timestamp_literal(latest_time(batch_df, "received_at") - within)
        combined_df = batch_df.filter(col("digest").isNotNull()).unionByName(
            digest_state.before(batch), allowMissingColumns=True
        )
        digest_timeline = Timeline.of(combined_df, ["digest"], RECEIPT_ORDER)
        with_previous_df = digest_timeline.before(
            combined_df, twin=greatest(col("received_at"))
        )
        is_first = coalesce(
            micros_between("twin", "received_at") > micros(within), lit(True)
        )
        deduplicated_df = with_previous_df.filter(
            col("txn_id").isNotNull() & is_first
        ).select(batch_df.columns)
        unexpired_by_digest = combined_df.filter(col("received_at") >= cutoff).groupBy(
            "digest"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: kept.write(
                deduplicated_df.union(batch_df.filter(col("digest").isNull())).drop(
                    "digest"
                ),
                batch.token,
            ),
            lambda: digest_state.leave(
                batch,
                unexpired_by_digest.agg(F.max("received_at").alias("received_at")),
            ),
        )

    return start_foreach_batch(messages, process_batch, checkpoint, trigger)


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored topic and return the ID, arrival time and payload size of each remaining message."""
    output_dir = new_output_path(spark, "deduplicated")
    output_table = AppendTable(spark, f"{output_dir}/messages", schemas.MESSAGE)
    stream_df = replay(tables.messages(spark, data_dir), RECEIPT_ORDER)
    await_completion(
        start_deduplication(
            stream_df,
            output_table,
            f"{output_dir}/checkpoint",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return output_table.read().select(
        "txn_id", "received_at", length("value").alias("value_bytes")
    )
