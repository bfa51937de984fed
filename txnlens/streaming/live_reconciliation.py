"""Streaming reconciliation that incrementally handles late and duplicate ledger rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    max_by,
    percentile_approx,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, TimestampType

from txnlens import schemas
from txnlens.functions.rules import is_flagged
from txnlens.functions.times import (
    REPORT_WINDOW,
    micros_to_datetime,
    timestamp_literal,
    window_start,
)
from txnlens.operators.joins import Lookup
from txnlens.plans.reconciliation import COUNTS, summed, with_percentages
from txnlens.sources import tables
from txnlens.sources.commits import DELETED, UpsertTable
from txnlens.sources.topics import LANDING_ORDER, Replay
from txnlens.streaming.live_tables import LiveTable
from txnlens.streaming.range_log import RangePartitionedTable
from txnlens.streaming.runner import (
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    await_completion,
    start_foreach_batch,
)
from txnlens.workspace import new_output_path

LANDING = schemas.record(
    txn_id=LongType(),
    landed_at=TimestampType(),
    window_start=TimestampType(),
    flagged=BooleanType(),
)


def _corrections(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return count deltas that retract the previous version of each transaction in ``batch_df`` and add the latest."""

    def build_delta(landed_at: Column, sign: int) -> Column:
        fields = [
            max_by(name, landed_at).alias(name) for name in ("window_start", "flagged")
        ]
        return struct(*fields, lit(sign).alias("sign"))

    retraction = build_delta(when(~col("is_fresh"), col("landed_at")), -1)
    addition = build_delta(col("landed_at"), 1)
    sign = col("sign")
    fraud_delta = col("sign") * col("flagged").cast("int")
    return (
        history_df.withColumn("is_fresh", lit(False))
        .union(batch_df.withColumn("is_fresh", lit(True)))
        .groupBy("txn_id")
        .agg(
            array(retraction, addition).alias("entries"),
            bool_or("is_fresh").alias("is_fresh"),
        )
        .filter("is_fresh")
        .select(inline("entries"))
        .filter(col("window_start").isNotNull())
        .select("window_start", sign, sign - fraud_delta, fraud_delta)
        .toDF("window_start", *COUNTS)
    )


def start_reconciliation(
    ledger: DataFrame,
    report: UpsertTable,
    checkpoint: str,
    trigger: timedelta | None = LIVE_TRIGGER,
    width: timedelta = REPORT_WINDOW,
) -> StreamingQuery:
    """Start a query that maintains ``report`` as a reconciliation of the latest version of each transaction.

    Processed rows are logged so that a retried transaction's previous counts can be retracted. Each
    micro-batch reads only the log partitions that overlap its ``txn_id`` ranges.
    """
    landing_log = RangePartitionedTable(
        ledger.sparkSession, f"{checkpoint}/landings", LANDING, ["txn_id"]
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.keep(batch.rows)
        deltas_df = _corrections(
            landing_log.read(txn_id=Lookup.of(batch_df, "txn_id").ranges), batch_df
        )
        updates_df = (
            deltas_df.withColumn("touched", lit(True))
            .unionByName(report.read(), allowMissingColumns=True)
            .groupBy("window_start")
            .agg(*summed(*COUNTS), bool_or("touched").alias("touched"))
            .filter("touched")
            .withColumn(DELETED, col("total_ingress_count") == 0)
        )
        # Write the report first, so a retried batch never finds its rows in the log but missing from the report.
        report.write(with_percentages(updates_df), batch.token)
        landing_log.add(batch_df, batch.token)

    landings_df = ledger.select(
        "txn_id", "landed_at", window_start("timestamp", width), is_flagged()
    )
    return start_foreach_batch(
        landings_df.toDF(*LANDING.names), process_batch, checkpoint, trigger
    )


LIVE_RECONCILIATION = LiveTable(
    keys=schemas.record(window_start=TimestampType()),
    values=schemas.record(
        **dict.fromkeys(COUNTS, LongType()),
        validated_percentage=DoubleType(),
        fraud_percentage=DoubleType(),
    ),
    maintain=start_reconciliation,
)


def stream_reconciliation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and reconcile the stored ledger, restarting the query halfway, and return the report."""
    ledger = tables.ledger(spark, data_dir).select(
        *LANDING_ORDER, "timestamp", "fraud_flag"
    )
    output_dir = new_output_path(spark, "live-reconciliation")
    source = Replay(ledger, LANDING_ORDER)
    midpoint = micros_to_datetime(
        ledger.agg(percentile_approx(unix_micros("landed_at"), 0.5, 100)).first()[0]
    )
    in_first_half = col("landed_at") <= timestamp_literal(midpoint)
    await_completion(
        LIVE_RECONCILIATION.start(
            source.deliver(ledger.filter(in_first_half), share=0.5),
            output_dir,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return LIVE_RECONCILIATION.catch_up(
        source.deliver(ledger.filter(~in_first_half), share=0.5), output_dir
    )
