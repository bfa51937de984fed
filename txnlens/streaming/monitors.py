"""Streaming metrics and alerts. Each query upserts the rows changed by a micro-batch into a table."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from txnlens import schemas
from txnlens.functions.rules import LIVE_RULES, is_flagged
from txnlens.operators.ledger import drop_null_timestamps
from txnlens.operators.messages import (
    BAD_TIMESTAMP,
    BAD_USER_ID,
    MALFORMED,
    select_accepted,
    decode,
)
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.sources import tables
from txnlens.sources.topics import LANDING_ORDER, RECEIPT_ORDER, replay
from txnlens.streaming.live_tables import LiveTable, make_upsert_maintainer
from txnlens.workspace import new_output_path

# Maps each count column to its reject reason (None for accepted messages).
OUTCOMES = {
    "accepted_count": None,
    "malformed_count": MALFORMED,
    "bad_timestamp_count": BAD_TIMESTAMP,
    "bad_user_count": BAD_USER_ID,
}


def _with_optional_watermark(
    df: DataFrame, time_col: str, lateness: str | None
) -> DataFrame:
    """Add a watermark if ``lateness`` is set, so Spark can evict old windows. Otherwise, no late rows are dropped."""
    return df.withWatermark(time_col, lateness) if lateness else df


def ingest_counts(messages: DataFrame, lateness: str | None = None) -> DataFrame:
    """Count messages per minute of arrival, in total and by validation outcome."""
    counts = [
        count_if(col("reject_reason").eqNullSafe(reason)).alias(name)
        for name, reason in OUTCOMES.items()
    ]
    return (
        _with_optional_watermark(
            decode(messages).select("received_at", "reject_reason"),
            "received_at",
            lateness,
        )
        .groupBy(window("received_at", "1 minute"))
        .agg(count("*").alias("message_count"), *counts)
        .select(col("window.start").alias("minute_start"), "message_count", *OUTCOMES)
    )


def split_payments(
    payments: DataFrame,
    threshold: float = LIVE_RULES.threshold,
    lateness: str | None = None,
) -> DataFrame:
    """Find ten-minute sliding windows where a user's payments, each at most ``threshold``, exceed it in total."""
    within_threshold_df = payments.filter(
        (col("amount") > 0) & (col("amount") <= threshold)
    )
    cents_df = within_threshold_df.select(
        "user_id",
        "timestamp",
        (col("amount").cast("decimal(18,2)") * 100).alias("cents"),
    )
    return (
        _with_optional_watermark(cents_df, "timestamp", lateness)
        .groupBy("user_id", window("timestamp", "10 minutes", "5 minutes"))
        .agg(
            count("*").alias("txn_count"),
            F.sum(col("cents").cast("bigint")).alias("cents"),
        )
        .filter(col("cents") > Decimal(str(threshold)) * 100)
        .withColumns(
            {"window_start": col("window.start"), "total_amount": col("cents") / 100}
        )
        .select("user_id", "window_start", "txn_count", "total_amount")
    )


def sliding_category_fraud(scored: DataFrame, lateness: str | None = None) -> DataFrame:
    """Count payments and fraud attempts per category in one-hour windows that slide every 15 minutes."""
    categorised_df = drop_null_timestamps(scored).filter(
        col("merchant_category").isNotNull()
    )
    return (
        _with_optional_watermark(categorised_df, "timestamp", lateness)
        .groupBy(window("timestamp", "1 hour", "15 minutes"), "merchant_category")
        .agg(
            count("*").alias("txn_count"),
            count_if(is_flagged()).alias("fraud_attempts"),
        )
        .filter(col("fraud_attempts") > 0)
        .select(
            col("window.start").alias("window_start"),
            "merchant_category",
            "txn_count",
            "fraud_attempts",
        )
    )


INGEST_COUNTS = LiveTable(
    keys=schemas.record(minute_start=TimestampType()),
    values=schemas.record(
        message_count=LongType(), **dict.fromkeys(OUTCOMES, LongType())
    ),
    maintain=make_upsert_maintainer(ingest_counts),
)
SPLIT_PAYMENTS = LiveTable(
    keys=schemas.record(user_id=LongType(), window_start=TimestampType()),
    values=schemas.record(txn_count=LongType(), total_amount=DoubleType()),
    maintain=make_upsert_maintainer(
        lambda messages: split_payments(select_accepted(decode(messages)))
    ),
)
CATEGORY_FRAUD = LiveTable(
    keys=schemas.record(window_start=TimestampType(), merchant_category=StringType()),
    values=schemas.record(txn_count=LongType(), fraud_attempts=LongType()),
    maintain=make_upsert_maintainer(sliding_category_fraud),
)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic and return message and reject counts per minute."""
    messages = replay(tables.messages(spark, data_dir), RECEIPT_ORDER)
    return INGEST_COUNTS.catch_up(messages, new_output_path(spark, "ingest-counts"))


def stream_split_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic and return alerts for users who split payments to stay under the threshold."""
    messages = replay(tables.messages(spark, data_dir), ARRIVAL_ORDER)
    return SPLIT_PAYMENTS.catch_up(messages, new_output_path(spark, "split-payments"))


def stream_category_fraud_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored ledger and return fraud attempts per category and sliding window."""
    ledger = tables.ledger(spark, data_dir).select(
        *LANDING_ORDER, "timestamp", "merchant_category", "fraud_flag"
    )
    return CATEGORY_FRAUD.catch_up(
        replay(ledger, LANDING_ORDER), new_output_path(spark, "category-fraud")
    )
