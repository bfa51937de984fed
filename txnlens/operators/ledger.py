"""Filters and aggregations over the ledger, the archive and the reviews.

Deduplication uses aggregates rather than window functions. Partial aggregation runs before the
shuffle, so a transaction with many duplicates does not cause skew.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    unix_micros,
    when,
)

from txnlens.functions.rules import NORMAL, is_flagged, is_scorable
from txnlens.functions.times import micros_to_datetime, timestamp_literal


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with ``start <= timestamp < end``. A bound of ``None`` means unbounded."""
    df = df.filter(col("timestamp").isNotNull())
    if start is not None:
        df = df.filter(col("timestamp") >= timestamp_literal(start))
    if end is not None:
        df = df.filter(col("timestamp") < timestamp_literal(end))
    return df


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp."""
    return filter_time_range(df, None, None)


def validated(scored: DataFrame) -> DataFrame:
    """Filter to payments scored as NORMAL."""
    return scored.filter(col("fraud_flag") == NORMAL)


def flagged(scored: DataFrame) -> DataFrame:
    """Filter to payments not scored as NORMAL, including those with a null ``fraud_flag``."""
    return scored.filter(is_flagged())


def _select_landing(
    ledger: DataFrame, agg_func: Callable[[Column, str], Column], columns: Sequence[str]
) -> DataFrame:
    record = struct(*columns, is_flagged().alias("flagged"))
    return (
        ledger.groupBy("txn_id")
        .agg(agg_func(record, "landed_at").alias("landing"))
        .select("txn_id", "landing.*")
    )


def latest_landing(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return ``txn_id``, ``columns`` and ``flagged`` from each transaction's latest record by ``landed_at``."""
    return _select_landing(ledger, max_by, columns)


def first_landing(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return ``txn_id``, ``columns`` and ``flagged`` from each transaction's earliest record by ``landed_at``."""
    return _select_landing(ledger, min_by, columns)


def current_payments(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return ``latest_landing`` with ``user_id`` and ``timestamp``, dropping rows that lack either."""
    return latest_landing(ledger, "user_id", "timestamp", *columns).filter(
        is_scorable()
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate by ``txn_id``, assuming that duplicate rows are identical."""
    return payments.dropDuplicates(["txn_id"])


def labels(reviews: DataFrame) -> DataFrame:
    """Return ``txn_id`` and ``label``, the latest non-null ``is_fraud`` among each payment's reviews."""
    conclusive = reviews.filter(col("is_fraud").isNotNull() & col("txn_id").isNotNull())
    return conclusive.groupBy("txn_id").agg(
        max_by("is_fraud", "review_id").alias("label")
    )


def latest_time(df: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column, or the Unix epoch if it has no values."""
    return micros_to_datetime(df.agg(unix_micros(F.max(column))).first()[0])


def location_counts(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each user's payments per location as ``visits``, treating empty locations as null."""
    location = nullif(col("location"), lit("")).alias("location")
    return payments.groupBy("user_id", location).agg(
        count("*").alias("visits"), *extra_aggs
    )


def home_location() -> Column:
    """Aggregate ``location_counts`` to the most visited location, breaking ties by the smallest value."""
    return F.min(when(col("location").isNotNull(), struct(-col("visits"), "location")))[
        "location"
    ]
