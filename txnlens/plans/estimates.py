"""Approximate dashboard metrics computed from mergeable sketches, whose size is bounded regardless of ledger size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from txnlens import schemas
from txnlens.functions.numbers import is_finite
from txnlens.functions.rules import is_non_empty, is_flagged, is_scorable
from txnlens.functions.times import HOUR, seconds_between, utc_date, window_start
from txnlens.operators.ledger import drop_null_timestamps, first_landing
from txnlens.sources import tables
from txnlens.sources.commits import UpsertTable
from txnlens.workspace import new_output_path

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DAILY_USERS = schemas.record(
    activity_date=DateType(),
    location=StringType(),
    txn_count=LongType(),
    users=BinaryType(),
)


def _user_sketch(user_col: Column | str = "user_id") -> Column:
    return hll_sketch_agg(user_col, SKETCH_BITS)


def _quantiles(value_col: Column | str, **probabilities: float) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from a single sketch."""
    quantiles = percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def active_users(ledger: DataFrame) -> DataFrame:
    """Estimate the distinct counts of active users and users with a flagged payment per reporting window."""
    return (
        ledger.filter(is_scorable())
        .groupBy(window_start("timestamp").alias("window_start"))
        .agg(
            count("*").alias("txn_count"),
            hll_sketch_estimate(_user_sketch()).alias("active_users"),
            hll_sketch_estimate(_user_sketch(when(is_flagged(), col("user_id")))).alias(
                "flagged_users"
            ),
        )
    )


def daily_user_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of users per day and location."""
    return (
        ledger.filter(is_scorable() & is_non_empty("location"))
        .groupBy(utc_date("timestamp").alias("activity_date"), "location")
        .agg(count("*").alias("txn_count"), _user_sketch().alias("users"))
    )


def rolling_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge ``daily_user_sketches`` per location over a trailing window ending on each day with activity."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("activity_date", "age").alias("activity_date"), "location")
        .agg(
            F.sum("txn_count").alias(f"txn_count_{days}d"),
            hll_sketch_estimate(hll_union_agg("users")).alias(f"users_{days}d"),
            F.min("age").alias("idle_days"),
        )
        .filter(col("idle_days") == 0)
        .drop("idle_days")
    )


def amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the daily p50, p95 and p99 amounts, separately for flagged and validated payments."""
    return (
        drop_null_timestamps(ledger)
        .filter(is_finite())
        .groupBy(
            utc_date("timestamp").alias("activity_date"), is_flagged().alias("flagged")
        )
        .agg(
            count("*").alias("txn_count"),
            *_quantiles("amount", p50=0.5, p95=0.95, p99=0.99),
        )
    )


def landing_delay(ledger: DataFrame, slow_threshold_seconds: float = 60) -> DataFrame:
    """Summarise the latency from event time to a payment's first ledger write, per hour of ingestion."""
    delay = seconds_between("timestamp", "landed_at")
    return (
        drop_null_timestamps(first_landing(ledger, "timestamp", "landed_at"))
        .groupBy(window_start("landed_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("txn_count"),
            count_if(delay > slow_threshold_seconds).alias("slow_count"),
            *_quantiles(delay, p50_seconds=0.5, p99_seconds=0.99),
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panel of active and flagged users per reporting window."""
    return active_users(tables.ledger(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panel of rolling 7-day users per country from persisted daily sketches."""
    sketches = UpsertTable(
        spark,
        new_output_path(spark, "daily-users"),
        DAILY_USERS,
        ["activity_date", "location"],
    )
    sketches.write(daily_user_sketches(tables.ledger(spark, data_dir)))
    return rolling_users(sketches.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panel of daily amount quantiles."""
    return amount_quantiles(tables.ledger(spark, data_dir))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panel of hourly latency from payment to fraud decision."""
    return landing_delay(tables.ledger(spark, data_dir))
