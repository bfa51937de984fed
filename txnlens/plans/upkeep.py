"""Table maintenance jobs: file compaction, data quality checks and label coverage."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType

from txnlens import schemas
from txnlens.functions.numbers import is_finite, percentage
from txnlens.functions.rules import FRAUD, NORMAL, is_non_empty
from txnlens.functions.times import HOUR, WEEK, as_utc, micros, micros_between, utc_date
from txnlens.operators.ledger import deduplicate_payments, filter_time_range
from txnlens.sources import tables
from txnlens.sources.files import SharedPath, write_atomically
from txnlens.workspace import new_output_path

PAYMENT_DATE = "payment_date"
COMPACTED = schemas.extend(schemas.LEDGER, payment_date=DateType())


def _daily_checksums(df: DataFrame) -> DataFrame:
    """Compute the row count and an order-independent checksum of all values for each payment date."""
    # xxhash64 skips nulls, so include null indicators to detect a value moving into a null column.
    row_hash = xxhash64(*schemas.LEDGER.names, *map(isnull, schemas.LEDGER.names))
    checksum = F.sum(row_hash.cast("decimal(20,0)"))
    return df.groupBy(PAYMENT_DATE).agg(
        struct(count("*").alias("row_count"), checksum).alias("fingerprint")
    )


def _with_date(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn(PAYMENT_DATE, utc_date("timestamp")).select(
        COMPACTED.names
    )


def verify_copy(ledger: DataFrame, path: str) -> DataFrame:
    """Return each date's ``row_count`` and whether the compacted copy at ``path`` matches the ledger (``intact``)."""
    compacted = tables.read_parquet(ledger.sparkSession, path, COMPACTED)
    checksums = _daily_checksums(_with_date(ledger)).union(_daily_checksums(compacted))
    intact = (count("*") == 2) & (F.min("fingerprint") == F.max("fingerprint"))
    return checksums.groupBy(PAYMENT_DATE).agg(
        F.max("fingerprint.row_count").alias("row_count"), intact.alias("intact")
    )


def compact_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write a compacted copy of the ledger to a new directory, partitioned by payment date and sorted by time.

    The streaming scorer writes small files for every micro-batch, in arrival order. The copy lets
    ``read_compacted`` prune partitions outside a time range. Returns the result of ``verify_copy``;
    if every partition is intact, the source may be retired.
    """
    # Rebalancing writes one file for a low-volume date and splits a skewed date across many tasks.
    rebalanced = (
        _with_date(ledger)
        .hint("rebalance", PAYMENT_DATE)
        .sortWithinPartitions(PAYMENT_DATE, "timestamp")
    )
    write_atomically(
        rebalanced, SharedPath(ledger.sparkSession, path), partition_by=[PAYMENT_DATE]
    )
    return verify_copy(ledger, path)


def read_compacted(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the rows with ``start <= timestamp < end`` from the output of ``compact_ledger``."""
    date_filter = col(PAYMENT_DATE).between(as_utc(start).date(), as_utc(end).date())
    return filter_time_range(
        tables.read_parquet(spark, path, COMPACTED).filter(date_filter), start, end
    ).drop(PAYMENT_DATE)


def ledger_defects(ledger: DataFrame, stale_after: timedelta = WEEK) -> DataFrame:
    """Return the failure count of each data quality check and the percentage of clean rows, per landing date."""
    delay = zeroifnull(micros_between("timestamp", "landed_at"))
    defects = {
        "no_user": col("user_id").isNull(),
        "no_timestamp": col("timestamp").isNull(),
        "no_category": ~is_non_empty("merchant_category"),
        "no_amount": ~is_finite(),
        "no_location": ~is_non_empty("location"),
        "unknown_flag": ~col("fraud_flag").isin(NORMAL, FRAUD).eqNullSafe(True),
        "dated_ahead": delay < 0,
        "stale": delay > micros(stale_after),
    }
    return ledger.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        count("*").alias("row_count"),
        *(count_if(defect).alias(f"{name}_count") for name, defect in defects.items()),
        percentage(count_if(~reduce(or_, defects.values())), count("*")).alias(
            "clean_percentage"
        ),
    )


def label_maturity(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Report label coverage, mean time to first label and label reversals per arrival date."""

    def null_if_undecided(col_name: str) -> Column:
        return when(col("is_fraud").isNotNull(), col(col_name))

    first_label, last_label = (
        agg_fn("is_fraud", null_if_undecided("review_id"))
        for agg_fn in (min_by, max_by)
    )
    outcomes = reviews.groupBy("txn_id").agg(
        count("*").alias("reviews"),
        (first_label != last_label).alias("reversed"),
        F.min(null_if_undecided("reviewed_at")).alias("decided_at"),
    )
    return (
        deduplicate_payments(history.select("txn_id", "received_at"))
        .join(outcomes, "txn_id", "left")
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("txn_count"),
            count("reviews").alias("reviewed_count"),
            count("reversed").alias("decided_count"),
            count_if("reversed").alias("reversed_count"),
            avg(micros_between("received_at", "decided_at") / micros(HOUR)).alias(
                "mean_hours_to_verdict"
            ),
        )
    )


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger by payment date for efficient time range scans, and verify each partition."""
    return compact_ledger(
        tables.ledger(spark, data_dir), new_output_path(spark, "compacted-ledger")
    )


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of missing fields, unknown fraud flags and implausible timestamps in the ledger."""
    return ledger_defects(tables.ledger(spark, data_dir))


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage of historical payments, to show which dates have enough stable labels for training."""
    return label_maturity(
        tables.history(spark, data_dir), tables.reviews(spark, data_dir)
    )
