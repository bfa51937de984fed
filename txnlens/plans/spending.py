"""Spending features per user and category, for rules that need more than a fixed threshold."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    inline,
    lead,
    least,
    lit,
    log,
    nanvl,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
    zip_with,
)

from txnlens.functions.numbers import cents, is_charge, is_finite
from txnlens.functions.rules import is_non_empty, is_scorable
from txnlens.functions.times import DAY, HOUR, MINUTE, micros, window_index
from txnlens.operators.ledger import latest_landing
from txnlens.operators.scoring import RULE_INPUTS, user_timeline
from txnlens.operators.timeline import Timeline, count, earliest, greatest, total
from txnlens.sources import tables
from txnlens.workspace import materialize

# Upper bounds of the buckets used to compare amount distributions; the last bucket is unbounded.
AMOUNT_BANDS = (5, 25, 100, 500, 5000)
# Extreme amounts are summed separately, otherwise the running sum would lose cent-level precision.
CENTS_LIMIT = 1e13


def _event(
    time_us: Column, txn_id: Column | None = None, **deltas: Column | int
) -> Column:
    """Build an event that reads the running totals for ``txn_id``, or applies ``deltas`` just after ``time_us``."""
    delta_types = {
        "short": "tinyint",
        "long": "tinyint",
        "places": "tinyint",
        "cents": "double",
    }
    return struct(
        (time_us * 2 + int(bool(deltas))).alias("tick"),
        lit(txn_id).cast("bigint").alias("txn_id"),
        *(
            lit(deltas.get(name)).cast(data_type).alias(name)
            for name, data_type in delta_types.items()
        ),
    )


def _payment_events(payments: DataFrame) -> DataFrame:
    """Emit events that read the totals for each payment, add it to both lookback windows and expire it from each."""
    time_us = unix_micros("timestamp")
    txn_id = col("txn_id")
    charge_cents = when(is_charge(), cents())
    events = array(
        _event(time_us, txn_id),
        _event(time_us, txn_id, short=1, long=1, cents=charge_cents),
        _event(time_us + micros(10 * MINUTE), txn_id, short=-1),
        _event(time_us + micros(DAY), txn_id, long=-1, cents=-charge_cents),
    )
    return payments.select("user_id", inline(events))


def _location_events(payments: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit events that count a location from a payment there until the lookback ends or its next interval starts."""
    time_us = unix_micros("timestamp")
    intervals = (
        payments.filter(is_non_empty("location"))
        .groupBy("user_id", "location", window_index("timestamp", lookback))
        .agg(F.min(time_us).alias("came"), F.max(time_us).alias("went"))
        .withColumn(
            "came_again",
            lead("came").over(
                Window.partitionBy("user_id", "location").orderBy("came")
            ),
        )
    )
    expiry_us = least(col("went") + micros(lookback), "came_again")
    return intervals.select(
        "user_id",
        inline(array(_event(col("came"), places=1), _event(expiry_us, places=-1))),
    )


def compute_velocity_features(payments: DataFrame) -> DataFrame:
    """For each payment, aggregate the user's activity over the preceding 10 minutes, 1 hour and 24 hours.

    A sliding window frame is re-aggregated for every row, which is quadratic for a high-volume user.
    Instead, each payment is added to running totals when it occurs and subtracted when it expires, so
    the cost stays linear regardless of how many payments fall in a lookback window.
    """
    payments = payments.filter(is_scorable()).select(*RULE_INPUTS)
    timeline = Timeline.of(_payment_events(payments), ["user_id"], ["tick", "txn_id"])
    events = _payment_events(payments.distinct()).union(
        _location_events(payments, HOUR)
    )
    delta = col("cents")
    is_extreme = F.abs("cents") >= CENTS_LIMIT
    totals = timeline.before(
        events,
        count_10m=total(col("short")),
        count_24h=total(col("long")),
        locations_1h=total(col("places")),
        previous_tick=greatest(when(col("long") > 0, col("tick") - 1)),
        usual_count=total(when(~is_extreme, signum(delta))),
        usual_cents=total(when(~is_extreme, delta)),
        absurd_count=total(when(is_extreme, signum(delta))),
        absurd_cents=total(when(is_extreme, delta)),
    )
    subtotals = [
        when(col(f"{kind}_count") > 0, col(f"{kind}_cents")).otherwise(0.0)
        for kind in ("usual", "absurd")
    ]
    return totals.filter(col("tick") % 2 == 0).select(
        "txn_id",
        "user_id",
        "count_10m",
        "count_24h",
        (sum(subtotals) / 100).alias("amount_24h"),
        "locations_1h",
        ((col("tick") - col("previous_tick")) / (2 * micros(MINUTE))).alias(
            "minutes_since_previous"
        ),
    )


def find_amount_outliers(
    payments: DataFrame, min_past_count: int = 10, z_threshold: float = 3.0
) -> DataFrame:
    """Find charges more than ``z_threshold`` standard deviations above the mean of the user's earlier charges."""
    charges = payments.filter(is_scorable() & is_charge()).select(
        "txn_id", "user_id", "timestamp", "amount"
    )
    timeline = user_timeline(charges)
    # Shift by the user's first amount to avoid catastrophic cancellation when the variance is small.
    shift = coalesce("first_cents", cents())
    offset = cents() - shift
    past_count = col("past_count")
    with_first_amount = timeline.before(
        timeline.distinct(charges), first_cents=earliest(cents())
    )
    moments = timeline.before(
        with_first_amount,
        past_count=count(),
        offsets=total(offset),
        squares=total(offset * offset),
    )
    mean_offset = try_divide("offsets", past_count)
    variance = try_divide(col("squares") - col("offsets") * mean_offset, past_count - 1)
    z_score = nanvl(try_divide(offset - mean_offset, sqrt(variance)), lit(None))
    return moments.filter(
        (past_count >= min_past_count) & (z_score > z_threshold)
    ).select(
        "txn_id",
        "user_id",
        "amount",
        past_count,
        ((shift + mean_offset) / 100).alias("past_mean"),
        z_score.alias("z_score"),
    )


def amount_limits(ledger: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute each category's exact median and ``percentile`` of validated charges.

    Also counts all charges above that percentile, including flagged ones.
    """
    histogram = materialize(
        latest_landing(ledger, "merchant_category", "amount")
        .filter(col("merchant_category").isNotNull() & is_charge())
        .groupBy("merchant_category", "amount")
        .agg(
            F.count("*").alias("charges"), count_if(~col("flagged")).alias("validated")
        ),
        "amount-histogram",
    )
    timeline = Timeline.of(histogram, ["merchant_category"], ["amount"])
    ranked = timeline.before(histogram, below=total(col("validated")))
    with_totals = timeline.overall(ranked, validated_count=total(col("validated")))

    def is_within_percentile(percent: int) -> Column:
        return col("below") * 100 < col("validated_count") * percent

    return (
        with_totals.filter(col("validated_count") > 0)
        .groupBy("merchant_category", "validated_count")
        .agg(
            F.max(when(is_within_percentile(50), col("amount"))).alias("median_amount"),
            F.max(when(is_within_percentile(percentile), col("amount"))).alias(
                "amount_limit"
            ),
            F.sum(
                when(is_within_percentile(percentile), 0).otherwise(col("charges"))
            ).alias("above_limit_count"),
        )
    )


def _band_shares(
    payments: DataFrame, prefix: str, bounds: Sequence[float]
) -> DataFrame:
    """Return each category's row count and proportion per amount bucket, with additive smoothing to avoid zeros."""
    bucket = sum((col("amount") > upper).cast("int") for upper in bounds)
    num_buckets = len(bounds) + 1
    shares = [
        (count_if(bucket == index) + 0.5) / (F.count("*") + num_buckets / 2)
        for index in range(num_buckets)
    ]
    return (
        payments.filter(col("merchant_category").isNotNull() & is_finite())
        .groupBy("merchant_category")
        .agg(F.count("*").alias(f"{prefix}_count"), array(*shares).alias(prefix))
    )


def population_stability_index(
    baseline: DataFrame, current: DataFrame, bounds: Sequence[float] = AMOUNT_BANDS
) -> DataFrame:
    """Return the population stability index (PSI) of amounts for each category present in both datasets."""
    terms = zip_with(
        "baseline",
        "current",
        lambda expected, actual: (actual - expected) * log(actual / expected),
    )
    return (
        _band_shares(baseline, "baseline", bounds)
        .join(_band_shares(current, "current", bounds), "merchant_category")
        .withColumn(
            "stability_index", aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        )
        .drop("baseline", "current")
    )


def user_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user velocity features for each historical payment."""
    return compute_velocity_features(tables.history(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical payments that are unusually high for their user, which a fixed threshold can miss."""
    return find_amount_outliers(tables.history(spark, data_dir))


def category_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a high-value limit for each category from the ledger's validated charges."""
    return amount_limits(tables.ledger(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of ledger amounts from the historical baseline used to tune the rules."""
    baseline = (
        tables.history(spark, data_dir)
        .select("txn_id", "merchant_category", "amount")
        .distinct()
    )
    return population_stability_index(
        baseline,
        latest_landing(tables.ledger(spark, data_dir), "merchant_category", "amount"),
    )
