"""Ledger views for fraud investigators. Transactions are deduplicated to their most recently ingested record."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from txnlens.functions.numbers import is_charge, total_amount, total_cents
from txnlens.functions.rules import (
    LIVE_RULES,
    is_non_empty,
    is_scorable,
    known_location,
)
from txnlens.functions.times import (
    MINUTE,
    WEEK,
    micros,
    micros_between,
    minutes_between,
    seconds_between,
    window_start,
)
from txnlens.operators.ledger import (
    current_payments,
    drop_null_timestamps,
    home_location,
    latest_landing,
    location_counts,
)
from txnlens.operators.scoring import EVENT_ORDER, user_timeline
from txnlens.operators.sessions import number_sessions
from txnlens.operators.timeline import Timeline, latest
from txnlens.sources import tables
from txnlens.workspace import materialize


def profile_users(ledger: DataFrame) -> DataFrame:
    """Summarise each user's activity, fraud history and locations."""
    per_location = location_counts(
        current_payments(ledger, "amount", "location"),
        count_if("flagged").alias("flags"),
        total_cents(col("flagged")).alias("cents"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    known_location_visits = when(col("location").isNotNull(), col("visits"))
    return per_location.groupBy("user_id").agg(
        F.sum("visits").alias("txn_count"),
        F.sum("flags").alias("fraud_count"),
        (F.sum("cents") / 100).alias("fraud_amount"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count("location").alias("location_count"),
        home_location().alias("home_location"),
        zeroifnull(F.sum(known_location_visits) - F.max(known_location_visits)).alias(
            "away_count"
        ),
    )


def rank_users(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` users by flagged payment count in each reporting window."""
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("fraud_count"), "user_id"
    )
    return (
        current_payments(ledger, "amount")
        .filter("flagged")
        .groupBy(window_start("timestamp").alias("window_start"), "user_id")
        .agg(count("*").alias("fraud_count"), total_amount().alias("fraud_amount"))
        .withColumn("user_rank", row_number().over(rank_window))
        # Spark also applies this limit in each task before the shuffle, avoiding a full sort of any window partition.
        .filter(col("user_rank") <= top_n)
        .select("window_start", "user_rank", "user_id", "fraud_count", "fraud_amount")
    )


def count_fraud_corridors(
    ledger: DataFrame, max_gap: timedelta = LIVE_RULES.max_gap
) -> DataFrame:
    """Count flagged country changes within ``max_gap`` of the user's last validated payment, per country pair."""
    validated_event = when(~col("flagged"), struct("location", "timestamp"))
    within_max_gap = micros_between("origin.timestamp", "timestamp") <= micros(max_gap)
    location_changed = (
        is_non_empty("origin.location")
        & is_non_empty("location")
        & (col("origin.location") != col("location"))
    )
    return (
        user_timeline(ledger)
        .before(current_payments(ledger, "location"), origin=latest(validated_event))
        .filter(col("flagged") & within_max_gap & location_changed)
        .groupBy(
            col("origin.location").alias("from_location"),
            col("location").alias("to_location"),
        )
        .agg(
            count("*").alias("jump_count"),
            count_distinct("user_id").alias("user_count"),
            avg(minutes_between("origin.timestamp", "timestamp")).alias("mean_minutes"),
        )
    )


def build_fraud_episodes(
    ledger: DataFrame, session_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionise each user's flagged payments, starting a new episode after a gap longer than ``session_gap``."""
    flagged = materialize(
        current_payments(ledger, "amount", "location").filter("flagged"),
        "flagged-payments",
    )
    return (
        number_sessions(flagged, user_timeline(flagged), session_gap)
        .groupBy("user_id", "session")
        .agg(
            F.max(when(col("opens_session"), col("txn_id"))).alias("first_txn_id"),
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("txn_count"),
            count_distinct(known_location()).alias("location_count"),
            total_amount().alias("total_amount"),
        )
        .select(
            "first_txn_id",
            "user_id",
            "start_time",
            "end_time",
            "txn_count",
            "location_count",
            "total_amount",
        )
    )


def find_rate_spikes(
    ledger: DataFrame, lookback: timedelta = WEEK, factor: int = 2, min_flagged: int = 3
) -> DataFrame:
    """Find windows where a category's fraud rate is at least ``factor`` times its baseline over ``lookback``."""
    category_window = Window.partitionBy("merchant_category").orderBy(
        unix_micros("window_start")
    )
    baseline_window = category_window.rangeBetween(-micros(lookback), -1)

    def multiply(left: str, right: str):
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    return (
        drop_null_timestamps(latest_landing(ledger, "timestamp", "merchant_category"))
        .filter(col("merchant_category").isNotNull())
        .groupBy(window_start("timestamp").alias("window_start"), "merchant_category")
        .agg(count("*").alias("txn_count"), count_if("flagged").alias("fraud_count"))
        .withColumn("baseline_count", F.sum("txn_count").over(baseline_window))
        .withColumn("baseline_fraud_count", F.sum("fraud_count").over(baseline_window))
        .filter(col("fraud_count") >= min_flagged)
        .filter(
            multiply("fraud_count", "baseline_count")
            >= multiply("baseline_fraud_count", "txn_count") * factor
        )
    )


def find_duplicate_charges(ledger: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find charges within ``max_gap`` of the previous charge with the same user, amount, category and location."""
    charge_keys = ["user_id", "amount", "merchant_category", "location"]
    timeline = Timeline.of(
        ledger.filter(is_scorable() & is_charge()), charge_keys, EVENT_ORDER
    )
    charges = current_payments(
        ledger, "amount", "merchant_category", "location"
    ).filter(is_charge())
    return (
        timeline.before(charges, previous=latest(struct("txn_id", "timestamp")))
        .filter(micros_between("previous.timestamp", "timestamp") <= micros(max_gap))
        .select(
            "txn_id",
            col("previous.txn_id").alias("previous_txn_id"),
            "user_id",
            "amount",
            seconds_between("previous.timestamp", "timestamp").alias("seconds_apart"),
        )
    )


def draw_sample(ledger: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` payments per stratum (window and flagged status), with sampling weights.

    Rows are ranked by a hash of the seed and transaction id, so row order and retries do not affect the sample.
    """
    stratum_keys = ["window_start", "flagged"]
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "txn_id"), "txn_id"
    )
    payments = drop_null_timestamps(latest_landing(ledger, "timestamp")).withColumn(
        "window_start", window_start("timestamp")
    )
    return (
        payments.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= sample_size)
        .join(
            payments.groupBy(stratum_keys).agg(count("*").alias("stratum_size")),
            stratum_keys,
        )
        .withColumn(
            "weight", col("stratum_size") / least("stratum_size", lit(sample_size))
        )
        .select(*stratum_keys, "draw", "txn_id", "stratum_size", "weight")
    )


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user in the ledger with their activity, home country and fraud history."""
    return profile_users(tables.ledger(spark, data_dir))


def top_fraud_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investigation queue: the top ten users by flagged payments in each reporting window."""
    return rank_users(tables.ledger(spark, data_dir))


def fraud_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination country pairs involved in impossible travel."""
    return count_fraud_corridors(tables.ledger(spark, data_dir))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions of flagged payments as cases for review."""
    return build_fraud_episodes(tables.ledger(spark, data_dir))


def fraud_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for categories whose fraud rate is at least double that of the preceding week."""
    return find_rate_spikes(tables.ledger(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate charges: the same payment repeated within a minute under a different id."""
    return find_duplicate_charges(tables.ledger(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of the ledger for manual audit."""
    return draw_sample(tables.ledger(spark, data_dir))
