"""Unsupervised anomaly scoring for payments.

The score sums the negative log of the observed frequency of several payment features. This is the
histogram-based outlier score (HBOS) of Goldstein and Dengel (2012), with some histograms computed
per user or per category.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    log,
    log1p,
    struct,
    try_divide,
    zeroifnull,
)

from txnlens import schemas
from txnlens.functions.rules import LIVE_RULES, is_scorable
from txnlens.functions.text import normalize_text
from txnlens.functions.times import micros, micros_between, utc_hour
from txnlens.models.features import amount_band, log_amount
from txnlens.operators.joins import join_totals
from txnlens.operators.scoring import user_timeline
from txnlens.operators.timeline import count, latest, total
from txnlens.sources import tables
from txnlens.workspace import materialize

# Added to each user's log-amount variance so tiny deviations from near-constant amounts do not score as outliers.
VARIANCE_FLOOR = 0.25


def _extract_features(payments: DataFrame) -> DataFrame:
    """Extract discrete features for each payment and score its amount against the user's distribution."""
    timeline = user_timeline(payments)
    log_amt = log_amount()
    location = normalize_text("location")
    deduplicated = timeline.distinct(
        payments.filter(is_scorable()).select(schemas.PAYMENT.names)
    )
    with_user_stats = timeline.overall(
        timeline.before(
            deduplicated, previous=latest(struct(location.alias("place"), "timestamp"))
        ),
        user_payments=count(),
        sizes=count(log_amt.isNotNull()),
        size_sum=total(log_amt),
        square_sum=total(log_amt * log_amt),
    )
    mean = try_divide("size_sum", "sizes")
    variance = try_divide("square_sum", "sizes") - mean * mean + VARIANCE_FLOOR
    within_max_gap = micros_between("previous.timestamp", "timestamp") <= micros(
        LIVE_RULES.max_gap
    )
    location_changed = col("previous.place") != location
    return with_user_stats.select(
        "txn_id",
        "user_id",
        "user_payments",
        location.alias("place"),
        normalize_text("merchant_category").alias("category"),
        amount_band().alias("band"),
        utc_hour("timestamp").alias("hour"),
        zeroifnull(within_max_gap.cast("int") + location_changed.cast("int") * 2).alias(
            "pace"
        ),
        zeroifnull(log1p((log_amt - mean) ** 2 / variance)).alias("amount_for_user"),
    )


def score_anomalies(payments: DataFrame) -> DataFrame:
    """Score each scorable payment; higher means more anomalous for the user or the overall population."""
    features = materialize(_extract_features(payments), "aspects")
    total_count = features.count()

    def count_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*columns))

    # Fewer than 1,500 bands fit in a double, so with 24 hours and 4 pace values this table is safe to broadcast.
    global_columns = ["band", "hour", "pace"]
    global_score = sum(log(total_count / count_by(column)) for column in global_columns)
    global_hist = (
        features.groupBy(global_columns)
        .count()
        .select(*global_columns, global_score.alias("overall"))
    )
    category_hist = features.groupBy("category", "band").count()
    category_hist = category_hist.withColumn(
        "amount_for_category", log(count_by("category") / col("count"))
    )
    visits = features.groupBy("user_id", "place").agg(F.count("*").alias("visits"))
    # Count the payment itself as half a visit so that a location visited only once scores higher.
    location_score = log(col("user_payments") / (col("visits") - 0.5))
    anomaly_score = (
        col("overall")
        + col("amount_for_category")
        + col("amount_for_user")
        + location_score
    )
    return (
        join_totals(features, visits, ["user_id", "place"])
        .join(broadcast(global_hist), global_columns)
        .join(materialize(category_hist, "category-bands"), ["category", "band"])
        .select("txn_id", "user_id", anomaly_score.alias("anomaly_score"))
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for the archived payments."""
    return score_anomalies(tables.history(spark, data_dir))
