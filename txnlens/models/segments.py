"""Cluster users by spending and travel behaviour to find segments where the fixed rules are too strict."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
)

from txnlens.functions.numbers import is_charge
from txnlens.functions.rules import is_non_empty, is_high_value
from txnlens.operators.ledger import location_counts
from txnlens.session import run_concurrently
from txnlens.sources import tables
from txnlens.workspace import materialize

FEATURE_COLUMNS = ("log_count", "mean_log_amount", "high_value_share", "away_share")
# A smaller standard deviation is floating-point noise in a constant feature.
MIN_STDDEV = 1e-12


def user_traits(history: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each user from their charges that have a location."""
    charges = history.filter(
        col("user_id").isNotNull() & is_charge() & is_non_empty("location")
    )
    per_location = location_counts(
        charges.select("txn_id", "user_id", "amount", "location").distinct(),
        F.sum(log("amount")).alias("logs"),
        count_if(is_high_value()).alias("high_values"),
    )
    payment_count = F.sum("visits")
    return per_location.groupBy("user_id").agg(
        log(payment_count).alias("log_count"),
        (F.sum("logs") / payment_count).alias("mean_log_amount"),
        (F.sum("high_values") / payment_count).alias("high_value_share"),
        ((payment_count - F.max("visits")) / payment_count).alias("away_share"),
    )


def _standardise_features(users: DataFrame) -> Column:
    stats = users.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev > MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    ]
    return array(*scaled)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` from ``point`` to the nearest centroid, and its index as ``segment``."""
    distances = [
        sum((col("point")[axis] - x) ** 2 for axis, x in enumerate(centroid))
        for centroid in centroids
    ]
    options = [
        struct(distance.alias("distance"), lit(i).alias("segment"))
        for i, distance in enumerate(distances)
    ]
    return array_min(array(*options))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Replace the centroids of empty clusters with the points farthest from their nearest centroid."""
    while True:
        assigned = points.select("point", inline(array(_nearest_centroid(centroids))))
        farthest = dict(
            assigned.groupBy("segment")
            .agg(F.max(struct("distance", "point")))
            .collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest)]
        distance, point = max(farthest.values())
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(point)


def segment_users(
    user_features: DataFrame, num_segments: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Add ``segment`` to the ``user_traits`` output, using the best of several k-means runs on standardised features.

    Segments are numbered in ascending order of activity. None is empty if there are enough distinct points.
    """
    users = materialize(user_features, "user-traits")
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    points = users.withColumn("point", _standardise_features(users))
    vectors = points.select(array_to_vector("point").alias("features"))
    # The block solver fails if there are fewer distinct points than segments.
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, solver="row").fit, vectors)
        for seed in seeds
    ]
    best_model = min(
        run_concurrently(users.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = _reseed_empty_clusters(
        points, sorted(c.tolist() for c in best_model.clusterCenters()), num_segments
    )
    return points.select(
        *users.columns, _nearest_centroid(centroids).segment.alias("segment")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's users into five segments."""
    return segment_users(user_traits(tables.history(spark, data_dir)))
