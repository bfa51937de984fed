"""Ordered per-key computations that stay parallel under data skew.

A window function sends all rows of a key to one task. A ``Timeline`` splits the rows of each hot
key into consecutive *slices*, runs the window within each slice, and merges in the other slices'
partial aggregates from a summary with one row per slice. Slice boundaries (*cuts*) come from a
sample. They only affect load balancing: the result is exact for any choice of boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from txnlens.session import parallelism

SLICE = "_slice"
LAST_SLICE = "_last_slice"

SLICE_ROWS_SETTING = "spark.txnlens.sliceRows"
MIN_SLICE_ROWS = 40_000
MIN_BUSY_ROWS = 250_000
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 32
# Keeps the sample, the boundaries and the per-slice summaries small enough to broadcast.
MAX_CUTS = 2**15


@dataclass(frozen=True)
class Aggregate:
    """An aggregate that can be computed by merging partial results from consecutive slices."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> Aggregate:
    """Return an aggregate that sums ``value``, or yields 0 if there are no rows."""
    return Aggregate(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def count(condition: Column | None = None) -> Aggregate:
    """Return an aggregate that counts rows, optionally only those matching ``condition``."""
    return total(lit(1) if condition is None else condition.cast("int"))


def greatest(value: Column) -> Aggregate:
    """Return an aggregate for the maximum ``value``."""
    return Aggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def earliest(value: Column) -> Aggregate:
    """Return an aggregate for the first non-null ``value``."""
    return Aggregate(
        value,
        lambda v: first(v, ignorenulls=True),
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def latest(value: Column) -> Aggregate:
    """Return an aggregate for the last non-null ``value``. For a struct, this is equivalent to ``lag``."""
    return Aggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda earlier, later: coalesce(later, earlier),
    )


def slice_sizes(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the target rows per slice and the row count at which a key is considered hot.

    Splitting requires extra passes, so it applies only to keys that would double their task's load and
    take about a second or more to process. ``spark.txnlens.sliceRows`` overrides both sizes.
    """
    rows_per_task = row_count // parallelism(spark)
    default_sizes = max(MIN_SLICE_ROWS, rows_per_task // SLICES_PER_TASK), max(
        MIN_BUSY_ROWS, rows_per_task
    )
    rows_per_slice, hot_key_threshold = (
        int(spark.conf.get(SLICE_ROWS_SETTING, str(size))) for size in default_sizes
    )
    return max(rows_per_slice, math.ceil(row_count / MAX_CUTS)), hot_key_threshold


def _join_slice_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a broadcast lookup table with at most one row per slice, using null-safe key equality."""
    key_aliases = {key: f"_twin_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(
        broadcast(lookup.withColumnsRenamed(key_aliases)), conditions, "left"
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class Timeline:
    """The partition keys, sort order and hot-key slice boundaries of a dataset."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_crowded_position: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Timeline:
        """Choose slice boundaries from a sample of ``rows``, counting them first unless ``row_count`` is given.

        This scans the key and order columns up to twice, so pass the cheapest DataFrame with a
        representative distribution, such as the stored table before any shuffle.
        """
        spark = rows.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        row_count = rows.count() if row_count is None else row_count
        rows_per_slice, hot_key_threshold = slice_sizes(spark, row_count)
        if row_count <= max(rows_per_slice, hot_key_threshold):
            return cls(keys, order)

        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        min_boundaries = math.ceil(hot_key_threshold / rows_per_slice)
        boundaries = (
            rows.select(*keys, struct(*order).alias("_position"))
            .sample(step / rows_per_slice, seed=0)
            .withColumn(
                "_rank",
                row_number().over(Window.partitionBy(*keys).orderBy("_position")),
            )
            .filter(col("_rank") % step == 0)
            .groupBy(*keys)
            .agg(
                sort_array(collect_set("_position")).alias("_cuts"),
                F.count("*").alias("_drawn"),
            )
            .filter(col("_drawn") >= min_boundaries)
            .select(*keys, "_cuts", F.size("_cuts").alias(LAST_SLICE), "_drawn")
            .toArrow()
        )
        # Repeated boundaries indicate a heavily duplicated row, which is deduplicated rather than split.
        has_duplicate_skew = (
            boundaries[LAST_SLICE].to_pylist() != boundaries["_drawn"].to_pylist()
        )
        boundaries = boundaries.filter(
            pc.field(LAST_SLICE) >= min_boundaries
        ).drop_columns("_drawn")
        if boundaries.num_rows == 0:
            return cls(keys, order, has_crowded_position=has_duplicate_skew)
        return cls(
            keys,
            order,
            spark.createDataFrame(boundaries),
            pc.max(boundaries[LAST_SLICE]).as_py(),
            has_duplicate_skew,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any key is split into multiple slices."""
        return self.cuts is not None

    @property
    def groups(self) -> list[str]:
        """The partition columns that identify a slice. Spark can push filters on them below a window."""
        return [*self.keys, SLICE, LAST_SLICE] if self.is_cut else [*self.keys]

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def with_last_slice(self, rows: DataFrame) -> DataFrame:
        """Add the index of the key's last slice, which is 0 if the key is not split."""
        return self._with_cuts(rows).drop("_cuts")

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        return _join_slice_lookup(rows, self.cuts, self.keys).withColumn(
            LAST_SLICE, zeroifnull(LAST_SLICE)
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a slice by binary search over its key's boundaries.

        Existing assignments are preserved, so chained calls on one timeline shuffle only once.
        Call ``unsliced`` before passing the rows to another timeline.
        """
        if not self.is_cut or SLICE in rows.columns:
            return rows
        rows = self._with_cuts(rows).withColumn(SLICE, lit(0))
        for power in reversed(range(self.most_cuts.bit_length())):
            is_past_boundary = get("_cuts", col(SLICE) + (2**power - 1)) < struct(
                *self.order
            )
            rows = rows.withColumn(
                SLICE, col(SLICE) + when(is_past_boundary, 2**power).otherwise(0)
            )
        return rows.drop("_cuts")

    @staticmethod
    def unsliced(rows: DataFrame) -> DataFrame:
        """Drop the columns that ``sliced`` adds."""
        return rows.drop(SLICE, LAST_SLICE)

    def uncrowded(self, rows: DataFrame) -> DataFrame:
        """Drop exact duplicates before the shuffle if any row has enough of them to fill a slice."""
        return rows.distinct() if self.has_crowded_position else rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns, sharing the shuffle that later calls need."""
        sort_key = struct(*self.order)
        rows = self.sliced(self.uncrowded(rows))
        marked = rows.withColumn(
            "_is_copy", lag(sort_key).over(self._window).eqNullSafe(sort_key)
        )
        return marked.filter(~col("_is_copy")).drop("_is_copy")

    def before(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over all preceding rows of the same key."""
        frame_bounds = (Window.unboundedPreceding, -1)
        frame = self._window.rowsBetween(*frame_bounds)
        rows = self.sliced(rows)
        result = rows.withColumns(
            {
                name: agg.over_frame(agg.value).over(frame)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_cut:
            return result.withColumns(
                {
                    name: agg.merge(lit(None), col(name))
                    for name, agg in aggregates.items()
                }
            )
        prior_slice_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        return (
            _join_slice_lookup(
                result,
                self._across_slices(rows, prior_slice_aggs, frame_bounds),
                self.groups,
            )
            .withColumns(
                {
                    name: agg.merge(col(f"_carried_{name}"), col(name))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*prior_slice_aggs)
        )

    def overall(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over all rows of the same key."""
        frame_bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
        frame = self._window.rowsBetween(*frame_bounds)
        rows = self.sliced(rows)
        result = rows.withColumns(
            {
                name: agg.over_frame(agg.value).over(frame)
                for name, agg in aggregates.items()
            }
        )
        if self.is_cut:
            all_slice_aggs = {f"_whole_{name}": agg for name, agg in aggregates.items()}
            result = (
                _join_slice_lookup(
                    result,
                    self._across_slices(rows, all_slice_aggs, frame_bounds),
                    self.groups,
                )
                .withColumns(
                    {name: coalesce(f"_whole_{name}", name) for name in aggregates}
                )
                .drop(*all_slice_aggs)
            )
        return result.withColumns(
            {name: agg.merge(lit(None), col(name)) for name, agg in aggregates.items()}
        )

    def _across_slices(
        self,
        rows: DataFrame,
        aggregates: dict[str, Aggregate],
        frame_bounds: tuple[int, int],
    ) -> DataFrame:
        """Return one row per hot-key slice, aggregating over that key's slices within ``frame_bounds``."""
        sort_key = struct(*self.order)
        frame = Window.partitionBy(*self.keys).orderBy(SLICE).rowsBetween(*frame_bounds)
        return (
            rows.filter(col(LAST_SLICE) > 0)
            .groupBy(*self.groups)
            .agg(
                *(
                    agg.over_group(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(
                {
                    name: agg.over_frame(col(name)).over(frame)
                    for name, agg in aggregates.items()
                }
            )
        )
