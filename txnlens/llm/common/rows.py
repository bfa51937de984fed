"""DataFrame transformations that keep partitions balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from txnlens.session import parallelism
from txnlens.workspace import materialize

CROWDED_GROUPS = 10_000


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def wrap_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    return rows.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_cols.items()),
    )


def unwrap_columns(wrapped_df: DataFrame, *output_cols: str) -> DataFrame:
    """Reverse ``wrap_columns`` and append ``output_cols``, replacing input columns with the same names."""
    passthrough_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *output_cols
    )


def numbered(rows: DataFrame, name: str, label: str) -> DataFrame:
    """Add a unique row ID column and materialize the result so the IDs stay stable after executor loss."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()), label)


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized table with one row per key and its row count in column ``size``.

    Hot keys use a broadcast join to avoid shuffling their rows. Each remaining key therefore
    accounts for at most ``1 / CROWDED_GROUPS`` of the rows.
    """
    hot_keys_df = (
        groups.orderBy(desc(size), *keys).limit(CROWDED_GROUPS).hint("broadcast")
    )
    non_skewed_df = rows.join(hot_keys_df, list(keys), "left_anti").join(
        groups, list(keys)
    )
    return rows.join(hot_keys_df, list(keys)).unionByName(non_skewed_df)


class CumulativeOffsets:
    """Computes row offsets as a running sum of ``size`` per ``key``, ordered by the hash column ``draw``.

    The leading hash bits split each key into evenly sized slices. Slice totals are aggregated first,
    then offsets are computed within the slices in parallel. No task has to process an entire key, and
    results do not depend on the slice boundaries.
    """

    def __init__(self, rows: DataFrame, key: str, size: Column):
        slice_bits = math.ceil(math.log2(parallelism(rows.sparkSession))) + 1
        self._key, self._size = key, size
        self._rows = rows.withColumn("slice", shiftright("draw", 64 - slice_bits))
        self._slices = materialize(
            self._rows.groupBy(key, "slice").agg(F.sum(size).alias("total")), "slices"
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` size per key."""
        return self._slices.groupBy(self._key).agg(F.sum("total").alias("total"))

    def with_offset(self, name: str) -> DataFrame:
        """Add column ``name`` with the total size of the preceding rows for the same key."""
        key_window = Window.partitionBy(self._key).orderBy("slice")
        slice_offsets_df = self._slices.withColumn(
            "total", F.sum("total").over(key_window) - col("total")
        )
        slice_window = (
            Window.partitionBy(self._key, "slice")
            .orderBy("draw")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = col("total") + F.sum(self._size).over(slice_window) - self._size
        return (
            self._rows.join(slice_offsets_df, [self._key, "slice"])
            .withColumn(name, offset)
            .drop("slice", "total")
        )
