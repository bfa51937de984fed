"""Joins optimised for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txnlens.session import parallelism

MAX_BROADCAST_IDS = 4_000_000
MAX_LISTED_IDS = 1_000
MAX_PUSHED_RANGES = 32

Ranges = Sequence[tuple[int, int]]


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on ``keys`` so that a skewed key does not end up in one task.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys and is not shuffled again, so it is explicitly
    repartitioned. Spark still broadcasts it if it is small enough at runtime.
    """
    return rows.join(totals.repartition(parallelism(rows.sparkSession)), keys, how)


def overlaps_any(ranges: Ranges, low: Column, high: Column) -> Column:
    """Build a pushdown-friendly predicate for whether ``[low, high]`` overlaps any of the closed ``ranges``."""
    return reduce(
        or_, [(high >= start) & (low <= end) for start, end in ranges], lit(False)
    )


@dataclass(frozen=True)
class Lookup:
    """The integer ids that a micro-batch looks up in a large table, with covering ranges for predicate pushdown."""

    ids: DataFrame
    count: int
    ranges: Ranges

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Lookup":
        """Build a lookup from the non-null values of ``column``. For small sets, ranges exclude the widest gaps."""
        ids = rows.select(column).dropna()
        count, min_id, max_id = ids.agg(
            F.count("*"), F.min(column), F.max(column)
        ).first()
        if min_id == max_id or count > MAX_LISTED_IDS:
            return cls(ids, count, [(min_id, max_id)] if count else [])
        gaps = sorted(
            pairwise(sorted({value for (value,) in ids.collect()})),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                min_id,
                max_id,
                *(bound for gap in gaps[: MAX_PUSHED_RANGES - 1] for bound in gap),
            ]
        )
        return cls(ids, count, list(zip(bounds[::2], bounds[1::2], strict=True)))

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to rows with a matching id. Avoids a shuffle unless there are too many ids to broadcast."""
        (column,) = self.ids.columns
        ids = (
            self.ids.hint("broadcast")
            if self.count <= MAX_BROADCAST_IDS
            else self.ids.distinct()
        )
        return table.filter(overlaps_any(self.ranges, col(column), col(column))).join(
            ids, column, "left_semi"
        )
