"""Point-in-interval range join that uses binning to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    explode,
    lit,
    percentile_approx,
    sequence,
    unix_micros,
)

MAX_BROADCAST_CELLS = 1_000_000
MEAN_CELLS_PER_INTERVAL = 16


def join_intervals(
    rows: DataFrame,
    time: str,
    intervals: DataFrame,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the intervals with ``start <= time < end``. Intervals may overlap.

    Time is divided into bins (cells) as wide as the typical interval, and the bin is used as the join
    key. The binned intervals are broadcast if their estimated row count is small. Otherwise both
    sides are shuffled, and adaptive query execution splits skewed bins.
    """
    intervals = intervals.filter(col(start) < col(end))
    duration = (unix_micros(end) - unix_micros(start)).cast("double")
    count, median, mean = intervals.agg(
        F.count("*"), percentile_approx(duration, 0.5), avg(duration)
    ).first()
    bin_width = int(max(median, mean / MEAN_CELLS_PER_INTERVAL)) if count else 1

    def to_bin(column: str):
        return call_function("div", unix_micros(column), lit(bin_width))

    binned = intervals.withColumn(
        "_cell", explode(sequence(to_bin(start), to_bin(end)))
    )
    can_broadcast = count * (MEAN_CELLS_PER_INTERVAL + 2) <= MAX_BROADCAST_CELLS
    join_condition = (
        (to_bin(time) == col("_cell"))
        & (col(time) >= col(start))
        & (col(time) < col(end))
    )
    return rows.join(
        binned.hint("broadcast" if can_broadcast else "merge"), join_condition, how
    ).drop("_cell")
