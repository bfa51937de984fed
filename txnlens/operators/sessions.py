"""Sessionize each key's rows by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from txnlens.functions.times import micros, micros_between
from txnlens.operators.timeline import Timeline, count, greatest


def number_sessions(
    df: DataFrame, timeline: Timeline, gap: timedelta, end_col: str | None = None
) -> DataFrame:
    """Add ``session``, numbered from 1 per key, and ``opens_session``, true on each session's first row.

    The first order column of ``timeline`` is the row's start time. A session continues while the next
    row starts at most ``gap`` after the latest end time of all preceding rows. Rows have zero duration
    unless ``end_col`` names an end-time column. A session can span multiple tasks.
    """
    start_col = timeline.order[0]
    with_prev_end = timeline.before(df, _reach=greatest(col(end_col or start_col)))
    is_session_start = coalesce(
        micros_between("_reach", start_col) > micros(gap), lit(True)
    )
    marked = with_prev_end.withColumn("opens_session", is_session_start).drop("_reach")
    numbered = timeline.before(marked, session=count(col("opens_session")))
    return numbered.withColumn(
        "session", col("session") + col("opens_session").cast("int")
    )
