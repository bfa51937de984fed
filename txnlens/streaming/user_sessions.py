"""Incremental sessionization of user activity from a stream of scored payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from txnlens import schemas
from txnlens.functions.rules import is_flagged, is_scorable, known_location
from txnlens.functions.times import DAY, add_duration, window_index
from txnlens.operators.joins import Lookup, join_totals, overlaps_any
from txnlens.operators.sessions import number_sessions
from txnlens.operators.timeline import Timeline
from txnlens.sources import tables
from txnlens.sources.commits import DELETED, StateTable, UpsertTable
from txnlens.sources.topics import LANDING_ORDER, replay
from txnlens.streaming.live_tables import LiveTable
from txnlens.streaming.runner import LIVE_TRIGGER, MicroBatch, start_foreach_batch
from txnlens.workspace import new_output_path

SESSION_KEY = schemas.record(user_id=LongType(), start_time=TimestampType())
SESSION_METRICS = schemas.record(
    end_time=TimestampType(),
    txn_count=LongType(),
    fraud_count=LongType(),
    location_count=LongType(),
)
# Payment counts per session and location. Stored start and end times are those of the whole session.
SESSION_SEGMENT = schemas.extend(
    SESSION_KEY,
    location=StringType(),
    end_time=TimestampType(),
    txn_count=LongType(),
    fraud_count=LongType(),
)
_DAY_PARTITION_COLUMNS = {"first_day": "start_time", "last_day": "end_time"}


def _time_range_aggs() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]


def _count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("txn_count", "fraud_count")]


def build_session_segments(scored: DataFrame, pause: timedelta) -> DataFrame:
    """Aggregate payments into segments by user, location and a time window too short to span a session gap."""
    return (
        scored.filter(is_scorable())
        .groupBy(
            "user_id",
            window_index("timestamp", pause),
            known_location().alias("location"),
        )
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("txn_count"),
            count_if(is_flagged()).alias("fraud_count"),
        )
        .select(SESSION_SEGMENT.names)
    )


def open_segment_state(spark: SparkSession, checkpoint: str) -> StateTable:
    """Open the state table of all session segments, partitioned by the session's first and last day."""
    schema = schemas.extend(
        SESSION_SEGMENT, **dict.fromkeys(_DAY_PARTITION_COLUMNS, LongType())
    )
    return StateTable(
        spark,
        f"{checkpoint}/stays",
        schema,
        [*SESSION_KEY.names, "location"],
        partition_by=list(_DAY_PARTITION_COLUMNS),
    )


def read_mergeable_segments(
    segment_state: StateTable, new_segments: DataFrame, pause: timedelta
) -> DataFrame:
    """Read the segments of stored sessions that may merge with ``new_segments``, pruning partitions by day."""
    earliest = add_duration("start_time", -pause)
    latest = add_duration("end_time", pause)
    day_range = sequence(window_index(earliest, DAY), window_index(latest, DAY))
    day_lookup = Lookup.of(
        new_segments.select(explode(day_range).alias("day")).distinct(), "day"
    )
    user_bounds = new_segments.groupBy("user_id").agg(
        F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
    )

    def filter_overlapping(stored_segments: DataFrame) -> DataFrame:
        candidates = join_totals(
            stored_segments.filter(
                overlaps_any(day_lookup.ranges, *map(col, _DAY_PARTITION_COLUMNS))
            ),
            user_bounds,
            "user_id",
        )
        return candidates.filter(
            (col("end_time") >= col("earliest")) & (col("start_time") <= col("latest"))
        )

    return segment_state.read(filter_overlapping).select(SESSION_SEGMENT.names)


def _merge_segments(segments: DataFrame, pause: timedelta) -> DataFrame:
    """Assign a user's segments at most ``pause`` apart to one ``session``, then aggregate by session and location."""
    sessionized = number_sessions(
        segments,
        Timeline.of(segments, ["user_id"], ["start_time", "location"]),
        pause,
        "end_time",
    )
    return sessionized.groupBy("user_id", "session", "location").agg(
        *_time_range_aggs(), *_count_aggs()
    )


def start_sessions(
    scored: DataFrame,
    sessions: UpsertTable,
    checkpoint: str,
    trigger: timedelta | None = LIVE_TRIGGER,
    pause: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Start a query that upserts into ``sessions``. Late rows are always included and may merge two sessions.

    Spark's ``session_window`` would have to drop late rows or emit all sessions on every trigger.
    Instead, each micro-batch recomputes only the sessions close in time to its rows. Locations are
    stored as separate rows, so even an unbounded session does not have to fit in a single task.
    """
    segment_state = open_segment_state(scored.sparkSession, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        # Segment state is committed last, so a retry can skip the batch if that commit exists.
        if segment_state.has(batch.token):
            return
        new_segments = batch.keep(build_session_segments(batch.rows, pause))
        stored_segments = batch.keep(
            read_mergeable_segments(segment_state, new_segments, pause)
        )
        merged_segments = batch.keep(
            _merge_segments(new_segments.union(stored_segments), pause)
        )
        session_keys = ["user_id", "session"]
        location_count = count("location").alias("location_count")
        merged_sessions = batch.keep(
            merged_segments.groupBy(session_keys).agg(
                *_time_range_aggs(), *_count_aggs(), location_count
            )
        )
        segment_tombstones = join_totals(
            stored_segments, merged_sessions, SESSION_KEY.names, "left_anti"
        ).withColumn(DELETED, lit(True))

        session_tombstones = segment_tombstones.select(
            *SESSION_KEY.names, DELETED
        ).distinct()
        sessions.write(
            merged_sessions.unionByName(session_tombstones, allowMissingColumns=True),
            batch.token,
        )
        time_cols = list(_DAY_PARTITION_COLUMNS.values())
        updated_segments = join_totals(
            merged_segments.drop(*time_cols),
            merged_sessions.select(*session_keys, *time_cols),
            session_keys,
        )
        partition_exprs = {
            day_col: window_index(time_col, DAY)
            for day_col, time_col in _DAY_PARTITION_COLUMNS.items()
        }
        segment_state.write(
            updated_segments.unionByName(
                segment_tombstones, allowMissingColumns=True
            ).withColumns(partition_exprs),
            batch.token,
        )

    return start_foreach_batch(scored, process_batch, checkpoint, trigger)


USER_SESSIONS = LiveTable(SESSION_KEY, SESSION_METRICS, start_sessions)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored ledger in ingestion order and return all user sessions."""
    ledger = tables.ledger(spark, data_dir).select(
        *LANDING_ORDER, "user_id", "timestamp", "location", "fraud_flag"
    )
    return USER_SESSIONS.catch_up(
        replay(ledger, LANDING_ORDER), new_output_path(spark, "sessions")
    )
