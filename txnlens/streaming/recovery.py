"""Fault tolerance for the streaming scorer: restarts, replay after checkpoint loss, and query monitoring."""

import time
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import IntegerType

from txnlens import schemas
from txnlens.operators.messages import select_accepted, decode
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable, UpsertTable
from txnlens.sources.topics import Replay, replay
from txnlens.streaming.runner import AVAILABLE_NOW_TRIGGER, batch_token
from txnlens.streaming.scorer import create_replay_scorer
from txnlens.workspace import new_output_path

LEDGER_BY_RUN = schemas.extend(schemas.SCORED, run_number=IntegerType())
POLL_SECONDS = 1

BacklogEstimator = Callable[[StreamingQueryProgress], int | None]


@dataclass(frozen=True)
class RunAppendSink:
    """A sink that appends scored payments, tagged with the current run number."""

    ledger: AppendTable
    run_number: int

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Append ``df``, unless ``token`` is already committed."""
        self.ledger.write(df.withColumn("run_number", lit(self.run_number)), token)


@dataclass(frozen=True)
class RunUpsertSink:
    """A sink for replaying payments that may already be in the ledger. Existing rows keep their run number."""

    ledger: UpsertTable
    run_number: int

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Upsert rows that are new or whose fraud flag changed. Only the ledger's matching ID range is read."""
        min_id, max_id = df.agg(F.min("txn_id"), F.max("txn_id")).first()
        in_range_df = self.ledger.read().filter(col("txn_id").between(min_id, max_id))
        existing_df = in_range_df.select(
            "txn_id", "run_number", col("fraud_flag").alias("stored_flag")
        )
        updates_df = df.join(existing_df, "txn_id", "left").filter(
            ~col("fraud_flag").eqNullSafe(col("stored_flag"))
        )
        self.ledger.write(updates_df.fillna(self.run_number, ["run_number"]), token)


@dataclass(frozen=True)
class BatchProgress:
    """Metrics for a completed micro-batch. ``backlog_rows`` is ``None`` if the topic's size is unknown."""

    attempt: int
    batch_number: int
    token: str
    input_rows: int
    seconds: float
    rows_per_second: float
    backlog_rows: int | None


class QueryStalledError(RuntimeError):
    """Raised when a query hangs while processing a micro-batch or polling its source."""


def _monitor_query(
    query: StreamingQuery,
    attempt: int,
    stall_after: timedelta,
    backlog: BacklogEstimator,
) -> Iterator[BatchProgress]:
    """Yield progress for each micro-batch until the query terminates. Raise if it fails or stalls."""
    last_batch_id = -1
    last_healthy_at = time.monotonic()
    is_running = True
    while is_running:
        try:
            is_running = not query.awaitTermination(POLL_SECONDS)
        except StreamingQueryException:
            is_running = False
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
                last_batch_id = progress.batchId
                last_healthy_at = time.monotonic()
                metrics = (
                    progress.numInputRows,
                    progress.batchDuration / 1000,
                    progress.processedRowsPerSecond,
                )
                yield BatchProgress(
                    attempt,
                    last_batch_id,
                    batch_token(query.id, last_batch_id),
                    *metrics,
                    backlog(progress),
                )
        status = query.status
        if not status["isDataAvailable"] and not status["isTriggerActive"]:
            last_healthy_at = time.monotonic()
        if (
            is_running
            and time.monotonic() - last_healthy_at > stall_after.total_seconds()
        ):
            raise QueryStalledError(f"No micro-batch has finished for {stall_after}.")
    query.awaitTermination()


def make_backlog_estimator(row_count: int) -> BacklogEstimator:
    """Return a backlog estimator for a topic of ``row_count`` rows that is read from the beginning."""

    def update_backlog(progress: StreamingQueryProgress) -> int:
        nonlocal row_count
        row_count -= progress.numInputRows
        return row_count

    return update_backlog


def supervise_query(
    start_query: Callable[[], StreamingQuery],
    restarts: int = 1,
    stall_after: timedelta = timedelta(hours=1),
    backlog: BacklogEstimator = lambda _: None,
) -> Iterator[BatchProgress]:
    """Start a query and yield its progress, restarting it if it fails or stalls.

    Once ``restarts`` is exhausted, the next failure is raised. ``backlog`` returns the rows remaining
    after each micro-batch: pass the topic's ``backlog`` method or the result of ``make_backlog_estimator``.
    """
    for attempt in range(1, restarts + 2):
        query = start_query()
        try:
            yield from _monitor_query(query, attempt, stall_after, backlog)
            return
        except (StreamingQueryException, QueryStalledError):
            if attempt > restarts:
                raise
        finally:
            query.stop()


def _midpoint_filter(df: DataFrame) -> Column:
    midpoint = least(percentile_approx("txn_id", 0.5, 100), F.max("txn_id") - 1)
    return col("txn_id") <= (
        df.agg(greatest(midpoint, F.min("txn_id"))).first()[0] or 0
    )


def first_half_filter(messages: DataFrame) -> Column:
    """Return a filter for the first half of ``messages``, leaving a valid message in each half if at least two exist.

    Checking for a valid message is cheap. The whole topic is decoded only if one half has none.
    """
    in_first_half = _midpoint_filter(messages)
    valid_df = select_accepted(decode(messages))
    return (
        _midpoint_filter(valid_df)
        if valid_df.filter(in_first_half).isEmpty()
        or valid_df.filter(~in_first_half).isEmpty()
        else in_first_half
    )


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop the scorer halfway through the topic, then deliver the rest and resume."""
    messages = tables.messages(spark, data_dir)
    topic = Replay(messages, ARRIVAL_ORDER)
    in_first_half = first_half_filter(messages)
    scorer = create_replay_scorer(
        spark, new_output_path(spark, "scorer"), LEDGER_BY_RUN
    )
    for run_number, run_filter in enumerate([in_first_half, ~in_first_half], start=1):
        run_scorer = replace(scorer, ledger=RunAppendSink(scorer.ledger, run_number))
        run_scorer.catch_up(topic.deliver(messages.filter(run_filter), share=0.5))
    return scorer.ledger.read().select(
        "txn_id", "user_id", "timestamp", "fraud_flag", "run_number"
    )


def score_stream_replay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate losing the checkpoint halfway, then replay the whole topic into the same ledger."""
    messages = tables.messages(spark, data_dir)
    output_dir = new_output_path(spark, "scorer")
    topic = Replay(messages, ARRIVAL_ORDER)
    in_first_half = first_half_filter(messages)
    ledger = UpsertTable(spark, f"{output_dir}/ledger", LEDGER_BY_RUN, ["txn_id"])
    for run_number, run_filter in enumerate([in_first_half, ~in_first_half], start=1):
        sink = RunUpsertSink(ledger, run_number)
        checkpoint = f"{output_dir}/checkpoint-{run_number}"
        run_scorer = replace(
            create_replay_scorer(spark, output_dir), ledger=sink, checkpoint=checkpoint
        )
        run_scorer.catch_up(topic.deliver(messages.filter(run_filter), share=0.5))
    return ledger.read().select(
        "txn_id", "user_id", "fraud_flag", col("run_number").alias("first_run")
    )


def score_stream_supervision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer under supervision and reconcile each micro-batch's input and output row counts."""
    messages = tables.messages(spark, data_dir)
    scorer = create_replay_scorer(spark, new_output_path(spark, "scorer"))
    stream_df = replay(messages, ARRIVAL_ORDER)
    progress_events = supervise_query(
        lambda: scorer.start(stream_df, AVAILABLE_NOW_TRIGGER),
        backlog=make_backlog_estimator(messages.count()),
    )
    progress_df = spark.createDataFrame(
        [astuple(event) for event in progress_events],
        "attempt int, batch_number bigint, token string, input_rows bigint, seconds double, "
        "rows_per_second double, backlog_rows bigint",
    )
    return (
        progress_df.join(
            scorer.ledger.rows_by_token().toDF("token", "scored_rows"), "token", "left"
        )
        .join(
            scorer.quarantine.rows_by_token().toDF("token", "quarantined_rows"),
            "token",
            "left",
        )
        .fillna(0, ["scored_rows", "quarantined_rows"])
        .withColumn(
            "accounted_for",
            col("scored_rows") + col("quarantined_rows") == col("input_rows"),
        )
        .drop("token")
    )
