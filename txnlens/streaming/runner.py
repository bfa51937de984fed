"""Helpers for running streaming queries with idempotent micro-batch processing."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnlens.session import cached
from txnlens.sources import tables
from txnlens.sources.files import SharedPath, write_atomically
from txnlens.workspace import scratch_scope

LIVE_TRIGGER = timedelta(seconds=10)
# Process all available input, then stop.
AVAILABLE_NOW_TRIGGER = None
# Idempotency token for the final flush of buffered rows after the input ends.
END_OF_INPUT = "end-of-input"


class Sink(Protocol):
    """A write target, such as an ``AppendTable``, an ``UpsertTable`` or a ``DatabaseLedger``."""

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write ``df``. Callers may reuse a ``token`` only for the same rows."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose idempotency ``token`` is stable across restarts and differs between checkpoints."""

    rows: DataFrame
    number: int
    token: str
    cleanup: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until this micro-batch ends."""
        return self.cleanup.enter_context(cached(df))


def batch_token(query_id: str, batch_id: int) -> str:
    """Return the idempotency token for a query's micro-batch."""
    return f"{query_id}-{batch_id}"


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: timedelta | None = LIVE_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch. Offsets are stored under ``checkpoint``."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This only affects the query's cloned session. Without it, even a small cached DataFrame
        # would produce one task, and then one file, per shuffle partition.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(), ExitStack() as cleanup:
            process_batch(
                MicroBatch(batch_df, batch_id, batch_token(query_id, batch_id), cleanup)
            )

    writer = stream_df.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    if trigger is AVAILABLE_NOW_TRIGGER:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", f"{checkpoint}/stream").start()


def start_writing(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: timedelta | None = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start writing each micro-batch of a stateless stream to ``sink``."""
    return start_foreach_batch(
        stream_df,
        lambda batch: sink.write(batch.rows, batch.token),
        checkpoint,
        trigger,
    )


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query started with ``AVAILABLE_NOW_TRIGGER`` to finish, propagating any failure."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_to_parquet(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Append all available input to ``output_dir/table`` exactly once, and return that table."""
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    await_completion(writer.start(f"{output_dir}/table", format="parquet"))
    return tables.read_parquet(
        stream_df.sparkSession, f"{output_dir}/table", stream_df.schema
    )


class CheckpointedState:
    """State carried between micro-batches, stored as table snapshots alongside the stream's offsets.

    Spark's state store assigns all rows of a key to one task. Storing state as a table lets the batch
    operators spread a hot key across tasks instead. Batch ``n`` always reads the snapshot written by
    batch ``n - 1``, so a retry gives the same result. Every batch rewrites the full snapshot, so use
    a ``StateTable`` for state that keeps growing.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        name: str,
        schema: StructType,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = SharedPath(spark, f"{checkpoint}/{name}")
        self._initial = (
            tables.empty(spark, schema) if initial is None else initial.to(schema)
        )
        self._written: set[int] = set()

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state snapshot from the previous micro-batch."""
        return self._left_by(batch.number - 1)

    def leave(self, batch: MicroBatch, state_df: DataFrame) -> None:
        """Save the snapshot for the next micro-batch, and delete this run's snapshot that retries no longer need."""
        if not self._copy(batch.number).exists():
            write_atomically(state_df.to(self.schema), self._copy(batch.number))
            self._written.add(batch.number)
        if batch.number - 2 in self._written:
            self._written.remove(batch.number - 2)
            self._copy(batch.number - 2).discard()

    def latest(self) -> DataFrame:
        """Return the most recent state snapshot."""
        return self._left_by(int(self.folder.last_name("[0-9]*") or -1))

    def _copy(self, batch_id: int) -> SharedPath:
        return self.folder / f"{batch_id:012d}"

    def _left_by(self, batch_id: int) -> DataFrame:
        return (
            self._initial
            if batch_id < 0
            else tables.read_parquet(self.spark, self._copy(batch_id).path, self.schema)
        )
