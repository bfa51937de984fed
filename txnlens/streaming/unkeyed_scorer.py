"""Streaming scorer for unkeyed topics, where a user's payments span partitions with different lags."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, TimestampType

from txnlens import schemas
from txnlens.functions.rules import LIVE_RULES, FraudRules
from txnlens.functions.times import micros
from txnlens.operators.messages import select_rejected, decode_for_cache
from txnlens.session import cached, run_concurrently
from txnlens.sources.files import SharedPath
from txnlens.streaming.anchors import USER_STATE, append_to_ledger, score_sessions
from txnlens.streaming.range_log import DAWN, DUSK, RangePartitionedTable
from txnlens.streaming.runner import (
    END_OF_INPUT,
    LIVE_TRIGGER,
    MicroBatch,
    CheckpointedState,
    Sink,
    start_foreach_batch,
)
from txnlens.streaming.scorer import IDLE_TIMEOUT

MERGED_ORDER = ("received_at", "topic_partition", "txn_id")
BUFFERED_PAYMENT = schemas.extend(schemas.HISTORY, topic_partition=IntegerType())
PARTITION_WATERMARK = schemas.record(
    topic_partition=IntegerType(), received_at=TimestampType(), judged_up_to=LongType()
)


def _get_scored_watermark(watermarks: DataFrame) -> int:
    return watermarks.agg(coalesce(F.max("judged_up_to"), lit(DAWN))).first()[0]


class MergeState(NamedTuple):
    """State tables for per-partition watermarks, buffered payments and per-user anchors."""

    clocks: CheckpointedState
    held: RangePartitionedTable
    users: CheckpointedState


@dataclass(frozen=True)
class UnkeyedScorer:
    """Merges partitions by broker timestamp and scores a payment once every partition's watermark passes it.

    Each partition must be ordered by ``received_at``. Results are then independent of partition
    lag and micro-batch boundaries, and an anchor is evicted only when the slowest partition's
    watermark passes the user's idle timeout. An idle partition blocks scoring for all partitions.

    Attributes:
        partitions: All partition IDs of the topic, including partitions that start receiving data later.
    """

    ledger: Sink
    quarantine: Sink
    checkpoint: str
    partitions: Sequence[int]
    rules: FraudRules = LIVE_RULES
    idle_limit: timedelta = IDLE_TIMEOUT

    def start(
        self, messages: DataFrame, trigger: timedelta | None = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start scoring a message stream with a ``topic_partition`` column, or resume from the checkpoint."""
        spark = messages.sparkSession
        if self._end_marker(spark).exists():
            raise RuntimeError(
                "The held payments have been released, so this stream cannot go on."
            )
        normalized = messages.select(schemas.PARTITIONED_MESSAGE.names).fillna(
            0, ["topic_partition"]
        )
        return start_foreach_batch(
            decode_for_cache(normalized),
            partial(self._process, self.state(spark)),
            self.checkpoint,
            trigger,
        )

    def release(self, spark: SparkSession) -> None:
        """Score and flush all buffered payments. Call only at end of input, as the stream cannot be resumed."""
        state = self.state(spark)
        self._end_marker(spark).make_folder()
        with ExitStack() as cache_stack:
            buffered = state.held.read(
                received_at=[(_get_scored_watermark(state.clocks.latest()), DUSK)]
            )
            scored, _ = self._score(
                buffered,
                state.users.latest(),
                lambda df: cache_stack.enter_context(cached(df)),
            )
            append_to_ledger(self.ledger, scored, END_OF_INPUT)

    def state(self, spark: SparkSession) -> MergeState:
        """Open the state tables stored alongside the source offsets in the checkpoint directory."""
        watermark_state = CheckpointedState(
            spark, self.checkpoint, "clocks", PARTITION_WATERMARK
        )
        user_state = CheckpointedState(spark, self.checkpoint, "anchors", USER_STATE)
        return MergeState(
            watermark_state,
            RangePartitionedTable(
                spark, f"{self.checkpoint}/held", BUFFERED_PAYMENT, ["received_at"]
            ),
            user_state,
        )

    def _end_marker(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, f"{self.checkpoint}/{END_OF_INPUT}")

    def _score(
        self,
        payments: DataFrame,
        user_state: DataFrame,
        keep: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        return score_sessions(
            payments, user_state, self.rules, self.idle_limit, MERGED_ORDER, keep
        )

    def _slowest(self, watermarks: DataFrame) -> int:
        """Return the minimum partition watermark in epoch microseconds. No earlier message can still arrive."""
        watermark_by_partition = dict(
            watermarks.select("topic_partition", unix_micros("received_at")).collect()
        )
        if unknown_partitions := watermark_by_partition.keys() - set(self.partitions):
            raise ValueError(
                f"The topic also has the partitions {sorted(unknown_partitions)}."
            )
        return min(
            (
                watermark_by_partition.get(partition, DAWN)
                for partition in self.partitions
            ),
            default=DAWN,
        )

    def _process(self, state: MergeState, batch: MicroBatch) -> None:
        decoded = batch.keep(batch.rows)
        previous_watermarks = state.clocks.before(batch)
        received_times = previous_watermarks.drop("judged_up_to").union(
            decoded.select("topic_partition", "received_at")
        )
        watermarks = batch.keep(
            received_times.groupBy("topic_partition").agg(
                F.max("received_at").alias("received_at")
            )
        )
        # Keep the global watermark monotonic, even if a newly added partition starts at an earlier timestamp.
        scored_watermark = _get_scored_watermark(previous_watermarks)
        global_watermark = max(scored_watermark, self._slowest(watermarks))
        is_ready = unix_micros("received_at") < global_watermark
        is_active = unix_micros("last_seen") >= global_watermark - micros(
            self.idle_limit
        )

        new_payments = decoded.filter(isnull("reject_reason")).select(
            BUFFERED_PAYMENT.names
        )
        ready_payments = state.held.read(
            received_at=[(scored_watermark, global_watermark - 1)]
        ).union(new_payments.filter(is_ready))
        scored, user_state = self._score(
            ready_payments, state.users.before(batch), batch.keep
        )
        append_to_ledger(self.ledger, scored, batch.token)
        run_concurrently(
            decoded.sparkSession,
            lambda: self.quarantine.write(select_rejected(decoded), batch.token),
            lambda: state.clocks.leave(
                batch, watermarks.withColumn("judged_up_to", lit(global_watermark))
            ),
            lambda: state.held.add(new_payments.filter(~is_ready), batch.token),
            lambda: state.users.leave(batch, user_state.filter(is_active)),
        )
        state.held.forget("received_at", scored_watermark)
