"""Approximate heavy-hitter detection on the topic, without a counter for every user."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from txnlens import schemas
from txnlens.operators.messages import select_accepted, decode
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.sources import tables
from txnlens.sources.topics import replay
from txnlens.streaming.runner import (
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    CheckpointedState,
    await_completion,
    start_foreach_batch,
)
from txnlens.workspace import new_output_path

# The row with a null user_id holds the total message count.
USER_COUNTER = schemas.record(user_id=LongType(), messages=LongType())


class HeavyHitters:
    """Tracks a stream's most frequent users with a fixed number of counters (Misra and Gries, 1982).

    After each micro-batch, all counters are decremented by the largest evicted count. Estimates never
    exceed the true count, and undercount by at most ``1 / (num_counters + 1)`` of all messages.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, num_counters: int = 1000):
        self.checkpoint = checkpoint
        self.counters = num_counters
        self.summary = CheckpointedState(spark, checkpoint, "counters", USER_COUNTER)

    def start(
        self, payments: DataFrame, trigger: timedelta | None = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start counting, or resume from the checkpoint."""
        return start_foreach_batch(
            payments.select("user_id").dropna(), self._process, self.checkpoint, trigger
        )

    def with_share(self, min_share: float) -> DataFrame:
        """Return every user who may account for at least ``min_share`` of the messages so far."""
        summary = self.summary.latest()
        total = summary.select(F.max("messages")).scalar()
        candidates = summary.dropna().filter(
            col("messages") >= total * (min_share - 1 / self.counters)
        )
        return candidates.select(
            "user_id",
            col("messages").alias("estimated_count"),
            total.alias("total_count"),
        )

    def _process(self, batch: MicroBatch) -> None:
        increments = batch.rows.select(explode(array("user_id", lit(None))), lit(1))
        capacity = self.counters + 1
        count = col("messages")
        decrement = when(F.count("*") > capacity, F.min(count)).otherwise(0)
        updated_summary = (
            self.summary.before(batch)
            .union(increments)
            .groupBy("user_id")
            .agg(F.sum(count).alias("messages"))
            .orderBy(count.desc(), "user_id")
            .limit(capacity + 1)
            .agg(
                collect_list(struct("user_id", "messages")).alias("counters"),
                decrement.alias("floor"),
            )
            .select("floor", inline("counters"))
            .withColumn(
                "messages",
                when(col("user_id").isNull(), count).otherwise(count - col("floor")),
            )
        )
        self.summary.leave(batch, updated_summary.filter(count > 0))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who sent roughly 1% or more of the messages in the stored topic."""
    heavy_hitters = HeavyHitters(spark, new_output_path(spark, "heavy-users"))
    await_completion(
        heavy_hitters.start(
            select_accepted(
                decode(replay(tables.messages(spark, data_dir), ARRIVAL_ORDER))
            ),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return heavy_hitters.with_share(0.01)
