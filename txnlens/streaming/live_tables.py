"""Tables maintained by streaming queries. Each table shares a base directory with its checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnlens.sources.commits import UpsertTable
from txnlens.streaming.runner import (
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    await_completion,
    start_foreach_batch,
)

# Arguments: input stream, target table, checkpoint directory and trigger interval.
Maintainer = Callable[[DataFrame, UpsertTable, str, timedelta | None], StreamingQuery]


def _upsert(table: UpsertTable, batch: MicroBatch) -> None:
    if table.has(batch.token):
        # The batch is already committed, but Spark only updates the state store if it is evaluated.
        batch.rows.write.format("noop").mode("append").save()
    else:
        table.write(batch.rows, batch.token)


def make_upsert_maintainer(aggregate: Callable[[DataFrame], DataFrame]) -> Maintainer:
    """Return a maintainer that runs ``aggregate`` in update mode and upserts the changed rows."""

    def start_query(
        stream_df: DataFrame,
        table: UpsertTable,
        checkpoint: str,
        trigger: timedelta | None,
    ) -> StreamingQuery:
        return start_foreach_batch(
            aggregate(stream_df), partial(_upsert, table), checkpoint, trigger, "update"
        )

    return start_query


@dataclass(frozen=True)
class LiveTable:
    """A table's key and value schemas, and the streaming query that maintains it."""

    keys: StructType
    values: StructType
    maintain: Maintainer

    def open(self, spark: SparkSession, base_dir: str) -> UpsertTable:
        """Open the table. Any session can read it, even while the query is running."""
        return UpsertTable(
            spark,
            f"{base_dir}/table",
            StructType([*self.keys, *self.values]),
            self.keys.names,
        )

    def start(
        self,
        stream_df: DataFrame,
        base_dir: str,
        trigger: timedelta | None = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Start maintaining the table, or resume from its checkpoint."""
        return self.maintain(
            stream_df,
            self.open(stream_df.sparkSession, base_dir),
            f"{base_dir}/checkpoint",
            trigger,
        )

    def catch_up(self, stream_df: DataFrame, base_dir: str) -> DataFrame:
        """Process all currently available input and return the table's contents."""
        await_completion(self.start(stream_df, base_dir, AVAILABLE_NOW_TRIGGER))
        return self.open(stream_df.sparkSession, base_dir).read()
