"""Stream scoring in event-time order, at the cost of a short buffering delay."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from txnlens import schemas
from txnlens.functions.rules import LIVE_RULES, FraudRules
from txnlens.functions.times import timestamp_literal, micros, micros_between
from txnlens.operators.ledger import latest_time
from txnlens.operators.messages import (
    select_accepted,
    select_rejected,
    decode_for_cache,
)
from txnlens.operators.scoring import EVENT_ORDER
from txnlens.plans.ingest import open_quarantine
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.topics import RECEIPT_ORDER, replay
from txnlens.streaming.anchors import PersistentAnchors, append_to_ledger
from txnlens.streaming.runner import (
    END_OF_INPUT,
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    CheckpointedState,
    Sink,
    await_completion,
    start_foreach_batch,
)
from txnlens.workspace import new_output_path

LATE = "LATE"


@dataclass(frozen=True)
class EventTimeScorer:
    """Buffers each payment until no earlier payment can still arrive on time, then scores it.

    ``patience`` is the allowed lateness: payments that take longer to reach the broker are routed to
    ``late`` for batch scoring. Buffering uses broker time, because with an event-time watermark one
    producer whose clock runs ahead would make all other payments appear late.
    """

    ledger: AppendTable
    late: Sink
    quarantine: Sink
    checkpoint: str
    rules: FraudRules = LIVE_RULES
    patience: timedelta = timedelta(minutes=10)

    def start(
        self, messages: DataFrame, trigger: timedelta | None = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start the query or resume from the checkpoint. Messages must arrive in ``received_at`` order."""
        if self.ledger.has(END_OF_INPUT):
            raise RuntimeError(
                "The held payments have been released, so this stream cannot go on."
            )
        return start_foreach_batch(
            decode_for_cache(messages),
            partial(self._process, *self._state()),
            self.checkpoint,
            trigger,
        )

    def release(self) -> None:
        """Score and flush all buffered payments. Call this only after the input has permanently ended."""
        buffer, anchors = self._state()
        append_to_ledger(self.ledger, anchors.score(buffer.latest()), END_OF_INPUT)

    def _state(self) -> tuple[CheckpointedState, PersistentAnchors]:
        spark = self.ledger.spark
        buffer = CheckpointedState(spark, self.checkpoint, "held", schemas.HISTORY)
        return buffer, PersistentAnchors(
            spark, self.checkpoint, self.rules, EVENT_ORDER
        )

    def _process(
        self, buffer: CheckpointedState, anchors: PersistentAnchors, batch: MicroBatch
    ) -> None:
        decoded = batch.keep(batch.rows)
        is_late = micros_between("timestamp", "received_at") > micros(self.patience)
        is_ready = col("timestamp") < timestamp_literal(
            latest_time(decoded, "received_at") - self.patience
        )
        pending = buffer.before(batch).union(select_accepted(decoded).filter(~is_late))
        other_writes = (
            lambda: self.late.write(
                select_accepted(decoded).filter(is_late), batch.token
            ),
            lambda: self.quarantine.write(select_rejected(decoded), batch.token),
            lambda: buffer.leave(batch, pending.filter(~is_ready)),
        )
        anchors.settle(batch, pending.filter(is_ready), self.ledger, *other_writes)


def score_stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored topic in event-time order and return the results, with late payments flagged LATE."""
    output_dir = new_output_path(spark, "event-time-scorer")
    ledger = AppendTable(spark, f"{output_dir}/ledger", schemas.SCORED)
    late_table = AppendTable(spark, f"{output_dir}/late", schemas.HISTORY)
    scorer = EventTimeScorer(
        ledger,
        late_table,
        open_quarantine(spark, f"{output_dir}/quarantine"),
        f"{output_dir}/checkpoint",
    )
    await_completion(
        scorer.start(
            replay(tables.messages(spark, data_dir), RECEIPT_ORDER),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    scorer.release()
    columns = ["txn_id", "user_id", "timestamp"]
    return (
        ledger.read()
        .select(*columns, "fraud_flag")
        .union(late_table.read().select(*columns, lit(LATE)))
    )
