"""Streaming fraud scorer that writes scored payments to the ledger and quarantines invalid messages."""

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from txnlens import schemas
from txnlens.functions.rules import LIVE_RULES, WIDE_GAP_RULES, FraudRules
from txnlens.operators.messages import (
    select_accepted,
    select_rejected,
    decode_for_cache,
)
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.plans.audits import ledger_anchors
from txnlens.plans.ingest import open_quarantine
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.topics import RECEIPT_ORDER, replay
from txnlens.streaming.anchors import ExpiringAnchors, PersistentAnchors
from txnlens.streaming.runner import (
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Sink,
    await_completion,
    start_foreach_batch,
)
from txnlens.workspace import materialize, new_output_path

IDLE_TIMEOUT = timedelta(minutes=10)

SCORED_WITH_ANCHOR = schemas.extend(schemas.SCORED, anchor_txn_id=LongType())


@dataclass(frozen=True)
class Scorer:
    """Scores each micro-batch with the batch operator, persisting per-user anchor state across batches.

    Each user's messages must arrive in order, as in a topic keyed by user; otherwise use
    ``UnkeyedScorer``. Results are independent of micro-batch boundaries, and a high-volume user's
    rows are distributed across tasks. With Parquet table sinks, each message is written exactly once.

    Attributes:
        idle_limit: A user's anchor expires once they have been inactive for longer than this,
            measured by broker timestamps. ``None`` disables expiry.
        max_lag: Wall-clock time to retain a user's state after their last message, even if other
            users' timestamps suggest that the user is idle. This allows for partition lag and clock
            skew between partitions. Zero is sufficient for a stream ordered by ``received_at``.
        anchors: Initial anchors for a new checkpoint; see ``ledger_anchors``.
    """

    ledger: Sink
    quarantine: Sink
    checkpoint: str
    rules: FraudRules = LIVE_RULES
    idle_limit: timedelta | None = IDLE_TIMEOUT
    max_lag: timedelta = timedelta(hours=1)
    anchors: DataFrame | None = None

    def start(
        self, messages: DataFrame, trigger: timedelta | None = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start scoring a stream of ``txn_id``, ``received_at`` and ``value``, or resume from the checkpoint."""
        spark = messages.sparkSession
        if self.idle_limit is None:
            anchor_state = PersistentAnchors(
                spark, self.checkpoint, self.rules, ARRIVAL_ORDER, self.anchors
            )
        else:
            anchor_state = ExpiringAnchors(
                spark,
                self.checkpoint,
                self.rules,
                self.idle_limit,
                self.max_lag,
                self.anchors,
            )
        return start_foreach_batch(
            decode_for_cache(messages),
            partial(self._process, anchor_state),
            self.checkpoint,
            trigger,
        )

    def catch_up(self, messages: DataFrame) -> None:
        """Score all currently available messages, blocking until the query completes."""
        await_completion(self.start(messages, AVAILABLE_NOW_TRIGGER))

    def _process(self, anchor_state: PersistentAnchors, batch: MicroBatch) -> None:
        decoded = batch.keep(batch.rows)
        write_rejected = partial(
            self.quarantine.write, select_rejected(decoded), batch.token
        )
        anchor_state.settle(
            batch, select_accepted(decoded), self.ledger, write_rejected
        )


def create_replay_scorer(
    spark: SparkSession, output_dir: str, schema: StructType = schemas.SCORED
) -> Scorer:
    """Create a scorer for a bounded replay, with anchor expiry disabled and all files under ``output_dir``."""
    ledger = AppendTable(spark, f"{output_dir}/ledger", schema)
    return Scorer(
        ledger,
        open_quarantine(spark, f"{output_dir}/quarantine"),
        f"{output_dir}/checkpoint",
        idle_limit=None,
    )


def score_stream_to_ledger(
    spark: SparkSession, data_dir: str, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Replay the stored topic through the streaming scorer and return the resulting ledger."""
    scorer = replace(
        create_replay_scorer(spark, new_output_path(spark, "scorer")), rules=rules
    )
    scorer.catch_up(replay(tables.messages(spark, data_dir), ARRIVAL_ORDER))
    return scorer.ledger.read()


def score_stream_wide_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scorer with a six-hour gap, so many results depend on earlier micro-batches."""
    return score_stream_to_ledger(spark, data_dir, WIDE_GAP_RULES)


def score_stream_idle_expiry(
    spark: SparkSession, data_dir: str, idle_limit: timedelta | None = IDLE_TIMEOUT
) -> DataFrame:
    """Score the stored topic with bounded state and report whether each payment had an anchor."""
    scorer = replace(
        create_replay_scorer(
            spark, new_output_path(spark, "scorer"), SCORED_WITH_ANCHOR
        ),
        idle_limit=idle_limit,
    )
    replace(scorer, max_lag=timedelta(0)).catch_up(
        replay(tables.messages(spark, data_dir), RECEIPT_ORDER)
    )
    had_anchor = col("anchor_txn_id").isNotNull().alias("had_anchor")
    return scorer.ledger.read().select("txn_id", "user_id", had_anchor, "fraud_flag")


def score_stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored topic, seeding anchors from the ledger to check each user's first message against history."""
    initial_anchors = materialize(
        ledger_anchors(tables.ledger(spark, data_dir)), "anchors"
    )
    scorer = replace(
        create_replay_scorer(
            spark, new_output_path(spark, "scorer"), SCORED_WITH_ANCHOR
        ),
        anchors=initial_anchors,
    )
    scorer.catch_up(replay(tables.messages(spark, data_dir), ARRIVAL_ORDER))
    return scorer.ledger.read().select(
        "txn_id", "user_id", "anchor_txn_id", "fraud_flag"
    )
