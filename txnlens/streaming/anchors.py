"""Persistent and expiring anchor state that scorers maintain across micro-batches."""

import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, now, unix_micros
from pyspark.sql.types import TimestampType

from txnlens import schemas
from txnlens.functions.rules import FraudRules
from txnlens.functions.times import (
    EPOCH,
    micros_to_datetime,
    timestamp_literal,
    add_duration,
)
from txnlens.operators.joins import Lookup
from txnlens.operators.scoring import latest_anchors, score, user_timeline
from txnlens.operators.sessions import number_sessions
from txnlens.operators.timeline import Timeline
from txnlens.session import run_concurrently
from txnlens.sources.commits import COMPACT_AFTER, StateTable
from txnlens.sources.topics import RECEIPT_ORDER
from txnlens.streaming.runner import MicroBatch, Sink

# Tracks when the user's last message was received (broker time) and scored (processing time).
USER_STATE = schemas.extend(
    schemas.ANCHOR, last_seen=TimestampType(), scored_at=TimestampType()
)


def open_anchors(spark: SparkSession, checkpoint: str) -> StateTable:
    """Open the user state table in a scorer's checkpoint directory."""
    return StateTable(spark, f"{checkpoint}/anchors", USER_STATE, ["user_id"])


def append_to_ledger(ledger: Sink, scored: DataFrame, token: str) -> None:
    """Write scored payments to the ledger with ``landed_at`` set to the current time."""
    ledger.write(scored.withColumn("landed_at", current_timestamp()), token)


class PersistentAnchors:
    """Anchors that never expire. Each micro-batch reads its users' anchors and upserts those that change."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        rules: FraudRules,
        order: Sequence[str],
        initial: DataFrame | None = None,
    ):
        self.table = open_anchors(spark, checkpoint)
        self.rules = rules
        self.order = order
        self._initial = initial

    def score(self, payments: DataFrame) -> DataFrame:
        """Score payments, which must be scorable, starting from the stored anchors."""
        user_lookup = Lookup.of(payments, "user_id")
        timeline = Timeline.of(payments, ["user_id"], self.order, user_lookup.count)
        return score(
            payments, self.rules, timeline, self.table.read(user_lookup.narrow)
        )

    def settle(
        self,
        batch: MicroBatch,
        payments: DataFrame,
        ledger: Sink,
        *other_writes: Callable[[], None],
    ) -> None:
        """Write scored payments to the ledger, then update the anchors concurrently with ``other_writes``."""
        if self.table.has(batch.token):
            # This retried batch is already committed. Still read its rows so that progress metrics count them.
            finalize_batch = payments.count
        else:
            if self._initial is not None and self.table.is_new():
                self.table.write(
                    self._initial.withColumn("scored_at", now()).repartitionByRange(
                        "user_id"
                    )
                )
            scored, finalize_batch = self._judge(batch, payments)
            append_to_ledger(ledger, scored, batch.token)
        run_concurrently(payments.sparkSession, finalize_batch, *other_writes)

    def _judge(
        self, batch: MicroBatch, payments: DataFrame
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the scored payments and a callback that writes the updated anchors."""
        scored = batch.keep(self.score(payments))
        return scored, partial(
            self.table.write, latest_anchors(scored, self.order), batch.token
        )


class ExpiringAnchors(PersistentAnchors):
    """Anchors that expire when their user is idle, regardless of other users' activity.

    Evicting expired anchors only reclaims space, so it is deferred to periodic compaction.
    Users scored within the last ``max_lag`` of processing time are not evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        rules: FraudRules,
        idle_limit: timedelta,
        max_lag: timedelta,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, checkpoint, rules, RECEIPT_ORDER, initial)
        self.idle_limit = idle_limit
        self.max_lag = max_lag
        self.table.compact_after = None
        self._swept_clock = EPOCH
        self._swept_at = time.monotonic()

    def _is_sweep_due(self, broker_time: datetime) -> bool:
        """Return whether broker and processing time have both advanced enough to evict users, or compaction is due."""
        max_lag_elapsed = (
            time.monotonic() - self._swept_at >= self.max_lag.total_seconds()
        )
        idle_limit_elapsed = abs(broker_time - self._swept_clock) > self.idle_limit
        return (
            max_lag_elapsed and idle_limit_elapsed
        ) or self.table.writes_since_snapshot() >= COMPACT_AFTER

    def _judge(
        self, batch: MicroBatch, payments: DataFrame
    ) -> tuple[DataFrame, Callable[[], None]]:
        min_received, max_received = payments.agg(
            unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
        ).first()
        # For warm-start users, last_seen defaults to the arrival time of the first message after the start.
        defaults = {
            "last_seen": coalesce(
                "last_seen", timestamp_literal(micros_to_datetime(min_received))
            )
        }
        previous_state = self.table.read(
            Lookup.of(payments, "user_id").narrow
        ).withColumns(defaults)
        scored, updated_state = score_sessions(
            payments,
            previous_state,
            self.rules,
            self.idle_limit,
            self.order,
            batch.keep,
        )
        broker_time = micros_to_datetime(max_received)
        is_recently_scored = add_duration("scored_at", self.max_lag) > now()
        is_active = col("last_seen") >= timestamp_literal(broker_time - self.idle_limit)

        def update_state() -> None:
            self.table.write(updated_state, batch.token)
            if max_received is not None and self._is_sweep_due(broker_time):
                self.table.compact(
                    lambda state: state.withColumns(defaults).filter(
                        is_active | is_recently_scored
                    )
                )
                self._swept_clock, self._swept_at = broker_time, time.monotonic()

        return scored, update_state


def score_sessions(
    payments: DataFrame,
    user_state: DataFrame,
    rules: FraudRules,
    idle_limit: timedelta,
    order: Sequence[str],
    keep: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Score each user session independently. A gap longer than ``idle_limit`` ends a session.

    ``user_state`` holds the current ``USER_STATE`` rows, each treated as an earlier message. ``order``
    must start with ``received_at``, and ``keep`` caches a DataFrame. Returns the scored payments and
    the state of each user's latest session. The caller evicts sessions that no message can still extend.
    """
    timeline = user_timeline(payments, order)
    session_keys = ["user_id", "session"]
    combined = payments.unionByName(
        user_state.withColumnRenamed("last_seen", "received_at"),
        allowMissingColumns=True,
    )
    sessionized = keep(
        timeline.unsliced(number_sessions(combined, timeline, idle_limit))
    )

    new_payments = sessionized.filter(col("txn_id").isNotNull()).select(
        *payments.columns, "session"
    )
    anchors = sessionized.filter(col("txn_id").isNull()).select(
        *schemas.ANCHOR.names, "session"
    )
    scored = keep(
        score(
            new_payments, rules, Timeline.of(new_payments, session_keys, order), anchors
        )
    )

    latest_sessions = sessionized.groupBy("user_id").agg(
        F.max("session").alias("session"),
        F.max("received_at").alias("last_seen"),
        F.max(coalesce("scored_at", current_timestamp())).alias("scored_at"),
    )
    return scored, latest_anchors(scored, order, session_keys, earlier=anchors).join(
        latest_sessions, session_keys
    )
