"""Scoring as a stateful stream transformation, with anchors kept in Spark's state store.

The output can feed any streaming sink. Spark calls Python once per state entry per micro-batch, and each
call costs as much as scoring thousands of payments, so users are hashed into groups that share an entry.
A micro-batch processes only the groups that have new payments or an expiring anchor.

All of a user's payments in a micro-batch are scored by one task. To avoid skew, ``score_backlog``
routes hot keys (users with enough rows to fill a task) through the sliced batch operator instead.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType

from txnlens import schemas
from txnlens.functions.rules import (
    FRAUD,
    LIVE_RULES,
    NORMAL,
    FraudRules,
    is_high_value,
    is_scorable,
)
from txnlens.functions.times import micros
from txnlens.operators.anchor_scan import encode_locations, mark_trusted
from txnlens.operators.messages import select_accepted, decode
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.operators.timeline import slice_sizes
from txnlens.session import parallelism
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.topics import replay
from txnlens.streaming.anchors import PersistentAnchors
from txnlens.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    drain_to_parquet,
    await_completion,
    start_foreach_batch,
)
from txnlens.streaming.scorer import IDLE_TIMEOUT
from txnlens.workspace import new_output_path

STATE_GROUPS = 4096

_GROUP_MESSAGES = 20_000
_GROUPS_PER_TASK = 8
_SAMPLES_PER_BUSY_USER = 64
# The group count, followed by parallel arrays holding each user's anchor and last-seen processing time.
_GROUP_STATE = "groups bigint, users array<bigint>, locations array<string>, micros array<bigint>, seen array<bigint>"
_ANCHOR_TYPES = {
    "user_id": "int64",
    "location": "object",
    "timestamp": "int64",
    "seen": "int64",
}


def score_stream(
    payments: DataFrame,
    rules: FraudRules = LIVE_RULES,
    order: Sequence[str] = ARRIVAL_ORDER,
    state_ttl: timedelta | None = IDLE_TIMEOUT,
    groups: int = STATE_GROUPS,
) -> DataFrame:
    """Add ``fraud_flag`` to a stream of payments, scoring each micro-batch in the given order.

    A user's anchor is evicted after ``state_ttl`` of inactivity, measured in processing time.
    Pass ``None`` for a bounded run, since pending timeouts would prevent it from terminating.

    ``groups`` is the number of state entries that users are hashed into. It does not affect results, but
    is fixed for the lifetime of a checkpoint. Aim for a few hundred users per group; see ``state_groups``.
    """
    max_gap_micros, order = micros(rules.max_gap), list(order)
    ttl_millis = state_ttl and state_ttl // timedelta(milliseconds=1)

    def score_payments(
        pdf: pd.DataFrame, anchors: pd.DataFrame, now_millis: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        passed = pdf["passed"].to_numpy(copy=True)
        eligible = pdf[passed].assign(seen=now_millis)[anchors.columns]
        # A stable sort keeps each user's payments in order, after their anchor.
        combined = pd.concat([anchors, eligible], ignore_index=True).sort_values(
            "user_id", kind="stable"
        )
        location_codes = encode_locations(
            pa.array(combined["location"].to_numpy(), pa.string(), from_pandas=True)
        )
        trusted = combined[
            mark_trusted(
                combined["user_id"].to_numpy(),
                location_codes,
                combined["timestamp"].to_numpy(),
                max_gap_micros,
            )
        ]
        passed[passed] = np.isin(np.arange(len(anchors), len(combined)), trusted.index)
        latest_anchors = trusted.drop_duplicates("user_id", keep="last")
        last_seen = np.where(
            latest_anchors["user_id"].isin(pdf["user_id"]),
            now_millis,
            latest_anchors["seen"],
        )
        return pdf.assign(passed=passed), latest_anchors.assign(seen=last_seen)

    def score_group(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_groups, *state_arrays = (
            state.get if state.exists else (groups, [], [], [], [])
        )
        if stored_groups != groups:
            raise ValueError(
                f"The checkpoint keeps its anchors in {stored_groups} groups, not {groups}."
            )
        now_millis = state.getCurrentProcessingTimeMs()
        anchors = pd.DataFrame(
            {
                name: np.array(values, dtype)
                for (name, dtype), values in zip(_ANCHOR_TYPES.items(), state_arrays)
            }
        )
        if not state.hasTimedOut:
            scored, anchors = score_payments(
                pd.concat(chunks).drop(columns="group").sort_values(order),
                anchors,
                now_millis,
            )
            yield scored
        if ttl_millis:
            anchors = anchors[anchors["seen"] + ttl_millis > now_millis]
        if anchors.empty:
            state.remove()
            return
        state.update((groups, *(anchors[name].tolist() for name in _ANCHOR_TYPES)))
        if ttl_millis:
            state.setTimeoutDuration(
                int(anchors["seen"].min()) + ttl_millis - now_millis
            )

    # pandas conflates null with NaN and shifts time zones, so flag NaNs and pass timestamps as epoch microseconds.
    prepared = payments.where(is_scorable()).select(schemas.PAYMENT.names)
    prepared = prepared.withColumns(
        {"timestamp": unix_micros("timestamp"), "passed": ~is_high_value(rules)}
    )
    output_schema = schemas.extend(prepared.schema, is_nan=BooleanType())
    timeout = (
        GroupStateTimeout.ProcessingTimeTimeout
        if ttl_millis
        else GroupStateTimeout.NoTimeout
    )
    return (
        prepared.withColumns(
            {"is_nan": isnan("amount"), "group": pmod(xxhash64("user_id"), lit(groups))}
        )
        .groupBy("group")
        .applyInPandasWithState(
            score_group, output_schema, _GROUP_STATE, "append", timeout
        )
        .withColumn("timestamp", timestamp_micros("timestamp"))
        .withColumn(
            "amount", when(col("is_nan"), float("nan")).otherwise(col("amount"))
        )
        .withColumn("fraud_flag", when(col("passed"), NORMAL).otherwise(FRAUD))
        .select(schemas.SCORED.names)
    )


def state_groups(messages: DataFrame) -> int:
    """Return a group count that scales with the number of stored messages, so that each group stays small."""
    return max(
        _GROUPS_PER_TASK * parallelism(messages.sparkSession),
        messages.count() // _GROUP_MESSAGES,
    )


def busy_users(messages: DataFrame) -> list[int]:
    """Sample stored messages to find hot keys: users with enough rows to fill a task (at most about one per task)."""
    row_count = messages.count()
    _, hot_key_threshold = slice_sizes(messages.sparkSession, row_count)
    if row_count <= hot_key_threshold:
        return []
    fraction = min(1.0, _SAMPLES_PER_BUSY_USER / hot_key_threshold)
    sample_counts = (
        select_accepted(decode(messages.sample(fraction, seed=0)))
        .groupBy("user_id")
        .count()
    )
    return [
        user_id
        for user_id, _ in sample_counts.where(
            col("count") >= fraction * hot_key_threshold
        ).collect()
    ]


def score_backlog(
    messages: DataFrame,
    hot_keys: Sequence[int],
    output_dir: str,
    rules: FraudRules = LIVE_RULES,
    groups: int = STATE_GROUPS,
) -> DataFrame:
    """Score all available messages in a stream. ``hot_keys`` (user IDs) and ``groups`` affect only performance."""
    spark = messages.sparkSession
    payments = select_accepted(decode(messages))
    is_hot_key = col("user_id").isin(list(hot_keys))
    hot_key_ledger = AppendTable(spark, f"{output_dir}/busy/table", schemas.SCORED)
    anchors = PersistentAnchors(
        spark, f"{output_dir}/busy/checkpoint", rules, ARRIVAL_ORDER
    )

    def score_hot_keys(batch: MicroBatch) -> None:
        anchors.settle(batch, batch.keep(batch.rows), hot_key_ledger)

    if hot_keys:
        await_completion(
            start_foreach_batch(
                payments.where(is_hot_key),
                score_hot_keys,
                f"{output_dir}/busy/checkpoint",
                AVAILABLE_NOW_TRIGGER,
            )
        )
    scored_stream = score_stream(
        payments.where(~is_hot_key), rules, state_ttl=None, groups=groups
    )
    return drain_to_parquet(scored_stream, output_dir).union(hot_key_ledger.read())


def score_stream_keyed(
    spark: SparkSession, data_dir: str, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Score the stored topic using the state store and Spark's built-in Parquet sink. Hot keys are scored in slices."""
    messages = tables.messages(spark, data_dir)
    output_dir = new_output_path(spark, "keyed-scorer")
    return score_backlog(
        replay(messages, ARRIVAL_ORDER),
        busy_users(messages),
        output_dir,
        rules,
        state_groups(messages),
    )
