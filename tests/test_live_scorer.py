"""Test the streaming scorer across micro-batches, crashes and restarts. The malformed messages are synthetic."""

import time
from dataclasses import replace
from datetime import timedelta
from itertools import batched
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    MicroBatchSource,
    as_message,
    assert_tables_equal,
    time_at,
    collect_by_key,
    fail_after_write,
    make_df,
    payment,
    get_physical_plan,
    records,
    run_sql,
)
from txnlens import schemas
from txnlens.functions.rules import FraudRules
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.sources.commits import AppendTable
from txnlens.streaming import recovery
from txnlens.streaming.anchors import PersistentAnchors, open_anchors
from txnlens.streaming.event_time import EventTimeScorer
from txnlens.streaming.keyed_scorer import busy_users, score_stream, state_groups
from txnlens.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    drain_to_parquet,
    await_completion,
    start_foreach_batch,
)
from txnlens.streaming.scorer import IDLE_TIMEOUT, create_replay_scorer
from txnlens.streaming.scorer_sql import SCORE_STREAM_TO_LEDGER
from txnlens.streaming.unkeyed_scorer import UnkeyedScorer


def sent(txn_id: int, seconds: float = 0, **fields) -> dict:
    return as_message(payment(txn_id, seconds, **fields))


def garbled(txn_id: int, seconds: float = 0) -> dict:
    return {
        "txn_id": txn_id,
        "received_at": time_at(seconds),
        "value": b'{"user_id": \xff',
    }


def get_flag_initials(ledger) -> str:
    return "".join(row["fraud_flag"][0] for row in records(ledger, "txn_id"))


def wait_for(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def topic(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "topic")


@pytest.fixture
def scorer(spark, tmp_path):
    return create_replay_scorer(spark, str(tmp_path / "scorer"))


def test_reference_cases_match_across_micro_batches(topic, scorer):
    rows = sorted(
        map(as_message, brute_force.build_case_payments()),
        key=lambda row: row["txn_id"],
    )
    scorer.catch_up(topic.send(*map(list, batched(rows, len(brute_force.CASES)))))
    brute_force.assert_case_flags(
        collect_by_key(scorer.ledger.read(), "txn_id", "fraud_flag")
    )


def test_small_micro_batch_writes_one_file_and_preserves_session_config(
    spark, topic, scorer
):
    original_conf = spark.conf.getAll
    scorer.catch_up(topic.send([sent(n, user_id=n) for n in range(100)]))
    assert len(scorer.ledger.read().inputFiles()) == 1
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("crashing", ["ledger", "quarantine"])
def test_supervised_scorer_restarts_after_crash_and_writes_exactly_once(
    topic, scorer, monkeypatch, crashing
):
    stream = topic.send(
        [sent(1), garbled(2)], [sent(3, 500), garbled(4)], [sent(5, 1000, location="B")]
    )
    fail_after_write(monkeypatch, getattr(scorer, crashing), 2)
    log = list(
        recovery.supervise_query(
            lambda: scorer.start(stream, AVAILABLE_NOW_TRIGGER),
            backlog=recovery.make_backlog_estimator(5),
        )
    )
    progress = [
        (entry.attempt, entry.batch_number, entry.backlog_rows) for entry in log
    ]
    assert progress == [(1, 0, 3), (2, 1, 1), (2, 2, 0)]
    assert get_flag_initials(scorer.ledger.read()) == "NNF"
    quarantined = records(scorer.quarantine.read(), "txn_id")
    assert quarantined == [
        garbled(txn_id) | {"reject_reason": "malformed"} for txn_id in (2, 4)
    ]


def test_supervisor_raises_after_max_restarts(topic, tmp_path):
    stream, queries = topic.send([sent(1)]), []

    def start_query():
        queries.append(
            start_foreach_batch(
                stream, lambda batch: 1 / 0, str(tmp_path / "checkpoint")
            )
        )
        return queries[-1]

    with pytest.raises(StreamingQueryException):
        list(recovery.supervise_query(start_query, restarts=1))
    assert [query.isActive for query in queries] == [False, False]


def test_supervisor_detects_stalled_query(topic, tmp_path):
    query = start_foreach_batch(
        topic.send([sent(1)]), lambda batch: time.sleep(6), str(tmp_path / "checkpoint")
    )
    with pytest.raises(recovery.QueryStalledError):
        list(
            recovery.supervise_query(
                lambda: query, restarts=0, stall_after=timedelta(seconds=1.5)
            )
        )


def test_supervisor_detects_hung_source_after_idle_trigger():
    query = Mock(
        recentProgress=[], status={"isDataAvailable": False, "isTriggerActive": True}
    )
    query.awaitTermination.return_value = False
    with pytest.raises(recovery.QueryStalledError):
        list(
            recovery.supervise_query(
                lambda: query, restarts=0, stall_after=timedelta(seconds=0.05)
            )
        )


@pytest.mark.parametrize("sizes", [(3,), (1, 2), (2, 1), (1, 1, 1)])
def test_other_users_timestamps_do_not_expire_anchor(topic, scorer, sizes):
    rows = iter([sent(1), sent(2, 900, user_id=2), sent(3, 60, location="B")])
    replace(scorer, idle_limit=IDLE_TIMEOUT).catch_up(
        topic.send(*([next(rows) for _ in range(n)] for n in sizes))
    )
    assert get_flag_initials(scorer.ledger.read()) == "NNF"


def test_idle_state_is_evicted_only_after_max_lag(spark, topic, scorer):
    expiring_scorer = replace(scorer, idle_limit=IDLE_TIMEOUT)
    state = open_anchors(spark, scorer.checkpoint)
    expiring_scorer.catch_up(topic.send([sent(1), sent(2, 900, user_id=2)]))
    assert set(collect_by_key(state.read(), "user_id", "last_seen")) == {1, 2}
    replace(expiring_scorer, max_lag=timedelta(milliseconds=1)).catch_up(
        topic.send([sent(3, 901, user_id=3)])
    )
    assert set(collect_by_key(state.read(), "user_id", "last_seen")) == {2, 3}


def test_micro_batch_writes_only_updated_anchors(spark, topic, scorer):
    initial_anchors = (
        spark.range(50_000)
        .selectExpr("id", "-id", "'B'", f"timestamp'{time_at()}'")
        .toDF(*schemas.ANCHOR.names)
    )
    replace(scorer, anchors=initial_anchors).catch_up(
        topic.send([sent(1, 60, user_id=5), sent(2, 700, user_id=40_000)])
    )
    assert get_flag_initials(scorer.ledger.read()) == "FN"
    anchors = PersistentAnchors(spark, scorer.checkpoint, FraudRules(), ARRIVAL_ORDER)
    assert sorted(
        collect_by_key(anchors.table.rows_by_token(), "token", "row_count").values()
    ) == [1, 50_000]
    scored_df = anchors.score(make_df(spark, [payment(3, user_id=7)], schemas.HISTORY))
    assert (
        "GreaterThanOrEqual(user_id,7), LessThanOrEqual(user_id,7)"
        in get_physical_plan(scored_df)
    )


def test_unkeyed_scorer_waits_for_slowest_partition(spark, tmp_path, scorer):
    def with_partition(partition: int, message: dict) -> dict:
        return message | {"topic_partition": partition}

    topic = MicroBatchSource(spark, tmp_path / "unkeyed", schemas.PARTITIONED_MESSAGE)
    unkeyed_scorer = UnkeyedScorer(
        scorer.ledger, scorer.quarantine, scorer.checkpoint, partitions=[0, 1]
    )
    fast_partition_rows = [
        with_partition(0, sent(2, 60, location="B")),
        with_partition(0, sent(4, 9000, location="B")),
    ]
    await_completion(
        unkeyed_scorer.start(
            topic.send(fast_partition_rows, [with_partition(1, sent(1))]),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    assert scorer.ledger.read().isEmpty()

    await_completion(
        unkeyed_scorer.start(
            topic.send([with_partition(1, garbled(3, 700))]), AVAILABLE_NOW_TRIGGER
        )
    )
    assert (
        get_flag_initials(scorer.ledger.read()) == "NF"
        and scorer.quarantine.read().count() == 1
    )
    assert unkeyed_scorer.state(spark).users.latest().isEmpty()

    unkeyed_scorer.release(spark)
    assert get_flag_initials(scorer.ledger.read()) == "NFN"
    with pytest.raises(RuntimeError, match="released"):
        unkeyed_scorer.start(topic.stream)


def test_only_hot_keys_bypass_state_store(spark, harsh):
    rows = [sent(n, user_id=7 if n % 3 == 0 else n) for n in range(90)]
    assert busy_users(make_df(harsh, rows, schemas.MESSAGE)) == [7]
    assert busy_users(make_df(spark, rows, schemas.MESSAGE)) == []


def test_idle_timeout_expires_anchor_and_evicts_state(spark, topic, scorer):
    first_batch = [
        sent(1, user_id=1),
        sent(2, user_id=2),
        sent(3, user_id=3),
        sent(4, user_id=4),
    ]
    keepalive_batch = [
        sent(6, 400, user_id=2, amount=6000.0),
        sent(7, 600, user_id=3, location="B"),
    ]
    late_batch = [
        sent(
            txn_id,
            60,
            user_id=txn_id - 7,
            location="B",
            received_at=time_at(600.000001),
        )
        for txn_id in (8, 9)
    ]
    expiring_scorer = replace(scorer, idle_limit=IDLE_TIMEOUT, max_lag=timedelta(0))
    expiring_scorer.catch_up(
        topic.send(first_batch, [garbled(5, 1)], keepalive_batch, late_batch)
    )
    assert get_flag_initials(scorer.ledger.read()) == "NNNN" + "FF" + "NF"
    state = open_anchors(spark, scorer.checkpoint)
    assert collect_by_key(state.read(), "user_id", "anchor_txn_id") == {
        1: 8,
        2: 2,
        3: 3,
    }
    assert state.folder.count("commit=*") == 2


def test_event_time_scorer_writes_only_finalized_flags(spark, tmp_path, topic, scorer):
    late_table = AppendTable(spark, str(tmp_path / "late"), schemas.HISTORY)
    event_time_scorer = EventTimeScorer(
        scorer.ledger, late_table, scorer.quarantine, scorer.checkpoint
    )
    await_completion(
        event_time_scorer.start(
            topic.send([sent(1, 300), sent(2, 9000, received_at=time_at(300))]),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    assert scorer.ledger.read().isEmpty()

    out_of_order = sent(3, 0, location="B", received_at=time_at(600))
    too_late = sent(4, 0, received_at=time_at(901))
    await_completion(
        event_time_scorer.start(
            topic.send([out_of_order, too_late]), AVAILABLE_NOW_TRIGGER
        )
    )
    assert collect_by_key(scorer.ledger.read(), "txn_id", "fraud_flag") == {
        1: "FRAUD",
        3: "NORMAL",
    }
    assert [row["txn_id"] for row in records(late_table.read())] == [4]

    event_time_scorer.release()
    event_time_scorer.release()
    assert get_flag_initials(scorer.ledger.read()) == "FNN"
    with pytest.raises(RuntimeError, match="released"):
        event_time_scorer.start(topic.stream)


@pytest.mark.parametrize(
    ("drill", "run"),
    [
        (recovery.score_stream_restart, "run_number"),
        (recovery.score_stream_replay_upsert, "first_run"),
    ],
)
def test_recovered_ledger_matches_uninterrupted_run(spark, awkward_dir, drill, run):
    ledger = drill(spark, awkward_dir)
    scored_df = ledger.drop(run)
    assert_tables_equal(
        scored_df,
        run_sql(awkward_dir, SCORE_STREAM_TO_LEDGER).select(scored_df.columns),
    )
    run_numbers = [row[run] for row in records(ledger, "txn_id")]
    assert run_numbers == sorted(run_numbers) and set(run_numbers) == {1, 2}


def test_recovery_split_gives_each_run_a_valid_message(spark):
    messages = make_df(
        spark, [*map(garbled, range(20)), sent(20), sent(21)], schemas.MESSAGE
    )
    assert messages.filter(recovery.first_half_filter(messages)).count() == 21


def test_supervisor_accounts_for_every_message(spark, awkward_dir):
    batches = records(
        recovery.score_stream_supervision(spark, awkward_dir), "batch_number"
    )
    assert len(batches) > 1 and batches[-1]["backlog_rows"] == 0
    assert all(
        batch["accounted_for"] and batch["rows_per_second"] > 0 for batch in batches
    )


def test_keyed_scorer_applies_custom_rules(harsh, tmp_path):
    rows = sorted(
        brute_force.generate_random_payments(seed=4), key=lambda row: row["txn_id"]
    )
    rules = FraudRules(threshold=2500, max_gap=timedelta(minutes=3))
    stream = MicroBatchSource(harsh, tmp_path / "payments", schemas.PAYMENT).send(
        rows[899::-1], rows[900:]
    )
    scored_df = drain_to_parquet(
        score_stream(stream, rules, state_ttl=None), str(tmp_path)
    )
    assert collect_by_key(
        scored_df, "txn_id", "fraud_flag"
    ) == brute_force.reference_fraud_flags(rows, ARRIVAL_ORDER, rules=rules)


def test_keyed_scorer_expires_anchor_by_processing_time(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "payments", schemas.PAYMENT)
    scored_df = score_stream(source.send([payment(1)]), state_ttl=timedelta(seconds=1))
    query = scored_df.writeStream.start(
        format="memory",
        queryName="expiring",
        checkpointLocation=str(tmp_path / "state"),
    )
    try:
        wait_for(
            lambda: any(
                state.numRowsRemoved
                for progress in query.recentProgress
                for state in progress.stateOperators
            )
        )
        source.send([payment(2, 60, location="B")])
        wait_for(lambda: spark.table("expiring").count() == 2)
    finally:
        query.stop()
    assert get_flag_initials(spark.table("expiring")) == "NN"


def test_keyed_scorer_stores_far_fewer_state_rows_than_users(spark, tmp_path):
    num_users = 10_000
    stream = MicroBatchSource(spark, tmp_path / "payments", schemas.PAYMENT).send(
        [payment(n, user_id=n) for n in range(num_users)]
    )
    writer = score_stream(stream, state_ttl=None).writeStream.trigger(availableNow=True)
    query = writer.start(
        format="memory", queryName="crowd", checkpointLocation=str(tmp_path / "state")
    )
    await_completion(query)
    assert get_flag_initials(spark.table("crowd")) == "N" * num_users
    assert query.lastProgress.stateOperators[0].numRowsTotal < num_users / 2


def test_state_group_count_scales_with_backlog(spark):
    assert state_groups(spark.range(40_000_000)) == 10 * state_groups(
        spark.range(4_000_000)
    )
    assert state_groups(spark.range(0)) > 0


@pytest.mark.parametrize("groups", [1, 3, 1000])
def test_users_in_same_state_group_keep_separate_anchors(harsh, tmp_path, groups):
    rows = sorted(brute_force.build_case_payments(), key=lambda row: row["txn_id"])
    # These IDs would all collide if cast to double.
    rows = [row | {"user_id": 2**62 + row["user_id"]} for row in rows]
    source = MicroBatchSource(harsh, tmp_path / "payments", schemas.PAYMENT)
    stream = source.send(*map(list, batched(rows, len(brute_force.CASES))))
    scored_df = drain_to_parquet(
        score_stream(stream, state_ttl=None, groups=groups), str(tmp_path)
    )
    brute_force.assert_case_flags(collect_by_key(scored_df, "txn_id", "fraud_flag"))
    assert_tables_equal(
        scored_df.drop("fraud_flag"), make_df(harsh, rows, schemas.PAYMENT)
    )


def test_keyed_scorer_requires_same_group_count_to_resume(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "payments", schemas.PAYMENT)

    def run_scorer(num_groups: int):
        return drain_to_parquet(
            score_stream(source.stream, state_ttl=None, groups=num_groups),
            str(tmp_path),
        )

    source.send([payment(n, user_id=n) for n in range(20)])
    run_scorer(2)
    source.send([payment(20 + n, 60, user_id=n, location="B") for n in range(20)])
    with pytest.raises(StreamingQueryException, match="in 2 groups, not 1"):
        run_scorer(1)
    assert get_flag_initials(run_scorer(2)) == "N" * 20 + "F" * 20


def test_users_in_same_state_group_expire_independently(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "payments", schemas.PAYMENT)
    ttl = timedelta(seconds=0.5)
    keepalive_payment = payment(3, 30, user_id=2, amount=6000.0)
    new_location_batch = [
        payment(4, 60, location="B"),
        payment(5, 60, user_id=2, location="B"),
    ]
    stream = source.send(
        [payment(1), payment(2, user_id=2)], [keepalive_payment], new_location_batch
    )
    flags = {}

    def record_flags(batch) -> None:
        flags.update(
            {row["txn_id"]: row["fraud_flag"][0] for row in records(batch.rows)}
        )
        time.sleep(2 * ttl.total_seconds())

    query = start_foreach_batch(
        score_stream(stream, state_ttl=ttl, groups=1),
        record_flags,
        str(tmp_path / "state"),
        timedelta(0),
    )
    try:
        wait_for(lambda: len(query.recentProgress) >= 3 or not query.isActive)
    finally:
        query.stop()
    assert flags == dict(enumerate("NNFNF", 1))
