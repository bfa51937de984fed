"""Test tables maintained by streaming queries against late data, crashes and uneven arrival."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    MicroBatchSource,
    as_message,
    time_at,
    collect_by_key,
    fail_after_write,
    payment,
    records,
    run_sql,
    corrupt_files,
)
from txnlens import schemas
from txnlens.plans.shared_sql import DECODED
from txnlens.sources.commits import AppendTable
from txnlens.streaming import (
    heavy_users,
    live_reconciliation,
    monitors,
    retries,
    reviews,
    user_sessions,
)
from txnlens.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    CheckpointedState,
    await_completion,
)


@pytest.fixture
def through_a_crash(tmp_path, monkeypatch):
    """Return a runner that crashes a stream after writing its second micro-batch, then restarts to replay that batch."""

    def run_with_restart(start_query, stream, table):
        fail_after_write(monkeypatch, table, 2)
        with pytest.raises(StreamingQueryException, match="crash"):
            await_completion(
                start_query(
                    stream,
                    table,
                    str(tmp_path / "checkpoint"),
                    trigger=AVAILABLE_NOW_TRIGGER,
                )
            )
        await_completion(
            start_query(
                stream,
                table,
                str(tmp_path / "checkpoint"),
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )
        return table.read()

    return run_with_restart


def test_reconciliation_upserts_retried_rows(spark, tmp_path, through_a_crash):
    first_batch = [payment(1), payment(2), payment(3, timestamp=time_at(hours=6))]
    retry_batch = [
        payment(2, fraud_flag=None, landed_at=time_at(9)),
        payment(3, timestamp=None, landed_at=time_at(9)),
    ]
    stream = MicroBatchSource(spark, tmp_path / "ledger", schemas.LEDGER).send(
        first_batch, retry_batch, [payment(4, landed_at=time_at(days=400))]
    )
    report = live_reconciliation.LIVE_RECONCILIATION.open(spark, str(tmp_path))
    windows = records(
        through_a_crash(live_reconciliation.start_reconciliation, stream, report)
    )
    assert [tuple(row.values()) for row in windows] == [
        (time_at(), 3, 2, 1, 66.67, 33.33)
    ]


def test_counter_preserves_state_on_micro_batch_replay(
    spark, tmp_path, through_a_crash
):
    batches = [[payment(txn_id, fraud_flag="FRAUD")] for txn_id in range(3)]
    stream = MicroBatchSource(spark, tmp_path / "ledger", schemas.LEDGER).send(*batches)
    table = monitors.CATEGORY_FRAUD.open(spark, str(tmp_path))
    counts = through_a_crash(monitors.CATEGORY_FRAUD.maintain, stream, table)
    assert collect_by_key(counts, "window_start", "fraud_attempts") == {
        time_at(minutes=-15 * offset): 3 for offset in range(4)
    }


def test_late_row_merges_two_sessions(spark, tmp_path, through_a_crash):
    first_batch = [
        payment(1, 0),
        payment(2, 1200, location="B"),
        payment(3, 1800.000001),
    ]
    late_batch = [payment(4, 600, location="", fraud_flag="FRAUD")] * 2
    stream = MicroBatchSource(spark, tmp_path / "ledger", schemas.LEDGER).send(
        first_batch, late_batch, [payment(5, -600)]
    )
    table = user_sessions.USER_SESSIONS.open(spark, str(tmp_path))
    sessions = records(
        through_a_crash(user_sessions.start_sessions, stream, table), "start_time"
    )
    assert [tuple(row.values()) for row in sessions] == [
        (1, time_at(-600), time_at(1200), 5, 2, 2),
        (1, time_at(1800.000001), time_at(1800.000001), 1, 0, 1),
    ]


def test_small_batch_reads_only_affected_session_partitions(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "ledger", schemas.LEDGER)
    output_dir = str(tmp_path / "sessions")
    noon_payments = [
        payment(days, timestamp=time_at(days=days, hours=12)) for days in (-2000, 0, 1)
    ]
    user_sessions.USER_SESSIONS.catch_up(source.send(noon_payments), output_dir)
    corrupt_files(
        tmp_path,
        f"sessions/checkpoint/stays/*/first_day={time_at().timestamp() / 86400:.0f}",
    )
    sessions = user_sessions.USER_SESSIONS.catch_up(
        source.send([row | {"location": "B"} for row in noon_payments[::2]]), output_dir
    )
    assert [row["location_count"] for row in records(sessions, "start_time")] == [
        2,
        1,
        2,
    ]


def test_ingest_counts_include_late_messages(spark, tmp_path):
    batches = [
        [as_message(payment(txn_id, seconds))]
        for txn_id, seconds in enumerate([7200, 7201, 0])
    ]
    counts = monitors.INGEST_COUNTS.catch_up(
        MicroBatchSource(spark, tmp_path / "topic").send(*batches), str(tmp_path)
    )
    assert collect_by_key(counts, "minute_start", "message_count") == {
        time_at(): 1,
        time_at(7200): 2,
    }


def test_review_join_prunes_by_id_range_and_evicts_old_payments(spark, tmp_path):
    payment_source = MicroBatchSource(spark, tmp_path / "paid", schemas.HISTORY)
    review_source = MicroBatchSource(spark, tmp_path / "reviews", schemas.REVIEW)
    joined_table = AppendTable(spark, str(tmp_path / "joined"), reviews.JOINED_REVIEW)
    join = reviews.ReviewJoin(
        joined_table, str(tmp_path / "state"), review_lag=timedelta(0)
    )
    payment_source.send(
        *(
            [payment(first_id + n, first_id * 86400) for n in range(2)]
            for first_id in (0, 40, 50)
        )
    )
    query = join.start(
        payment_source.stream, review_source.stream, timedelta(seconds=0.1)
    )
    try:
        query.processAllAvailable()
        corrupt_files(tmp_path, "state/payments/*/min_txn_id=50")
        review_source.send(
            [{"review_id": 1, "txn_id": 41, "reviewed_at": time_at(days=51)}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_key(joined_table.read(), "review_id", "hours_to_review") == {
        1: 11 * 24
    }
    assert {path.name for path in tmp_path.glob("state/payments/*/min_*")} == {
        "min_txn_id=40",
        "min_txn_id=50",
    }


def test_deduplication_refreshes_ttl_on_duplicates_and_evicts_old_messages(
    spark, tmp_path, through_a_crash
):
    arrivals = [
        (0, b"a"),
        (0, b"b"),
        (0, None),
        (600, b"a"),
        (600, None),
        (1200, b"a"),
        (1800.000001, b"a"),
    ]
    rows = [
        {"txn_id": n, "received_at": time_at(seconds), "value": value}
        for n, (seconds, value) in enumerate(arrivals)
    ]
    stream = MicroBatchSource(spark, tmp_path / "topic").send(
        rows[:3], rows[3:5], rows[5:]
    )
    table = AppendTable(spark, str(tmp_path / "kept"), schemas.MESSAGE)
    deduplicated_df = through_a_crash(retries.start_deduplication, stream, table)
    assert records(deduplicated_df, "txn_id") == [rows[n] for n in (0, 1, 2, 4, 6)]
    assert (
        CheckpointedState(
            spark, str(tmp_path / "checkpoint"), "recent", retries.SEEN_MESSAGE
        )
        .latest()
        .count()
        == 1
    )


def test_review_join_buffers_unmatched_reviews_until_end_of_input(spark, tmp_path):
    review_rows = [
        {"review_id": n, "txn_id": n, "reviewed_at": time_at(hours=2)}
        for n in (1, 2, 3)
    ]
    review_stream = MicroBatchSource(spark, tmp_path / "reviews", schemas.REVIEW).send(
        review_rows
    )
    payment_stream = MicroBatchSource(
        spark, tmp_path / "payments", schemas.HISTORY
    ).send([payment(1)], [payment(1), payment(2, 1800)])
    joined_table = AppendTable(spark, str(tmp_path / "joined"), reviews.JOINED_REVIEW)
    join = reviews.ReviewJoin(joined_table, str(tmp_path / "checkpoint"))
    await_completion(join.start(payment_stream, review_stream, AVAILABLE_NOW_TRIGGER))
    assert collect_by_key(joined_table.read(), "review_id", "hours_to_review") == {
        1: 2,
        2: 1.5,
    }
    join.release()
    assert collect_by_key(joined_table.read(), "review_id", "matched") == {
        1: True,
        2: True,
        3: False,
    }


def test_heavy_hitters_stay_within_error_bound_with_few_counters(spark, tmp_path):
    rng, num_counters = random.Random(0), 20
    batches = [
        [rng.choice([0, batch_index + 1, rng.randrange(900)]) for _ in range(600)]
        for batch_index in range(4)
    ]
    source = MicroBatchSource(spark, tmp_path / "payments", schemas.PAYMENT)
    heavy_hitters = heavy_users.HeavyHitters(
        spark, str(tmp_path / "checkpoint"), num_counters
    )
    await_completion(
        heavy_hitters.start(
            source.send(*([{"user_id": user} for user in users] for users in batches)),
            AVAILABLE_NOW_TRIGGER,
        )
    )

    exact_counts = Counter(user for users in batches for user in users)
    summary = collect_by_key(heavy_hitters.summary.latest(), "user_id", "messages")
    assert summary.pop(None) == exact_counts.total() and len(summary) <= num_counters
    assert all(
        0 <= count - summary.get(user, 0) <= exact_counts.total() / (num_counters + 1)
        for user, count in exact_counts.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_heavy_hitters_stay_within_error_bound_on_stored_topic(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        run_sql(data_dir, f"WITH {DECODED} SELECT user_id FROM usable")[
            "user_id"
        ].to_pylist()
    )
    estimates = records(heavy_users.approx_heavy_users(spark, data_dir))
    total = exact_counts.total()
    assert {user for user, count in exact_counts.items() if count >= total / 100} <= {
        row["user_id"] for row in estimates
    }
    for row in estimates:
        assert row["total_count"] == total
        assert (
            abs(row["estimated_count"] - exact_counts[row["user_id"]])
            <= total / 200
            <= exact_counts[row["user_id"]]
        )
