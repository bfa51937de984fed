"""Tests for the output and idempotency of batch scoring and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_tables_equal,
    time_at,
    collect_by_key,
    make_df,
    payment,
    get_physical_plan,
    records,
)
from txnlens import schemas
from txnlens.plans import backfill, upkeep
from txnlens.sources.commits import UpsertTable


def count_rows_written(table) -> int:
    return sum(row["row_count"] for row in records(table.rows_by_token()))


def test_unscorable_payments_are_quarantined_once_with_reject_reason(spark, tmp_path):
    rows = [payment(1), payment(2, user_id=None), payment(3, timestamp=None)] * 2
    ledger = backfill.backfill(make_df(spark, rows, schemas.HISTORY), str(tmp_path))
    assert collect_by_key(ledger.read(), "txn_id", "fraud_flag") == {1: "NORMAL"}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_by_key(quarantine_df, "txn_id", "reject_reason") == {
        2: "bad_user_id",
        3: "bad_timestamp",
    }


def test_late_arrivals_rescore_only_affected_users(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), schemas.SCORED, ["txn_id"])
    unaffected_payment = payment(9, 100, user_id=2, fraud_flag="REVIEW")
    existing_rows = [
        payment(1, -900),
        payment(2, 100),
        payment(3, 200, location="B", fraud_flag="FRAUD"),
        unaffected_payment,
    ]
    table.write(make_df(spark, existing_rows, schemas.SCORED))
    for _ in range(2):
        backfill.add_arrivals(
            table, make_df(spark, [payment(4, 0, location="B")], schemas.HISTORY)
        )
        flags = collect_by_key(table.read(), "txn_id", "fraud_flag")
        assert flags == {1: "NORMAL", 4: "NORMAL", 2: "FRAUD", 3: "NORMAL", 9: "REVIEW"}
        assert count_rows_written(table) == len(existing_rows) + 3


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), backfill.MERGED, ["txn_id"])
    existing_rows = [
        payment(2, 60, action="unchanged"),
        payment(3, user_id=None, fraud_flag=None, action="unchanged"),
    ]
    target.write(make_df(spark, existing_rows, backfill.MERGED))
    history_df = make_df(spark, [payment(1, location="B"), payment(3)], schemas.HISTORY)

    failing_df = history_df.repartition(2).withColumn(
        "location", raise_error("bad block").cast("string")
    )
    with pytest.raises(PySparkException, match="bad block"):
        backfill.merge_backfill(target, failing_df)
    assert_tables_equal(target.read(), make_df(spark, existing_rows, backfill.MERGED))

    for _ in range(2):
        backfill.merge_backfill(target, history_df)
        assert collect_by_key(target.read(), "txn_id", "action") == {
            1: "inserted",
            2: "updated",
            3: "unchanged",
        }
        assert count_rows_written(target) == len(existing_rows) + 2


def test_compacted_ledger_read_prunes_date_partitions(harsh, tmp_path):
    rows = [payment(n, n * 3600) for n in range(96)] + [payment(99, timestamp=None)]
    output_dir = str(tmp_path / "days")
    report = records(
        upkeep.compact_ledger(make_df(harsh, rows, schemas.LEDGER), output_dir)
    )
    assert (
        sorted((day["row_count"], day["intact"]) for day in report)
        == [(1, True)] + [(24, True)] * 4
    )
    window_df = upkeep.read_compacted(
        harsh, output_dir, time_at(hours=22), time_at(hours=26)
    )
    assert_tables_equal(window_df, make_df(harsh, rows[22:26], schemas.LEDGER))
    assert "PartitionFilters: [isnotnull(payment_date" in get_physical_plan(window_df)
    with pytest.raises(OSError, match="publish"):
        upkeep.compact_ledger(window_df, output_dir)
