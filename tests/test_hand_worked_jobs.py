"""Test audit, alert and comparison jobs on small synthetic datasets with hand-computed expected results."""

import math
import random
from itertools import permutations

import numpy as np
import pytest

from tests.support import time_at, make_df, payment, records
from txnlens import schemas
from txnlens.plans import abuse, handover, networks, upkeep, what_if


def collect_tuples(df, *order_by: str) -> list[tuple]:
    return [tuple(row.values()) for row in records(df, *order_by)]


def test_verify_copy_detects_modified_duplicate_and_missing_rows(spark, tmp_path):
    source = [payment(day, day * 86400, amount=None, location=None) for day in range(4)]
    modified_row = source[1] | {"merchant_category": None, "location": "food"}
    copy_path = str(tmp_path / "copy")
    upkeep.compact_ledger(
        make_df(spark, [source[0], modified_row, source[2], source[2]], schemas.LEDGER),
        copy_path,
    )
    report = records(
        upkeep.verify_copy(make_df(spark, source, schemas.LEDGER), copy_path),
        "payment_date",
    )
    assert [day["intact"] for day in report] == [True, False, False, False]


def test_card_testing_requires_three_small_charges_within_max_gap(spark):
    burst = [
        payment(1, 0, amount=0.5),
        payment(2, 600, amount=2.0, fraud_flag="FRAUD"),
        payment(3, 700, amount=1.0),
    ]
    non_matching = [
        payment(4, 650, amount=2.01),
        payment(5, 660, amount=0.0),
        payment(6, 1300.5, amount=1.0),
    ]
    retried = [
        payment(7, user_id=2, amount=1.0, landed_at=time_at(second))
        for second in range(3)
    ]
    alerts = abuse.find_card_testing(
        make_df(spark, burst + non_matching + retried, schemas.LEDGER)
    )
    assert collect_tuples(alerts) == [(1, time_at(0), time_at(700), 3, 1, 3.5)]


def test_excess_refunds_account_for_archived_spending(spark):
    archived = [payment(1, -99, amount=30.0)] * 2 + [
        payment(2, -50, amount=-5.0, merchant_category="fuel")
    ]
    refunds = [payment(3, 0, amount=-25.0), payment(4, 9, amount=-8.0)]
    refunds += [payment(5, 9, amount=-1.0, merchant_category="fuel")]
    alerts = abuse.find_excess_refunds(
        make_df(spark, refunds, schemas.LEDGER),
        make_df(spark, archived, schemas.HISTORY),
    )
    assert collect_tuples(alerts.select("txn_id", "net_spent", "excess"), "txn_id") == [
        (4, 5, 3),
        (5, -5, 1),
    ]


def test_quality_report_counts_each_defect(spark):
    missing_fields = dict.fromkeys(["user_id", "timestamp", "fraud_flag"]) | {
        "merchant_category": "",
        "location": "",
    }
    rows = [
        payment(1),
        payment(2, **missing_fields),
        payment(3, amount=math.nan, timestamp=time_at(1)),
    ]
    rows += [payment(4, timestamp=time_at(days=-8), fraud_flag="normal")]
    report = upkeep.ledger_defects(make_df(spark, rows, schemas.LEDGER))
    assert collect_tuples(report) == [(time_at().date(), 4, 1, 1, 1, 1, 1, 2, 1, 1, 25)]


def test_review_coverage_distinguishes_reviewed_decided_and_reversed(spark):
    verdicts = [
        (1, 1, None),
        (2, 1, None),
        (2, 2, True),
        (3, 4, True),
        (3, 9, False),
        (77, 1, True),
    ]
    reviews = [
        {
            "review_id": n,
            "txn_id": txn_id,
            "reviewed_at": time_at(hours=hours),
            "is_fraud": is_fraud,
        }
        for n, (txn_id, hours, is_fraud) in enumerate(verdicts)
    ]
    history = make_df(spark, [payment(n) for n in (0, 1, 2, 3, 3)], schemas.HISTORY)
    coverage = upkeep.label_maturity(history, make_df(spark, reviews, schemas.REVIEW))
    assert collect_tuples(coverage) == [(time_at().date(), 4, 3, 2, 1, 3)]


def test_arrival_order_swaps_flags_of_out_of_order_pair(spark):
    rows = [
        payment(1, 60, location="B"),
        payment(2, 0),
        payment(3, 5000),
        payment(4, 30, amount=9000.0),
    ]
    changed_df = what_if.compare_with_arrival_order(
        make_df(spark, rows, schemas.HISTORY)
    )
    flags = collect_tuples(
        changed_df.select("txn_id", "fraud_flag", "arrival_order_flag"), "txn_id"
    )
    assert flags == [(1, "FRAUD", "NORMAL"), (2, "NORMAL", "FRAUD")]


def test_canonicalized_location_variant_updates_anchor(spark):
    rows = [
        payment(1, 0, location="Île"),
        payment(2, 500, location=" îLE"),
        payment(3, 1000, location="B"),
    ]
    changed_df = what_if.compare_with_canonical_locations(
        make_df(spark, rows, schemas.HISTORY)
    )
    flags = collect_tuples(
        changed_df.select("txn_id", "fraud_flag", "canonical_flag"), "txn_id"
    )
    assert flags == [(2, "FRAUD", "NORMAL"), (3, "NORMAL", "FRAUD")]


def test_risk_propagation_matches_linear_system_solution(spark):
    rng, num_users = random.Random(0), 120
    charges = [
        set(rng.sample(range(40), 12 if user < 3 else 5)) for user in range(num_users)
    ]
    user_charge_pairs = [
        (user, charge)
        for user, user_charges in enumerate(charges)
        for charge in user_charges
    ]
    payments = [
        payment(n, user_id=user, amount=3000.0 + charge)
        for n, (user, charge) in enumerate(user_charge_pairs)
    ]
    fraud_txn_by_user = {
        user: n for n, (user, _) in enumerate(user_charge_pairs) if user % 4 == 0
    }
    reviews = [
        {"review_id": n, "txn_id": n, "is_fraud": True}
        for n in fraud_txn_by_user.values()
    ]
    adjacency = np.zeros((num_users, num_users))
    for src, dst in permutations(range(num_users), 2):
        adjacency[src, dst] = bool(charges[src] & charges[dst])
    base_risk = np.array(
        [2 / 3 if user in fraud_txn_by_user else 1 / 2 for user in range(num_users)]
    )
    expected = np.linalg.solve(
        2 * np.eye(num_users) - adjacency / adjacency.sum(axis=1, keepdims=True),
        base_risk,
    )

    risks = networks.propagate_risk(
        make_df(spark, payments, schemas.HISTORY),
        make_df(spark, reviews, schemas.REVIEW),
    )
    actual = records(risks, "user_id")
    assert [row["neighbour_count"] for row in actual] == list(adjacency.sum(axis=1))
    assert [row["risk"] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_import_deduplicates_and_assigns_ids_nulls_first_nan_last(spark, tmp_path):
    amounts = [math.nan, math.nan, 5.0, 0.0, -0.0, None]
    rows = [
        payment(n, amount=amount, fraud_flag="NORMAL" if n else None)
        for n, amount in enumerate(amounts)
    ]
    ledger = handover.import_ledger(
        make_df(spark, [*rows, payment(9, user_id=None)], schemas.WAREHOUSE),
        str(tmp_path),
    )
    actual = collect_tuples(
        ledger.read().selectExpr("txn_id", "string(amount)", "fraud_flag", "copies"),
        "txn_id",
    )
    assert actual == [
        (1, None, "NORMAL", 1),
        (2, "0.0", "NORMAL", 2),
        (3, "5.0", "NORMAL", 1),
        (4, "NaN", "FRAUD", 2),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).first().reject_reason
        == "bad_user_id"
    )
