from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import collect_by_key, make_df, payment, records
from txnlens import schemas
from txnlens.functions.rules import FraudRules
from txnlens.operators import anchor_scan
from txnlens.operators.scoring import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    MAX_SETTINGS,
    latest_anchors,
    score,
    score_settings,
    user_timeline,
)

USER_LOCATION_TICK_STRATEGY = st.tuples(
    st.integers(0, 2), st.sampled_from(["A", "B", "C", "", None]), st.integers(0, 6)
)


def collect_flags_and_anchors(scored_df) -> dict:
    rows = records(scored_df)
    assert len(rows) == len({row["txn_id"] for row in rows})
    return {row["txn_id"]: (row["fraud_flag"], row["anchor_txn_id"]) for row in rows}


def test_fraud_flags_match_hand_computed_cases(spark):
    payments_df = make_df(spark, brute_force.build_case_payments(), schemas.PAYMENT)
    scored_df = score(payments_df, timeline=user_timeline(payments_df, ARRIVAL_ORDER))
    brute_force.assert_case_flags(collect_by_key(scored_df, "txn_id", "fraud_flag"))
    brute_force.assert_case_flags(
        brute_force.reference_fraud_flags(
            brute_force.build_case_payments(), ARRIVAL_ORDER
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(USER_LOCATION_TICK_STRATEGY, min_size=1))
def test_conflict_only_scan_matches_full_scan(events):
    events.sort(key=lambda event: event[0])
    rows = [
        payment(n, ticks * 300, user_id=user, location=location)
        for n, (user, location, ticks) in enumerate(events)
    ]
    users, locations, ticks = zip(*events, strict=True)
    codes = anchor_scan.encode_locations(pa.array(locations, pa.string()))
    trusted = anchor_scan.mark_trusted(np.array(users), codes, np.array(ticks), gap=2)
    assert trusted.tolist() == [
        flag == "NORMAL"
        for flag in brute_force.reference_fraud_flags(rows, ARRIVAL_ORDER).values()
    ]


@pytest.mark.parametrize("order", [EVENT_ORDER, ARRIVAL_ORDER])
def test_sliced_timelines_match_single_pass_flags_and_anchors(harsh, order):
    rows = brute_force.generate_random_payments(seed=1, users=60)
    payments_df = make_df(harsh, rows + rows[::7], schemas.PAYMENT)
    timeline = user_timeline(payments_df, order)
    assert timeline.most_cuts > 5
    assert collect_flags_and_anchors(
        score(payments_df, timeline=timeline)
    ) == brute_force.reference_score(rows, order)


@pytest.mark.parametrize("order", [EVENT_ORDER, ARRIVAL_ORDER])
def test_settings_are_scored_independently_in_one_pass(harsh, order):
    rows = brute_force.generate_random_payments(seed=2)
    grid = [
        FraudRules(500 * (n % 19), timedelta(minutes=n % 23))
        for n in range(MAX_SETTINGS)
    ]
    payments_df = make_df(harsh, rows, schemas.PAYMENT)
    scored_rows = records(
        score_settings(payments_df, grid, user_timeline(payments_df, order))
    )
    for index, rules in enumerate(grid):
        flagged_ids = {
            row["txn_id"]
            for row in scored_rows
            if (row["amount_hits"] | row["location_hits"]) >> index & 1
        }
        expected = brute_force.reference_fraud_flags(rows, order, rules=rules)
        assert flagged_ids == {
            txn_id for txn_id, flag in expected.items() if flag == "FRAUD"
        }, rules


def test_scoring_resumes_from_latest_anchors(harsh):
    rows = brute_force.generate_random_payments(seed=3, users=30)
    payments_df = make_df(harsh, rows, schemas.PAYMENT)
    timeline = user_timeline(payments_df, ARRIVAL_ORDER)
    in_first_batch = col("txn_id") < 1500
    first_df = make_df(
        harsh,
        records(score(payments_df.filter(in_first_batch), timeline=timeline)),
        schemas.SCORED,
    )
    second_df = score(
        payments_df.filter(~in_first_batch),
        timeline=timeline,
        anchors=latest_anchors(first_df),
    )
    expected = brute_force.reference_score(rows, ARRIVAL_ORDER)
    assert collect_flags_and_anchors(second_df) == {
        txn_id: outcome for txn_id, outcome in expected.items() if txn_id >= 1500
    }


def test_drops_payments_with_null_user_id_or_timestamp(spark):
    rows = [
        payment(1, user_id=None),
        payment(2, timestamp=None, location="B"),
        payment(3),
    ]
    assert collect_flags_and_anchors(score(make_df(spark, rows, schemas.PAYMENT))) == {
        3: ("NORMAL", None)
    }


@pytest.mark.parametrize("count", [0, MAX_SETTINGS + 1])
def test_rejects_out_of_range_settings_count(spark, count):
    with pytest.raises(ValueError, match="settings"):
        score_settings(
            make_df(spark, [payment(1)], schemas.PAYMENT), [FraudRules()] * count
        )
