"""Tests that approximate and sampling jobs match exact results within their stated bounds."""

from collections import Counter, defaultdict
from datetime import UTC, timedelta

import pytest

from tests import brute_force
from tests.support import assert_tables_equal, make_df, payment, records, run_sql
from txnlens import schemas
from txnlens.functions.rules import FraudRules
from txnlens.operators.scoring import EVENT_ORDER
from txnlens.plans import estimates, investigation, rule_analysis
from txnlens.plans.shared_sql import (
    EARLIEST,
    FLAGGED,
    HISTORY,
    LATEST,
    LEDGER,
    SCORABLE,
    WINDOW,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def groups(data_dir: str, sql: str) -> dict[tuple, list]:
    """Run a query and collect its last column into lists, grouped by the other columns."""
    values_by_key = defaultdict(list)
    for row in run_sql(data_dir, sql).to_pylist():
        *key, value = row.values()
        values_by_key[
            tuple(
                part.replace(tzinfo=UTC) if hasattr(part, "hour") else part
                for part in key
            )
        ].append(value)
    return dict(values_by_key)


def index_by_columns(df, *key_cols: str) -> dict[tuple, dict]:
    return {tuple(row[name] for name in key_cols): row for row in records(df)}


def assert_approx_distinct_count(estimate: int, values: list) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(2, exact_count / 20) and bool(
        estimate
    ) == bool(exact_count)


def assert_approx_quantile(
    estimate: float, quantile: float, values: list[float]
) -> None:
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    assert any(
        abs(rank - quantile * len(values)) <= 0.002 * len(values) + 1 for rank in ranks
    )


def test_active_users(spark, data_dir):
    users, flagged_users = (
        groups(
            data_dir,
            f"WITH {LEDGER} SELECT {WINDOW}, {user_expr} FROM ledger WHERE {SCORABLE}",
        )
        for user_expr in ("user_id", f"CASE WHEN {FLAGGED} THEN user_id END")
    )
    actual = index_by_columns(
        estimates.approx_active_users(spark, data_dir), "window_start"
    )
    assert actual.keys() == users.keys()
    for window, row in actual.items():
        assert row["txn_count"] == len(users[window])
        assert_approx_distinct_count(row["active_users"], users[window])
        assert_approx_distinct_count(row["flagged_users"], flagged_users[window])


def test_rolling_users(spark, data_dir):
    sql = f"WITH {LEDGER} SELECT timestamp::DATE, location, user_id FROM ledger WHERE {SCORABLE} AND location <> ''"
    daily_users = groups(data_dir, sql)
    actual = index_by_columns(
        estimates.approx_rolling_users(spark, data_dir), "activity_date", "location"
    )
    assert actual.keys() == daily_users.keys()
    for (day, location), row in actual.items():
        users_7d = [
            user
            for days_ago in range(7)
            for user in daily_users.get((day - timedelta(days_ago), location), [])
        ]
        assert row["txn_count_7d"] == len(users_7d)
        assert_approx_distinct_count(row["users_7d"], users_7d)


def test_amount_quantiles(spark, data_dir):
    valid_filter = "timestamp IS NOT NULL AND isfinite(amount)"
    amounts = groups(
        data_dir,
        f"WITH {LEDGER} SELECT timestamp::DATE, {FLAGGED}, amount FROM ledger WHERE {valid_filter}",
    )
    actual = index_by_columns(
        estimates.approx_amount_quantiles(spark, data_dir), "activity_date", "flagged"
    )
    assert actual.keys() == amounts.keys()
    for key, row in actual.items():
        assert row["txn_count"] == len(amounts[key])
        for percentile in (50, 95, 99):
            assert_approx_quantile(
                row[f"p{percentile}"], percentile / 100, amounts[key]
            )


def test_landing_delay(spark, data_dir):
    columns = "date_trunc('hour', landed_at), (epoch_us(landed_at) - epoch_us(timestamp)) / 1e6"
    delays = groups(
        data_dir,
        f"WITH {EARLIEST} SELECT {columns} FROM earliest WHERE timestamp IS NOT NULL",
    )
    actual = index_by_columns(
        estimates.approx_landing_delay(spark, data_dir), "hour_start"
    )
    assert actual.keys() == delays.keys()
    for hour, row in actual.items():
        assert (row["txn_count"], row["slow_count"]) == (
            len(delays[hour]),
            sum(delay > 60 for delay in delays[hour]),
        )
        for percentile in (50, 99):
            assert_approx_quantile(
                row[f"p{percentile}_seconds"], percentile / 100, delays[hour]
            )


def test_audit_sample_covers_every_stratum(spark, data_dir):
    strata = groups(
        data_dir,
        f"WITH {LATEST} SELECT {WINDOW}, {FLAGGED}, txn_id FROM latest WHERE timestamp NOTNULL",
    )
    samples_by_stratum = defaultdict(list)
    for row in records(investigation.review_sample(spark, data_dir), "draw"):
        samples_by_stratum[row["window_start"], row["flagged"]].append(row)
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, rows in samples_by_stratum.items():
        population = strata[stratum]
        sample_size = min(20, len(strata[stratum]))
        assert [row["draw"] for row in rows] == list(range(1, sample_size + 1))
        assert len({row["txn_id"] for row in rows} & set(population)) == sample_size
        assert {(row["stratum_size"], row["weight"]) for row in rows} == {
            (len(population), len(population) / sample_size)
        }


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    rows = [
        payment(window * 40 + rank, window * 6 * 3600 + rank)
        for window in range(400)
        for rank in range(40)
    ]
    sample_df, reversed_sample_df = (
        investigation.draw_sample(make_df(spark, input_rows, schemas.LEDGER))
        for input_rows in (rows, rows[::-1])
    )
    assert_tables_equal(sample_df, reversed_sample_df)
    counts_by_rank = Counter(row["txn_id"] % 40 for row in records(sample_df))
    assert all(abs(counts_by_rank[rank] - 200) < 40 for rank in range(40))


def assert_calibrated(payments: list[dict], calibration_rows: list[dict]) -> None:
    def count_fraud_flags(threshold: int) -> int:
        return Counter(
            brute_force.reference_fraud_flags(
                payments, EVENT_ORDER, rules=FraudRules(threshold)
            ).values()
        )["FRAUD"]

    for row in calibration_rows:
        max_flags, threshold = (
            row["budget_percent"] * len(payments) / 100,
            row["threshold"],
        )
        assert row["txn_count"] == len(payments)
        if count_fraud_flags(10_000) > max_flags:
            assert threshold is None and row["fraud_count"] is None
        else:
            assert row["fraud_count"] == count_fraud_flags(threshold) <= max_flags
            assert (
                threshold == 0
                if count_fraud_flags(0) <= max_flags
                else count_fraud_flags(threshold - 1) > max_flags
            )


def test_calibration_finds_lowest_threshold_within_budget(spark, data_dir):
    payments = run_sql(
        data_dir, f"WITH {HISTORY} FROM history WHERE {SCORABLE}"
    ).to_pylist()
    actual = records(
        rule_analysis.calibrate_amount_threshold(spark, data_dir), "budget_percent"
    )
    assert [row["budget_percent"] for row in actual] == [8, 10, 15]
    assert_calibrated(payments, actual)
