from datetime import UTC, datetime, timedelta
from fractions import Fraction

from pyspark.sql.functions import col, lit

from tests.support import time_at, make_df, payment, records
from txnlens import schemas
from txnlens.functions import times
from txnlens.functions.numbers import percentage, total_amount


def test_percentage_rounds_half_to_even(spark):
    ratios = [
        (part, total) for total in (32, 4000, 20_000) for part in range(0, total + 1, 3)
    ]
    ratios += [(1, 32), (31, 32), (10**13 + 1, 32 * 10**13)]
    counts_df = spark.createDataFrame([*ratios, (0, 0)], "part bigint, total bigint")
    actual = [
        row[0]
        for row in counts_df.select(percentage(col("part"), col("total"))).collect()
    ]
    assert actual == [
        *(float(round(Fraction(100 * part, total), 2)) for part, total in ratios),
        0.0,
    ]
    assert actual[-4:-1] == [3.12, 96.88, 3.13]


def test_total_amount_is_exact_and_skips_non_finite_values(spark):
    amounts = [0.1, 0.2, -0.3, 999_999.99, 0.07] * 1000 + [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.125,
    ]
    payments_df = make_df(
        spark,
        [payment(n, amount=amount) for n, amount in enumerate(amounts)],
        schemas.PAYMENT,
    )
    assert {
        payments_df.repartition(n).agg(total_amount()).first()[0] for n in (1, 7)
    } == {1_000_000_060.125}
    assert payments_df.agg(total_amount(lit(False))).first()[0] == 0


def test_window_bounds_and_labels_ignore_session_timezone(harsh):
    end_of_1969 = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    timestamps = [
        end_of_1969,
        time_at(days=1, hours=2, minutes=31),
        time_at(hours=6),
        time_at(-1e-6),
    ]
    payments_df = make_df(
        harsh,
        [payment(n, timestamp=timestamp) for n, timestamp in enumerate(timestamps)],
        schemas.PAYMENT,
    )
    for duration in (2 * times.MINUTE, times.REPORT_WINDOW, times.DAY):
        start_col = times.window_start("timestamp", duration)
        columns = [
            start_col,
            times.window_label(start_col),
            times.format_window_bound(start_col),
            times.utc_date("timestamp"),
        ]
        rows = records(
            payments_df.select("txn_id", *columns).toDF("txn_id", *"abcd"), "txn_id"
        )
        for timestamp, row in zip(timestamps, rows, strict=True):
            expected_start, _ = times.align_to_windows(timestamp, None, duration)
            assert list(row.values())[1:] == [
                expected_start,
                f"{expected_start:%Y%m%d_%H%M}",
                str(expected_start),
                timestamp.date(),
            ]
            assert timedelta(0) <= timestamp - expected_start < duration


def test_time_range_expands_to_window_boundaries():
    assert times.align_to_windows(
        time_at(hours=7), time_at(hours=12), times.REPORT_WINDOW
    ) == (time_at(hours=6), time_at(hours=12))
    assert times.align_to_windows(
        None, datetime(2026, 3, 7, 12, 0, 1), times.REPORT_WINDOW
    ) == (None, time_at(hours=18))


def test_minutes_between_returns_signed_fractional_minutes(spark):
    payments_df = make_df(
        spark, [payment(1, timestamp=time_at(90.000006))], schemas.HISTORY
    )
    assert (
        payments_df.select(times.minutes_between("timestamp", "received_at")).first()[0]
        == -1.5000001
    )
