"""Helpers for building small test tables and comparing results."""

import io
import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlens import schemas
from txnlens.sources.topics import FolderTopic

START_TIME = datetime(2026, 3, 7, tzinfo=UTC)

TABLE_SCHEMAS = {
    "txn_messages": schemas.MESSAGE,
    "txn_history": schemas.HISTORY,
    "txn_ledger": schemas.LEDGER,
    "txn_reviews": schemas.REVIEW,
    "etl_runs": schemas.ETL_RUN,
}


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def payment(txn_id: int, seconds: float = 0, **overrides) -> dict:
    """Build a default payment record usable in any payment table, with ``overrides`` applied."""
    timestamps = dict.fromkeys(
        ["timestamp", "received_at", "landed_at"], time_at(seconds)
    )
    defaults = {
        "user_id": 1,
        "merchant_category": "food",
        "amount": 10.0,
        "location": "A",
        "fraud_flag": "NORMAL",
    }
    return {"txn_id": txn_id} | timestamps | defaults | overrides


def as_message(paid: dict) -> dict:
    """Return the payment with a ``value`` field holding the JSON payload a producer would send."""
    payload = {name: paid[name] for name in ("user_id", "amount", "location")}
    payload |= {
        "timestamp": paid["timestamp"].isoformat(),
        "merchant_category": [paid["merchant_category"]],
    }
    # JSON has no Infinity literal, so use a number that overflows to infinity when parsed.
    return paid | {"value": json.dumps(payload).replace("Infinity", "1e999").encode()}


class MicroBatchSource:
    """A streaming source that lets tests control micro-batch boundaries."""

    def __init__(self, spark, folder: Path, schema: StructType = schemas.MESSAGE):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.sent = 0
        self.stream = FolderTopic(spark, str(folder), schema).stream(batch_limit=1)

    def send(self, *batches: list[dict]) -> DataFrame:
        for rows in batches:
            self.sent += 1
            staging_path = self.folder / "_draft"
            pq.write_table(make_arrow_table(rows, self.schema), staging_path)
            os.utime(staging_path, (time_at(self.sent).timestamp(),) * 2)
            staging_path.rename(self.folder / f"{self.sent}.parquet")
        return self.stream


def fail_after_write(monkeypatch, table, write_number: int) -> None:
    """Raise after write ``write_number`` (1-based) succeeds, simulating a crash before the checkpoint."""
    original_write, calls = table.write, []

    def write_then_fail(df: DataFrame, token: str | None = None) -> None:
        original_write(df, token)
        calls.append(token)
        if len(calls) == write_number:
            raise OSError("crash")

    monkeypatch.setattr(table, "write", write_then_fail)


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by ``sort_cols``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = records(df.select(key_col, value_col))
    assert len({row[key_col] for row in rows}) == len(rows), f"{key_col} is not unique"
    return {row[key_col]: row[value_col] for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def corrupt_files(base_dir: Path, pattern: str) -> None:
    """Overwrite matching data files with invalid Parquet so that any job reading them fails."""
    paths = list(base_dir.glob(f"{pattern}/**/part-*"))
    assert paths
    for path in paths:
        path.write_bytes(b"not Parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _strip_timezones(t if isinstance(t, pa.Table) else t.toArrow())
        for t in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows are not {expected.num_rows}"
