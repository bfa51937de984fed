"""End-to-end CLI tests that chain commands as an operator would."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    MicroBatchSource,
    make_arrow_table,
    as_message,
    time_at,
    collect_by_key,
    make_df,
    payment,
)
from txnlens import catalog, cli, schemas
from txnlens.plans import ingest

PAYMENTS = [
    payment(1),
    payment(2, 900, location="B"),
    payment(3, 7 * 3600, amount=150.0),
]


@pytest.fixture
def txnlens(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    pq.write_table(make_arrow_table(PAYMENTS, schemas.HISTORY), tmp_path / "payments")
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def flags(spark, path) -> dict[int, str]:
    return collect_by_key(spark.read.parquet(str(path)), "txn_id", "fraud_flag")


def test_monitors_report_topic_and_ledger_metrics(txnlens, capsys):
    txnlens("publish --payments @payments --topic @topic")
    txnlens("backfill --payments @payments --output @scored --gap 1h")
    cases = [
        ("ingest-counts", "topic", "|1|1|0|0|0|"),
        ("reconciliation", "scored/ledger", "|2|1|1|50.0|50.0|"),
    ]
    for name, source, expected_line in cases:
        txnlens(f"monitor {name} --source @{source} --output @{name} --once")
        txnlens(f"show {name} --output @{name}")
        assert expected_line in capsys.readouterr().out.replace(" ", "")


def test_score_reports_folder_topic_backlog(spark, tmp_path, txnlens, capsys):
    messages = list(map(as_message, PAYMENTS))
    MicroBatchSource(spark, tmp_path / "topic").send(messages[:1], messages[1:])
    txnlens(
        "score --source @topic --batch-limit 1 --ledger @ledger --quarantine @rejects --checkpoint @state --once"
    )
    assert [
        json.loads(line)["backlog_rows"]
        for line in capsys.readouterr().out.splitlines()
    ] == [2, 0]


def test_scores_unkeyed_topic(spark, tmp_path, txnlens):
    messages = [
        as_message(row) | {"topic_partition": row["txn_id"]} for row in PAYMENTS
    ]
    MicroBatchSource(spark, tmp_path / "topic", schemas.PARTITIONED_MESSAGE).send(
        messages[1:], messages[:1]
    )
    io_args = "--source @topic --batch-limit 1 --ledger @ledger --quarantine @rejects --checkpoint @state"
    txnlens(f"score-unkeyed {io_args} --gap 1h --idle-limit 1h --once --release")
    assert flags(spark, tmp_path / "ledger") == {1: "NORMAL", 2: "FRAUD", 3: "NORMAL"}


@pytest.mark.parametrize(
    "line",
    [
        "score --source @topic --ledger @plain --quarantine @rejects --checkpoint @state --once",
        "repair --quarantine @rejects --payments @plain",
        "etl --ledger @plain --output @plain",
    ],
)
def test_rejects_incompatible_directory_layout_before_writing(
    spark, tmp_path, txnlens, line
):
    MicroBatchSource(spark, tmp_path / "topic").send([as_message(payment(100))])
    make_df(spark, [payment(n) for n in range(100)], schemas.LEDGER).write.parquet(
        str(tmp_path / "plain")
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(SystemExit, match="Name a new folder"):
        txnlens(line)
    assert (
        set(tmp_path.rglob("*")) == paths_before
        and len(flags(spark, tmp_path / "plain")) == 100
    )


def write_failed_run(path) -> None:
    failed_run = {
        "run_id": 1,
        "window_start": time_at(),
        "window_end": time_at(hours=6),
        "started_at": time_at(hours=6),
    }
    pq.write_table(make_arrow_table([failed_run], schemas.ETL_RUN), path)


def test_repair_is_idempotent(spark, tmp_path, txnlens):
    # The string user IDs are synthetic type mismatches.
    messages = [
        as_message(payment(n, user_id=user_id))
        for n, user_id in enumerate([5, "6", "seven"])
    ]
    payments_table, quarantine_table = ingest.open_landing(
        spark, str(tmp_path / "landing")
    )
    ingest.land_messages(
        make_df(spark, messages, schemas.MESSAGE), payments_table, quarantine_table
    )
    for _ in range(2):
        txnlens("repair --quarantine @landing/quarantine --payments @landing/payments")
        assert collect_by_key(payments_table.read(), "user_id", "location") == {
            5: "A",
            6: "A",
        }
        assert collect_by_key(quarantine_table.read(), "txn_id", "value") == {
            2: messages[2]["value"]
        }


def test_train_saves_model_quality_metrics_and_scores(tmp_path, txnlens, awkward_dir):
    input_args = f"--payments {awkward_dir}/txn_history.parquet --reviews {awkward_dir}/txn_reviews.parquet"
    txnlens(f"train {input_args} --output @classifier")
    assert {path.name for path in (tmp_path / "classifier").iterdir()} == {
        "model",
        "quality",
        "scores",
    }


def test_list_and_run_jobs(spark, tmp_path, txnlens, capsys, awkward_dir):
    txnlens("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        catalog.discover_jobs()
    )
    txnlens(f"run metric_total --data-dir {awkward_dir} --output @total")
    assert (
        spark.read.parquet(str(tmp_path / "total")).first().distinct_transactions == 900
    )


def test_rejects_duration_without_unit(txnlens, capsys):
    with pytest.raises(SystemExit):
        txnlens("backfill --payments @payments --output @scored --gap 10")
    assert "expected a duration" in capsys.readouterr().err
