"""CLI command handlers. Each handler's docstring is used as its help text."""

import json
import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlens import catalog, schemas
from txnlens.functions.rules import FraudRules
from txnlens.functions.times import align_to_windows
from txnlens.models.classifier import train_and_score
from txnlens.operators.ledger import deduplicate_payments
from txnlens.operators.scoring import ARRIVAL_ORDER, EVENT_ORDER
from txnlens.plans import (
    audits,
    backfill,
    dashboard,
    etl,
    handover,
    ingest,
    outage,
    upkeep,
)
from txnlens.sources.commits import AppendTable
from txnlens.sources.database import DatabaseLedger
from txnlens.sources.reports import ReportStore
from txnlens.sources.tables import read_parquet
from txnlens.sources.topics import FolderTopic, KafkaTopic, open_topic
from txnlens.streaming.delivery import score_and_report
from txnlens.streaming.live_reconciliation import LIVE_RECONCILIATION
from txnlens.streaming.monitors import CATEGORY_FRAUD, INGEST_COUNTS, SPLIT_PAYMENTS
from txnlens.streaming.recovery import supervise_query
from txnlens.streaming.runner import AVAILABLE_NOW_TRIGGER
from txnlens.streaming.scorer import Scorer
from txnlens.streaming.unkeyed_scorer import UnkeyedScorer
from txnlens.streaming.user_sessions import USER_SESSIONS

PASSWORD_ENV_VAR = "TXNLENS_DB_PASSWORD"
SORT_ORDERS = {"event": EVENT_ORDER, "arrival": ARRIVAL_ORDER}
TOPIC_MONITORS = {"ingest-counts": INGEST_COUNTS, "split-payments": SPLIT_PAYMENTS}
LEDGER_MONITORS = {
    "reconciliation": LIVE_RECONCILIATION,
    "category-fraud": CATEGORY_FRAUD,
    "sessions": USER_SESSIONS,
}
MONITORS = TOPIC_MONITORS | LEDGER_MONITORS


def _get_database_ledger(args: Namespace) -> DatabaseLedger | None:
    if args.ledger.startswith("jdbc:"):
        password = os.environ.get(PASSWORD_ENV_VAR)
        return DatabaseLedger(
            args.ledger,
            args.table,
            args.user,
            password,
            not args.no_ids,
            args.landing_times,
        )
    return None


def _read_parquet_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.ledger, schemas.LEDGER)


def _read_ledger(
    spark: SparkSession,
    args: Namespace,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a Parquet ledger, or extract a time range from a database table. Missing columns are null."""
    database = _get_database_ledger(args)
    return (
        etl.extract(spark, database, start, end).to(schemas.LEDGER)
        if database
        else _read_parquet_ledger(spark, args)
    )


def _read_ledger_with_ids(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a ledger for a job that needs ``txn_id`` and ``landed_at`` to identify and order retries."""
    if _get_database_ledger(args) and (args.no_ids or not args.landing_times):
        raise SystemExit(
            "This needs a table with txn_id and --landing-times. The command 'import' adds both."
        )
    return _read_ledger(spark, args)


def _open_report_store(spark: SparkSession, args: Namespace) -> ReportStore:
    return ReportStore(spark, args.output, args.width)


def _read_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.runs, schemas.ETL_RUN)


def _read_payments(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.payments, schemas.HISTORY)


def _run_supervised(
    args: Namespace,
    topic: FolderTopic | KafkaTopic,
    start_query: Callable[[DataFrame, timedelta | None], StreamingQuery],
) -> None:
    stream = topic.watched_stream(args.batch_limit)
    trigger = AVAILABLE_NOW_TRIGGER if args.once else args.trigger
    for progress in supervise_query(
        lambda: start_query(stream, trigger), args.restarts, backlog=topic.backlog
    ):
        print(json.dumps(asdict(progress)), flush=True)


def _build_scorer_settings(spark: SparkSession, args: Namespace) -> dict:
    return {
        "ledger": _get_database_ledger(args)
        or AppendTable(spark, args.ledger, schemas.LEDGER),
        "quarantine": ingest.open_quarantine(spark, args.quarantine),
        "checkpoint": args.checkpoint,
        "rules": FraudRules(args.threshold, args.gap),
    }


def score_live(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming scorer with restarts on failure, printing one JSON line per micro-batch."""
    scorer = Scorer(
        **_build_scorer_settings(spark, args),
        idle_limit=None if args.keep_anchors else args.idle_limit,
        max_lag=args.max_lag,
        anchors=(
            read_parquet(spark, args.anchors, schemas.ANCHOR) if args.anchors else None
        ),
    )
    _run_supervised(args, open_topic(spark, args.source), scorer.start)


def score_unkeyed(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming scorer on a topic without message keys, merging its partitions by broker timestamp."""
    topic = open_topic(spark, args.source)
    if not args.partitions and isinstance(topic, KafkaTopic):
        raise SystemExit("A Kafka topic needs --partitions.")
    partitions = range(args.partitions) if args.partitions else topic.partitions()
    scorer = UnkeyedScorer(
        **_build_scorer_settings(spark, args),
        partitions=partitions,
        idle_limit=args.idle_limit,
    )
    _run_supervised(args, topic, scorer.start)
    if args.release:
        scorer.release(spark)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to a monitoring table from a topic or Parquet ledger, with restarts on failure."""
    is_topic_monitor = args.name in TOPIC_MONITORS
    topic = (
        open_topic(spark, args.source)
        if is_topic_monitor
        else FolderTopic(spark, args.source, schemas.LEDGER)
    )
    _run_supervised(
        args,
        topic,
        lambda stream, trigger: MONITORS[args.name].start(stream, args.output, trigger),
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the last rows of a table maintained by the 'monitor' command."""
    table = MONITORS[args.name].open(spark, args.output)
    table.read().orderBy(table.keys, ascending=False).show(truncate=60)


def save_anchors(spark: SparkSession, args: Namespace) -> None:
    """Write each user's last trusted location and timestamp to bootstrap a new scorer."""
    audits.ledger_anchors(_read_ledger_with_ids(spark, args)).write.parquet(args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export validated payments and write both reports, for all windows or a range of them."""
    ledger_df = _read_ledger(
        spark, args, *align_to_windows(args.start, args.end, args.width)
    )
    etl.run_etl(ledger_df, args.output, args.width, args.start, args.end)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Export and report the windows in which rows have landed since the last refresh."""
    etl.refresh(_read_ledger_with_ids(spark, args), _open_report_store(spark, args))


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Export and report the windows whose scheduled runs were skipped or failed."""
    etl.catch_up(
        _read_ledger(spark, args),
        _read_runs(spark, args),
        _open_report_store(spark, args),
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Reprocess missed and stale windows after an outage, and write the scorer's anchors alongside them."""
    windows_df = outage.recover(
        _read_ledger_with_ids(spark, args),
        _read_runs(spark, args),
        _open_report_store(spark, args),
    )
    windows_df.groupBy("status").count().orderBy("status").show()


def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table backing the five dashboard panels from a single read of the ledger."""
    database = _get_database_ledger(args)
    ledger_df = (
        replace(database, has_ids=False).read(spark)
        if database
        else _read_parquet_ledger(spark, args)
    )
    dashboard.refresh_panels(ledger_df, args.output)


def import_ledger(spark: SparkSession, args: Namespace) -> None:
    """Import a ledger without transaction IDs, deduplicating retries and assigning each payment an ID."""
    database = _get_database_ledger(args)
    source_df = (
        etl.extract(spark, replace(database, has_ids=False))
        if database
        else _read_parquet_ledger(spark, args)
    )
    handover.import_ledger(source_df, args.output)


def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Score all available messages, then export the ledger and write its reports."""
    messages_df = open_topic(spark, args.source).stream(args.batch_limit)
    score_and_report(
        messages_df, args.output, FraudRules(args.threshold, args.gap), args.width
    )


def score_table(spark: SparkSession, args: Namespace) -> None:
    """Batch-score a payments table, writing a ledger and a quarantine table."""
    backfill.backfill(
        _read_payments(spark, args),
        args.output,
        FraudRules(args.threshold, args.gap),
        SORT_ORDERS[args.order],
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a payments table and publish it to a topic."""
    open_topic(spark, args.topic).publish(
        deduplicate_payments(_read_payments(spark, args))
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Move repairable messages from quarantine to a payments table."""
    payments_table = AppendTable(spark, args.payments, schemas.HISTORY)
    outcomes_df = ingest.repair_quarantine(
        payments_table, ingest.open_quarantine(spark, args.quarantine)
    )
    outcomes_df.groupBy("reject_reason", "repaired").count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a ledger, partitioned by payment date; fail if it differs from the source."""
    if (
        not upkeep.compact_ledger(_read_parquet_ledger(spark, args), args.output)
        .filter("NOT intact")
        .isEmpty()
    ):
        raise SystemExit(f"{args.output} differs from {args.ledger}.")


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the fraud classifier and save it with its evaluation metrics and scores for the last week."""
    reviews_df = read_parquet(spark, args.reviews, schemas.REVIEW)
    train_and_score(_read_payments(spark, args), reviews_df, args.output).write.parquet(
        f"{args.output}/scores"
    )


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a folder containing the standard tables."""
    result_df = catalog.discover_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
