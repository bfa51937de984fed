"""Score card payments for fraud, and export and reconcile the results."""

import argparse
import inspect
import logging
import re
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from txnlens import catalog, commands
from txnlens.functions.rules import LIVE_RULES
from txnlens.functions.times import DAY, HOUR, MINUTE, REPORT_WINDOW, SECOND
from txnlens.session import build_session
from txnlens.sources.database import DatabaseLedger
from txnlens.sources.files import LayoutError
from txnlens.streaming.runner import LIVE_TRIGGER
from txnlens.streaming.scorer import IDLE_TIMEOUT, Scorer

DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``2m``, ``6h`` or ``1d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 10s, 2m, 6h or 1d, not {text!r}"
        )
    return float(match[1]) * DURATION_UNITS[match[2]]


def _add_rule_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=LIVE_RULES.threshold,
        help="highest amount that passes",
    )
    parser.add_argument(
        "--gap",
        type=duration,
        default=LIVE_RULES.max_gap,
        help="time needed to change country",
    )


def _add_source_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="kafka://host:port/topic, or a folder topic"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages (Kafka) or files (folder) per micro-batch",
    )


def _add_parquet_ledger_args(parser: ArgumentParser) -> None:
    parser.add_argument("--ledger", required=True, help="Parquet folder")


def _add_ledger_args(parser: ArgumentParser) -> None:
    parser.add_argument("--ledger", required=True, help="Parquet folder or JDBC URL")
    parser.add_argument(
        "--table", default=DatabaseLedger.table, help="table in the database"
    )
    parser.add_argument(
        "--no-ids", action="store_true", help="the table has no column txn_id"
    )
    parser.add_argument(
        "--landing-times",
        action="store_true",
        help="the table has the column landed_at",
    )
    parser.add_argument(
        "--user",
        help=f"database user; the password is read from {commands.PASSWORD_ENV_VAR}",
    )


def _add_payments_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--payments", required=True, help="Parquet table of typed payments"
    )


def _add_quarantine_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", required=True, help="folder of unusable messages"
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")


def _add_runs_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--runs", required=True, help="Parquet table of the scheduler's attempts"
    )


def _add_window_width_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--width",
        type=duration,
        default=REPORT_WINDOW,
        help="width of a reporting window",
    )


def _add_time_range_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first payment time, in UTC by default",
    )
    parser.add_argument(
        "--end", type=datetime.fromisoformat, help="payment time before which to stop"
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger",
        type=duration,
        default=LIVE_TRIGGER,
        help="time between micro-batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the available input is done"
    )
    parser.add_argument(
        "--restarts", type=int, default=1, help="how often to restart after a failure"
    )


def _add_scorer_state_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder for read positions and anchors"
    )
    parser.add_argument(
        "--idle-limit",
        type=duration,
        default=IDLE_TIMEOUT,
        help="silence that drops a user's anchor",
    )


def _add_anchor_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-lag",
        type=duration,
        default=Scorer.max_lag,
        help="how long a partition may lag",
    )
    parser.add_argument(
        "--keep-anchors", action="store_true", help="never drop an anchor"
    )
    parser.add_argument(
        "--anchors",
        help="result of the command 'anchors', to start a new checkpoint from",
    )


def _add_monitor_args(parser: ArgumentParser) -> None:
    ledger_monitors = ", ".join(commands.LEDGER_MONITORS)
    parser.add_argument(
        "name",
        choices=commands.MONITORS,
        help=f"the source of {ledger_monitors} is the ledger's folder",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txnlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *arg_builders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.formatter_class = argparse.ArgumentDefaultsHelpFormatter
        subparser.set_defaults(action=action)
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    scoring_args = (
        _add_source_args,
        _add_ledger_args,
        _add_quarantine_args,
        _add_rule_args,
        _add_scorer_state_args,
        _add_streaming_args,
    )
    add_command("score", commands.score_live, *scoring_args, _add_anchor_args)
    unkeyed_parser = add_command("score-unkeyed", commands.score_unkeyed, *scoring_args)
    unkeyed_parser.add_argument(
        "--partitions", type=int, help="how many the topic has; a folder topic is asked"
    )
    unkeyed_parser.add_argument(
        "--release",
        action="store_true",
        help="with --once: the input has ended, so judge the rest",
    )
    add_command(
        "monitor",
        commands.monitor,
        _add_monitor_args,
        _add_source_args,
        _add_output_args,
        _add_streaming_args,
    )
    add_command("show", commands.show, _add_monitor_args, _add_output_args)
    add_command(
        "etl",
        commands.export,
        _add_ledger_args,
        _add_output_args,
        _add_window_width_args,
        _add_time_range_args,
    )
    add_command(
        "refresh",
        commands.refresh,
        _add_ledger_args,
        _add_output_args,
        _add_window_width_args,
    )
    add_command(
        "catch-up",
        commands.catch_up,
        _add_ledger_args,
        _add_runs_args,
        _add_output_args,
        _add_window_width_args,
    )
    add_command(
        "recover",
        commands.recover,
        _add_ledger_args,
        _add_runs_args,
        _add_output_args,
        _add_window_width_args,
    )
    add_command(
        "dashboard", commands.refresh_dashboard, _add_ledger_args, _add_output_args
    )
    add_command("import", commands.import_ledger, _add_ledger_args, _add_output_args)
    add_command(
        "end-to-end",
        commands.end_to_end,
        _add_source_args,
        _add_output_args,
        _add_rule_args,
        _add_window_width_args,
    )
    backfill_parser = add_command(
        "backfill",
        commands.score_table,
        _add_payments_args,
        _add_output_args,
        _add_rule_args,
    )
    backfill_parser.add_argument(
        "--order",
        choices=commands.SORT_ORDERS,
        default="event",
        help="order of a user's payments",
    )
    publish_parser = add_command("publish", commands.publish, _add_payments_args)
    publish_parser.add_argument(
        "--topic", required=True, help="kafka://host:port/topic, or a folder"
    )
    add_command("anchors", commands.save_anchors, _add_ledger_args, _add_output_args)
    repair_parser = add_command("repair", commands.repair, _add_quarantine_args)
    repair_parser.add_argument(
        "--payments",
        required=True,
        help="table for the repaired payments: new, or written by txnlens",
    )
    add_command("compact", commands.compact, _add_parquet_ledger_args, _add_output_args)
    train_parser = add_command(
        "train", commands.train, _add_payments_args, _add_output_args
    )
    train_parser.add_argument(
        "--reviews", required=True, help="Parquet table of the analysts' verdicts"
    )

    run_parser = add_command("run", commands.run_job)
    run_parser.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="job",
        help="a name that the command 'list' prints",
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of the standard tables"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    subparsers.add_parser("list", help="List the ready-made jobs.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnlens").setLevel(logging.INFO)
    if args.action:
        try:
            args.action(spark or build_session(), args)
        except LayoutError as exc:
            raise SystemExit(str(exc)) from exc
    else:
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
