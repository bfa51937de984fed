"""Batch scoring of archived payments: full backfills, daily increments and merges into an existing ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StringType

from txnlens import schemas
from txnlens.functions.rules import LIVE_RULES, WIDE_GAP_RULES, FraudRules, is_scorable
from txnlens.functions.times import DAY, timestamp_literal
from txnlens.operators.ledger import deduplicate_payments, latest_landing, latest_time
from txnlens.operators.messages import missing_field_reason
from txnlens.operators.scoring import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    latest_anchors,
    score,
    user_timeline,
)
from txnlens.session import run_concurrently
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable, UpsertTable
from txnlens.workspace import materialize, new_output_path

UNSCORABLE = schemas.extend(schemas.PAYMENT, reject_reason=StringType())
MERGED = schemas.extend(schemas.SCORED, action=StringType())


def score_unique_payments(
    payments: DataFrame,
    rules: FraudRules = LIVE_RULES,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Deduplicate and score the scorable payments, returning the ledger columns."""
    payments = payments.select(schemas.PAYMENT.names)
    return score(payments, rules, user_timeline(payments, order)).select(
        schemas.SCORED.names
    )


def backfill(
    payments: DataFrame,
    output_dir: str,
    rules: FraudRules = LIVE_RULES,
    order: Sequence[str] = EVENT_ORDER,
) -> AppendTable:
    """Write scored payments to ``output_dir/ledger`` and unscorable ones to ``output_dir/quarantine``."""
    spark = payments.sparkSession
    ledger = AppendTable(spark, f"{output_dir}/ledger", schemas.LEDGER)
    quarantine = AppendTable(spark, f"{output_dir}/quarantine", UNSCORABLE)
    unscorable = deduplicate_payments(payments.filter(~is_scorable())).withColumn(
        "reject_reason", missing_field_reason()
    )
    run_concurrently(
        spark,
        lambda: ledger.write(
            score_unique_payments(payments, rules, order).withColumn(
                "landed_at", current_timestamp()
            )
        ),
        lambda: quarantine.write(unscorable),
    )
    return ledger


def _find_changed_verdicts(
    payments: DataFrame, rules: FraudRules, anchors: DataFrame | None = None
) -> DataFrame:
    """Rescore payments and return those whose new ``fraud_flag`` differs from ``stored_flag``."""
    rescored = score(
        payments.withColumnRenamed("fraud_flag", "stored_flag"), rules, anchors=anchors
    )
    return rescored.filter(~col("fraud_flag").eqNullSafe(col("stored_flag")))


def add_arrivals(
    table: UpsertTable, new_payments: DataFrame, rules: FraudRules = LIVE_RULES
) -> None:
    """Upsert new payments into a table scored in event-time order, and update any verdicts they change.

    A payment cannot affect earlier verdicts, so each user is rescored only from their earliest new
    payment onward, starting from the anchor as of that time. Users without new payments are skipped.
    """
    new_payments = new_payments.filter(is_scorable()).select(schemas.PAYMENT.names)
    affected_users = materialize(
        new_payments.groupBy("user_id").agg(F.min("timestamp").alias("since")),
        "reopened-users",
    )
    existing = table.read().join(affected_users, "user_id")
    is_unaffected = col("timestamp") < col("since")

    affected = (
        existing.filter(~is_unaffected)
        .drop("since")
        .unionByName(new_payments, allowMissingColumns=True)
    )
    # Existing payments keep their stored flag here, so adding them again is idempotent.
    deduplicated = affected.groupBy("txn_id").agg(
        *(F.max(name).alias(name) for name in schemas.WAREHOUSE.names)
    )
    anchors, payments = run_concurrently(
        table.spark,
        lambda: materialize(
            latest_anchors(existing.filter(is_unaffected), EVENT_ORDER), "anchors"
        ),
        lambda: materialize(deduplicated, "reopened-payments"),
    )
    table.write(_find_changed_verdicts(payments, rules, anchors))


def merge_backfill(
    target: UpsertTable, history: DataFrame, rules: FraudRules = LIVE_RULES
) -> None:
    """Rescore ``target`` with the archived payments missing from it, and upsert new and changed rows."""
    existing = target.read().withColumn("action", lit("updated"))
    missing = deduplicate_payments(
        history.filter(is_scorable()).select(schemas.PAYMENT.names)
    ).join(existing, "txn_id", "left_anti")
    inserts = materialize(missing, "backfill-additions").withColumn(
        "action", lit("inserted")
    )
    target.write(
        _find_changed_verdicts(
            existing.unionByName(inserts, allowMissingColumns=True), rules
        )
    )


def score_batch(
    spark: SparkSession, data_dir: str, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Score the archive in event-time order and write the results to a new ledger."""
    return (
        backfill(
            tables.history(spark, data_dir), new_output_path(spark, "backfill"), rules
        )
        .read()
        .drop("landed_at")
    )


def score_batch_wide_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive under the stricter assumption that travel between countries takes over six hours."""
    return score_unique_payments(tables.history(spark, data_dir), WIDE_GAP_RULES)


def score_batch_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive in arrival order, reproducing the live scorer's results."""
    return score_unique_payments(tables.history(spark, data_dir), order=ARRIVAL_ORDER)


def score_batch_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all but the archive's last day, add that day incrementally, and return the flags before and after."""
    history = tables.history(spark, data_dir)
    in_initial_load = col("received_at") <= timestamp_literal(
        latest_time(history, "received_at") - DAY
    )
    table = UpsertTable(
        spark, new_output_path(spark, "scored"), schemas.SCORED, ["txn_id"]
    )
    table.write(score_unique_payments(history.filter(in_initial_load)))
    initial_flags = table.read().select("txn_id", col("fraud_flag").alias("first_flag"))
    add_arrivals(table, history.filter(~in_initial_load))
    return (
        table.read()
        .join(initial_flags, "txn_id", "left")
        .select("txn_id", "user_id", "first_flag", "fraud_flag")
    )


def ledger_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into a deduplicated copy of the ledger and return each row's merge action."""
    target = UpsertTable(
        spark, new_output_path(spark, "merged-ledger"), MERGED, ["txn_id"]
    )
    deduplicated = latest_landing(
        tables.ledger(spark, data_dir), *schemas.WAREHOUSE.names
    )
    target.write(deduplicated.withColumn("action", lit("unchanged")))
    merge_backfill(target, tables.history(spark, data_dir))
    return target.read().select("txn_id", "user_id", "fraud_flag", "action")
