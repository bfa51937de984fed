"""Detect abuse that evades both fraud rules by staying below the amount threshold and in one location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from txnlens import schemas
from txnlens.functions.numbers import cents, is_finite, total_amount
from txnlens.functions.rules import is_scorable
from txnlens.functions.times import EPOCH, timestamp_literal
from txnlens.operators.ledger import current_payments
from txnlens.operators.scoring import EVENT_ORDER, user_timeline
from txnlens.operators.sessions import number_sessions
from txnlens.operators.timeline import Timeline, total
from txnlens.sources import tables
from txnlens.workspace import materialize


def find_card_testing(
    ledger: DataFrame,
    max_amount: float = 2,
    min_charges: int = 3,
    session_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find sessions of small charges that suggest card testing, and count the flagged charges in each."""
    is_small_charge = (col("amount") > 0) & (col("amount") <= max_amount)
    small_charges = materialize(
        current_payments(ledger, "amount").filter(is_small_charge), "tiny-charges"
    )
    return (
        number_sessions(small_charges, user_timeline(small_charges), session_gap)
        .groupBy("user_id", "session")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("txn_count"),
            count_if("flagged").alias("fraud_count"),
            total_amount().alias("total_amount"),
        )
        .filter(col("txn_count") >= min_charges)
        .drop("session")
    )


def find_excess_refunds(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Find ledger refunds that exceed the user's prior net spend in the same merchant category.

    ``net_spent`` is prior charges minus prior refunds across the ledger and the archive. ``excess`` is
    the part of the refund it does not cover. If a payment is in both, the ledger row takes precedence.
    """
    archived = archive.select(schemas.PAYMENT.names).withColumn(
        "landed_at", timestamp_literal(EPOCH)
    )
    combined = ledger.withColumn("in_ledger", lit(True)).unionByName(
        archived, allowMissingColumns=True
    )
    timeline = Timeline.of(
        combined.filter(is_scorable() & is_finite()),
        ["user_id", "merchant_category"],
        EVENT_ORDER,
    )
    payments = current_payments(
        combined, "merchant_category", "amount", "in_ledger"
    ).filter(is_finite())
    excess_cents = -cents() - greatest("net_cents", lit(0.0))
    return (
        timeline.before(payments, net_cents=total(cents()))
        .filter(col("in_ledger") & (excess_cents > 0))
        .withColumns(
            {"net_spent": col("net_cents") / 100, "excess": excess_cents / 100}
        )
        .select(
            "txn_id",
            "user_id",
            "timestamp",
            "merchant_category",
            "amount",
            "net_spent",
            "excess",
        )
    )


def card_testing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with three or more charges of at most 2 in quick succession."""
    return find_card_testing(tables.ledger(spark, data_dir))


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger refunds not covered by prior spending in the ledger or the archive."""
    return find_excess_refunds(
        tables.ledger(spark, data_dir), tables.history(spark, data_dir)
    )
