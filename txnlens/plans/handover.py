"""Import a ledger from an external system, and export the warehouse and reports to downstream consumers."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, lit, when, zeroifnull
from pyspark.sql.types import LongType, StringType

from txnlens import schemas
from txnlens.functions.rules import FRAUD, NORMAL, is_flagged, is_scorable
from txnlens.functions.times import micros, micros_between
from txnlens.operators.ledger import latest_landing
from txnlens.operators.messages import missing_field_reason
from txnlens.operators.timeline import Timeline, count
from txnlens.plans.etl import run_etl
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.files import LayoutError
from txnlens.sources.reports import (
    FRAUD_BY_CATEGORY,
    LABEL,
    RECONCILIATION,
    VALIDATED,
    ReportStore,
)
from txnlens.workspace import materialize, new_output_path

IMPORT_ORDER = ("timestamp", "user_id", "merchant_category", "amount", "location")
IMPORTED = schemas.extend(schemas.LEDGER, copies=LongType())
NOT_IMPORTED = schemas.extend(schemas.WAREHOUSE, reject_reason=StringType())
_IMPORT_TOKEN = "import"


def deduplicate_and_assign_ids(source: DataFrame) -> DataFrame:
    """Deduplicate on all five payment fields and assign sequential ids, starting at 1, in ``IMPORT_ORDER``.

    The source has no ids, so duplicates are assumed to be retries. A payment is NORMAL only if all its ``copies`` are.
    """
    fraud_flag = (
        when(bool_or(is_flagged()), FRAUD).otherwise(NORMAL).alias("fraud_flag")
    )
    deduplicated = (
        source.filter(is_scorable())
        .groupBy(*IMPORT_ORDER)
        .agg(fraud_flag, F.count("*").alias("copies"))
    )
    # A constant key gives a global ordering; Timeline splits it into ranges like any other hot key.
    payments = materialize(deduplicated.withColumn("ledger", lit(0)), "merged-payments")
    numbered = Timeline.of(payments, ["ledger"], IMPORT_ORDER).before(
        payments, earlier=count()
    )
    return numbered.withColumn("txn_id", col("earlier") + 1).select(
        *schemas.SCORED.names, "copies"
    )


def import_ledger(source: DataFrame, output_dir: str) -> AppendTable:
    """Import a six-column ledger into ``output_dir/ledger`` with ids, quarantining rows with no user or timestamp."""
    spark = source.sparkSession
    source = source.select(schemas.WAREHOUSE.names)
    ledger = AppendTable(spark, f"{output_dir}/ledger", IMPORTED)
    if not ledger.is_new():
        raise LayoutError(
            f"{output_dir} holds a ledger already, whose ids would come twice. Name a new folder."
        )
    rejected = source.filter(~is_scorable()).withColumn(
        "reject_reason", missing_field_reason()
    )
    AppendTable(spark, f"{output_dir}/quarantine", NOT_IMPORTED).write(
        rejected, _IMPORT_TOKEN
    )
    ledger.write(
        deduplicate_and_assign_ids(source).withColumn("landed_at", current_timestamp()),
        _IMPORT_TOKEN,
    )
    return ledger


def clean_ledger(
    ledger: DataFrame, max_age: timedelta = timedelta(days=365)
) -> DataFrame:
    """Return the latest record per transaction, dropping those affected by a clock reset.

    A clock reset is assumed when the event time is more than ``max_age`` before ``landed_at``.
    """
    latest = latest_landing(ledger, *schemas.WAREHOUSE.names, "landed_at").select(
        schemas.LEDGER.names
    )
    return latest.filter(
        zeroifnull(micros_between("timestamp", "landed_at")) <= micros(max_age)
    )


def build_delivery_manifest(store: ReportStore) -> DataFrame:
    """Return the row count across all files and the underlying payment count, per output and window."""
    payment_count_exprs = {
        VALIDATED: F.count("*"),
        RECONCILIATION: F.sum("total_ingress_count"),
        FRAUD_BY_CATEGORY: F.sum("fraud_attempts"),
    }
    output_counts = (
        store.read(output)
        .groupBy(lit(output.name).alias("output_name"), LABEL)
        .agg(F.count("*").alias("row_count"), count_expr.alias("payment_count"))
        for output, count_expr in payment_count_exprs.items()
    )
    return reduce(DataFrame.union, output_counts)


def ledger_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ledger using only its six payment columns, deduplicating retries and assigning new ids."""
    imported = import_ledger(
        tables.ledger(spark, data_dir), new_output_path(spark, "imported")
    )
    return imported.read().drop("landed_at").withColumnRenamed("txn_id", "new_txn_id")


def warehouse_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse and reports, re-export them from the cleaned ledger, and return the final manifest."""
    ledger = tables.ledger(spark, data_dir)
    output_dir = new_output_path(spark, "handover")
    run_etl(ledger, output_dir)
    return build_delivery_manifest(
        run_etl(materialize(clean_ledger(ledger), "corrected-ledger"), output_dir)
    )
