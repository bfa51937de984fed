"""Encode and decode payment messages, and monitor them for schema drift and late or out-of-order arrival."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    from_json,
    inline,
    lit,
)

from txnlens import schemas
from txnlens.functions.json_tokens import top_level_fields
from txnlens.functions.rules import is_scorable
from txnlens.functions.times import SECOND, micros, micros_between, utc_date
from txnlens.functions.wire import decode_utf8
from txnlens.operators.ledger import deduplicate_payments
from txnlens.operators.messages import (
    select_accepted,
    decode,
    encode,
    select_rejected,
    decode_for_cache,
)
from txnlens.operators.scoring import ARRIVAL_ORDER, user_timeline
from txnlens.operators.timeline import greatest
from txnlens.session import cached
from txnlens.sources import tables
from txnlens.sources.commits import DELETED, AppendTable, UpsertTable
from txnlens.sources.topics import FolderTopic
from txnlens.workspace import new_output_path

# Expected JSON type of each field in the wire format.
EXPECTED_TYPES = {
    "user_id": "number",
    "timestamp": "string",
    "merchant_category": "array",
    "amount": "number",
    "location": "string",
}


def open_quarantine(spark: SparkSession, path: str) -> UpsertTable:
    """Open the quarantine table of rejected messages, which supports deleting them once repaired.

    Auto-compaction is disabled because the table is write-heavy and rarely read.
    """
    return UpsertTable(spark, path, schemas.QUARANTINED, ["txn_id"], compact_after=None)


def open_landing(spark: SparkSession, base_dir: str) -> tuple[AppendTable, UpsertTable]:
    """Open the payments and quarantine tables under ``base_dir``."""
    return AppendTable(spark, f"{base_dir}/payments", schemas.HISTORY), open_quarantine(
        spark, f"{base_dir}/quarantine"
    )


def land_messages(
    messages: DataFrame, payments_table: AppendTable, quarantine_table: AppendTable
) -> None:
    """Decode each message once and route it to either the payments table or the quarantine table."""
    with cached(decode_for_cache(messages)) as decoded:
        payments_table.write(select_accepted(decoded))
        quarantine_table.write(select_rejected(decoded))


def repair_quarantine(
    payments_table: AppendTable, quarantine_table: UpsertTable
) -> DataFrame:
    """Reprocess quarantined messages with lenient decoding and move the repaired ones to the payments table.

    Returns the outcome for each quarantined message. Writes are idempotent: an interrupted or
    repeated run does not create duplicate payments.
    """
    retried = decode(
        quarantine_table.read().withColumnRenamed("reject_reason", "first_reason"),
        lenient=True,
    )
    repaired = select_accepted(retried)
    payments_table.write(repaired.join(payments_table.read(), "txn_id", "left_anti"))
    quarantine_table.write(repaired.select("txn_id", lit(True).alias(DELETED)))
    return retried.select(
        "txn_id",
        col("first_reason").alias("reject_reason"),
        "user_id",
        "timestamp",
        col("reject_reason").isNull().alias("repaired"),
    )


def field_usage(messages: DataFrame) -> DataFrame:
    """Count well-formed messages per top-level field and JSON type, with first-seen and last-seen times."""
    expected_type = create_map(
        *(lit(text) for pair in EXPECTED_TYPES.items() for text in pair)
    )
    return (
        messages.select(
            "received_at", inline(top_level_fields(decode_utf8(col("value"))))
        )
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn(
            "expected", expected_type[col("field_name")].eqNullSafe(col("json_type"))
        )
    )


def arrival_disorder(
    history: DataFrame, lateness_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count late, future-dated and out-of-order payments per arrival date. Ordering is checked per user."""
    timeline = user_timeline(history, ARRIVAL_ORDER)
    payments = timeline.distinct(
        history.filter(is_scorable()).select(
            "txn_id", "user_id", "timestamp", "received_at"
        )
    )
    delay = micros_between("timestamp", "received_at")
    return (
        timeline.before(payments, newest_so_far=greatest(col("timestamp")))
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("txn_count"),
            count_if(col("newest_so_far") > col("timestamp")).alias(
                "out_of_order_count"
            ),
            count_if(delay > micros(lateness_threshold)).alias("late_count"),
            count_if(delay < 0).alias("future_count"),
            (F.max(delay) / micros(SECOND)).alias("max_delay_seconds"),
        )
    )


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages into the payments and quarantine tables, and return the parse result of each."""
    payments_table, quarantine_table = open_landing(
        spark, new_output_path(spark, "landing")
    )
    land_messages(
        tables.repartition_if_needed(tables.messages(spark, data_dir)),
        payments_table,
        quarantine_table,
    )
    rejected = decode(quarantine_table.read().drop("reject_reason"))
    all_records = payments_table.read().unionByName(rejected, allowMissingColumns=True)
    return all_records.select(*schemas.PAYMENT.names, "reject_reason")


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages, then repair those rejected only for a wrongly formatted user id or timestamp."""
    payments_table, quarantine_table = open_landing(
        spark, new_output_path(spark, "landing")
    )
    land_messages(
        tables.repartition_if_needed(tables.messages(spark, data_dir)),
        payments_table,
        quarantine_table,
    )
    return repair_quarantine(payments_table, quarantine_table)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new fields and type mismatches that are silently dropped when decoding with the wire schema."""
    return field_usage(tables.repartition_if_needed(tables.messages(spark, data_dir)))


def arrival_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals among the archived payments."""
    return arrival_disorder(tables.history(spark, data_dir))


def _decode_for_display(messages: DataFrame) -> DataFrame:
    """Return each message's key and value as strings, along with the fields parsed by plain ``from_json``."""
    payload = col("value").cast("string")
    schema = "user_id bigint, timestamp string, merchant_category array<string>, amount double, location string"
    return messages.select(
        "txn_id",
        col("key").cast("string").alias("message_key"),
        payload.alias("value"),
        inline(array(from_json(payload, schema))),
    ).withColumnsRenamed(
        {"timestamp": "wire_timestamp", "merchant_category": "categories"}
    )


def encoded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the encoded message for each archived row without publishing it."""
    return _decode_for_display(
        encode(tables.repartition_if_needed(tables.history(spark, data_dir)))
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated archived payments to a new ``FolderTopic`` and read the messages back."""
    topic = FolderTopic(spark, new_output_path(spark, "topic"))
    topic.publish(deduplicate_payments(tables.history(spark, data_dir)))
    return _decode_for_display(topic.read())
