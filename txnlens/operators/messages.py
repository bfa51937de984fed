"""Decode raw messages into typed payments and encode them back, in batch or streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, when

from txnlens import schemas
from txnlens.functions import wire

MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"
BAD_USER_ID = "bad_user_id"


def _with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so predicate pushdown does not duplicate the expression."""
    return df.withColumn(name, array(value)).withColumn(name, explode_outer(name))


def missing_field_reason() -> Column:
    """Return the reject reason for a typed payment, or null if it is scorable."""
    return when(col("timestamp").isNull(), BAD_TIMESTAMP).when(
        col("user_id").isNull(), BAD_USER_ID
    )


def decode(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse ``value`` into payment columns and add ``reject_reason``, which is null for valid messages.

    Invalid messages never fail the job. For ``lenient``, see ``wire.parse_payload``.
    """
    payload = col("_payload")
    with_text = messages.withColumn("_text", wire.decode_utf8(col("value")))
    parsed = _with_column_once(
        with_text, "_payload", wire.parse_payload(col("_text"), lenient)
    )
    with_timestamp = _with_column_once(
        parsed, "timestamp", wire.parse_timestamp(payload.timestamp)
    )
    return with_timestamp.withColumn("user_id", payload.user_id.cast("bigint")).select(
        *messages.columns,
        "user_id",
        "timestamp",
        wire.join_categories(payload.merchant_category).alias("merchant_category"),
        "_payload.amount",
        "_payload.location",
        when(payload.isNull(), MALFORMED)
        .otherwise(missing_field_reason())
        .alias("reject_reason"),
    )


def decode_for_cache(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping raw bytes only for rejected ones to reduce cache size."""
    return decode(messages).withColumn(
        "value", when(col("reject_reason").isNotNull(), col("value"))
    )


def select_accepted(decoded: DataFrame) -> DataFrame:
    """Return valid messages as typed payments with their arrival time."""
    return decoded.filter(col("reject_reason").isNull()).select(schemas.HISTORY.names)


def select_rejected(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their raw bytes and reject reason."""
    return decoded.filter(col("reject_reason").isNotNull()).select(
        schemas.QUARANTINED.names
    )


def encode(payments: DataFrame) -> DataFrame:
    """Serialize payments into messages, keyed by user to preserve per-user ordering in a topic."""
    return payments.select(
        "txn_id",
        "received_at",
        wire.encode_payment().alias("value"),
        col("user_id").cast("string").cast("binary").alias("key"),
    )
