"""Schema definitions for the stored tables and report files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType(
        [*schema, *(StructField(name, data_type) for name, data_type in fields.items())]
    )


def record(**fields: DataType) -> StructType:
    """Return a schema of the given nullable fields."""
    return extend(StructType(), **fields)


MESSAGE = record(txn_id=LongType(), received_at=TimestampType(), value=BinaryType())
PARTITIONED_MESSAGE = extend(MESSAGE, topic_partition=IntegerType())
TOPIC_RECORD = extend(PARTITIONED_MESSAGE, key=BinaryType())
QUARANTINED = extend(MESSAGE, reject_reason=StringType())

PAYMENT = record(
    txn_id=LongType(),
    user_id=LongType(),
    timestamp=TimestampType(),
    merchant_category=StringType(),
    amount=DoubleType(),
    location=StringType(),
)
HISTORY = extend(PAYMENT, received_at=TimestampType())
SCORED = extend(PAYMENT, fraud_flag=StringType())
LEDGER = extend(SCORED, landed_at=TimestampType())
WAREHOUSE = StructType([field for field in SCORED if field.name != "txn_id"])

ANCHOR = record(
    user_id=LongType(),
    anchor_txn_id=LongType(),
    prev_location=StringType(),
    prev_time=TimestampType(),
)
REVIEW = record(
    review_id=LongType(),
    txn_id=LongType(),
    reviewed_at=TimestampType(),
    is_fraud=BooleanType(),
)
ETL_RUN = record(
    run_id=LongType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    started_at=TimestampType(),
    succeeded=BooleanType(),
)

RECONCILIATION_CSV = record(
    window_start=StringType(),
    window_end=StringType(),
    total_ingress_count=LongType(),
    validated_count=LongType(),
    fraud_count=LongType(),
    validated_percentage=DoubleType(),
    fraud_percentage=DoubleType(),
    report_generated_at=TimestampType(),
)
CATEGORY_CSV = record(
    merchant_category=StringType(),
    fraud_attempts=LongType(),
    window_start=StringType(),
    window_end=StringType(),
)
