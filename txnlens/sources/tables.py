"""Readers for a data directory's standard tables, each stored as ``<name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txnlens import schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns of ``schema`` from a Parquet file or directory."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic messages. ``txn_id`` is each message's unique position in the topic."""
    return read_parquet(spark, f"{data_dir}/txn_messages.parquet", schemas.MESSAGE)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived, unscored payments. Rows with the same ``txn_id`` are exact duplicates."""
    return read_parquet(spark, f"{data_dir}/txn_history.parquet", schemas.HISTORY)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scored payments. Writes are at-least-once, so a retry may repeat a ``txn_id``, possibly with new values."""
    return read_parquet(spark, f"{data_dir}/txn_ledger.parquet", schemas.LEDGER)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analyst reviews of archived payments. A payment can have multiple reviews."""
    return read_parquet(spark, f"{data_dir}/txn_reviews.parquet", schemas.REVIEW)


def etl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's run attempts for the export job."""
    return read_parquet(spark, f"{data_dir}/etl_runs.parquet", schemas.ETL_RUN)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input partitions would use at most half the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )
