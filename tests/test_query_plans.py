"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    spark_partition_id,
    timestamp_millis,
    when,
)

from tests.support import get_physical_plan, records
from txnlens import catalog
from txnlens.operators.scoring import score
from txnlens.plans import investigation


@pytest.mark.parametrize(
    "name", ["score_batch_arrival_order", "fraud_explanations", "amount_outliers"]
)
def test_ordered_per_user_jobs_use_single_shuffle(spark, sample_dir, name):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(catalog.discover_jobs()[name](spark, sample_dir)),
            )
        )
        == 1
    )


def test_splitting_hot_keys_does_not_rescan_source(harsh, awkward_dir):
    plan = get_physical_plan(
        catalog.discover_jobs()["score_batch_arrival_order"](harsh, awkward_dir)
    )
    assert "busy-users" in plan and plan.count("txn_history.parquet") == 1


@pytest.mark.parametrize(
    "job", [investigation.top_fraud_users, investigation.review_sample]
)
def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, sample_dir))
    )


def test_hot_key_scoring_is_distributed_across_tasks(spark):
    num_rows, row_id = 1_200_000, col("id")
    payments = spark.range(num_rows).select(
        row_id.alias("txn_id"),
        when(row_id % 3 == 0, -1).otherwise(row_id % 10_000).alias("user_id"),
        timestamp_millis(row_id).alias("timestamp"),
        lit(10.0).alias("amount"),
        (F.hash(row_id) % 3).cast("string").alias("location"),
    )
    partition_counts_df = (
        score(payments)
        .groupBy(spark_partition_id())
        .agg(count_if(col("user_id") == -1).alias("busy"))
    )
    hot_key_counts = [row["busy"] for row in records(partition_counts_df)]
    assert (
        sum(hot_key_counts) == num_rows // 3
        and max(hot_key_counts) < sum(hot_key_counts) / 2
    )
