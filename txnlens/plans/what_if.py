"""What-if analysis of how fraud flags change under variants of the location rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, struct, when

from txnlens.functions.rules import (
    FRAUD,
    LIVE_RULES,
    NORMAL,
    FraudRules,
    is_high_value,
    is_impossible_location,
    is_scorable,
    compute_fraud_flag,
)
from txnlens.functions.text import normalize_unicode_text
from txnlens.operators.scoring import ARRIVAL_ORDER, RULE_INPUTS, score, user_timeline
from txnlens.operators.timeline import latest
from txnlens.sources import tables

OUTPUT_COLUMNS = ("txn_id", "user_id", "timestamp", "location")


def compare_with_previous_row(
    payments: DataFrame, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Return payments whose flag changes if the anchor is always the previous payment, even a flagged one."""
    timeline = user_timeline(payments)
    deduplicated = timeline.distinct(
        payments.filter(is_scorable()).select(*RULE_INPUTS)
    )
    impossible_location = is_impossible_location(
        "previous.location", "previous.timestamp", rules
    )
    by_previous_row = (
        timeline.before(deduplicated, previous=latest(struct("location", "timestamp")))
        .withColumn(
            "previous_row_flag",
            compute_fraud_flag(is_high_value(rules), impossible_location),
        )
        .drop("previous")
    )
    return (
        score(by_previous_row, rules, timeline)
        .filter(col("fraud_flag") != col("previous_row_flag"))
        .select(*OUTPUT_COLUMNS, "fraud_flag", "previous_row_flag")
    )


def _within_threshold(payments: DataFrame, rules: FraudRules) -> DataFrame:
    """Filter out high-value payments, which are always flagged and never become an anchor."""
    return payments.filter(~is_high_value(rules)).select(*RULE_INPUTS)


def _diff_verdicts(
    baseline: DataFrame, variant: DataFrame, variant_col: str
) -> DataFrame:
    """Return payments flagged in exactly one of two scored DataFrames. Only flagged rows are shuffled."""
    sides = {"fraud_flag": baseline, variant_col: variant}
    left, right = (
        scored.filter("impossible_location").select(
            *OUTPUT_COLUMNS, lit(name).alias("side")
        )
        for name, scored in sides.items()
    )
    flags = [
        when(bool_or(col("side") == name), FRAUD).otherwise(NORMAL).alias(name)
        for name in sides
    ]
    return (
        left.union(right)
        .groupBy(*OUTPUT_COLUMNS)
        .agg(*flags)
        .filter(col("fraud_flag") != col(variant_col))
    )


def compare_with_arrival_order(
    payments: DataFrame, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Return payments whose flag differs between scoring in event-time order and in arrival order."""
    payments = _within_threshold(payments, rules)
    by_arrival_order = score(payments, rules, user_timeline(payments, ARRIVAL_ORDER))
    return _diff_verdicts(
        score(payments, rules), by_arrival_order, "arrival_order_flag"
    )


def compare_with_canonical_locations(
    payments: DataFrame, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Return payments whose flag changes if locations are normalized for case, surrounding spaces and Unicode form."""
    payments = _within_threshold(payments, rules)
    timeline = user_timeline(payments)
    normalized = payments.withColumns(
        {"location": normalize_unicode_text("location"), "as_sent": col("location")}
    )
    rescored = score(normalized, rules, timeline).withColumn("location", col("as_sent"))
    return _diff_verdicts(score(payments, rules, timeline), rescored, "canonical_flag")


def previous_row_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flags that change when the anchor is the previous payment instead of the last unflagged one."""
    return compare_with_previous_row(tables.history(spark, data_dir))


def arrival_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments that the streaming scorer misclassifies because of out-of-order arrival."""
    return compare_with_arrival_order(tables.history(spark, data_dir))


def location_spelling_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flags that change when country names are normalized."""
    return compare_with_canonical_locations(tables.history(spark, data_dir))
