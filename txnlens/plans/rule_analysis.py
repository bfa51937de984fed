"""Explain, evaluate, backtest and calibrate the fraud rules on historical payments."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import batched, pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnlens.functions.rules import (
    LIVE_RULES,
    FraudRules,
    is_flagged,
    is_high_value,
    is_scorable,
)
from txnlens.functions.times import minutes_between
from txnlens.operators.ledger import (
    deduplicate_payments,
    home_location,
    labels,
    location_counts,
)
from txnlens.operators.scoring import (
    MAX_SETTINGS,
    RULE_INPUTS,
    rule_fired,
    score,
    score_settings,
    user_timeline,
)
from txnlens.operators.timeline import Timeline
from txnlens.sources import tables

PROBES_PER_PASS = 10


def _rows(records: Sequence[dict[str, Column | int | str | None]]) -> Column:
    """Explode a single row of aggregates into one row per record."""
    return inline(
        array(
            *(
                struct(*(lit(v).alias(name) for name, v in fields.items()))
                for fields in records
            )
        )
    )


def explain_flags(payments: DataFrame, rules: FraudRules = LIVE_RULES) -> DataFrame:
    """Return each flagged payment with the rule that fired and the anchor it was compared with."""
    reason = (
        when(~col("impossible_location"), "high_value")
        .when(~col("high_value"), "impossible_location")
        .otherwise("both")
    )
    return (
        score(payments.select(*RULE_INPUTS), rules)
        .filter(is_flagged())
        .select(
            "txn_id",
            "user_id",
            reason.alias("reason"),
            "anchor_txn_id",
            "anchor_location",
            minutes_between("anchor_time", "timestamp").alias("minutes_since_anchor"),
        )
    )


def backtest(
    payments: DataFrame, thresholds: Sequence[int], gaps_in_minutes: Sequence[int]
) -> DataFrame:
    """Count the flagged payments and users for every combination of threshold and gap in a single pass."""
    grid = list(product(thresholds, gaps_in_minutes))
    scored = score_settings(
        payments.select(*RULE_INPUTS),
        [FraudRules(t, timedelta(minutes=gap)) for t, gap in grid],
    )
    any_hits = col("amount_hits").bitwiseOR(col("location_hits"))
    metrics = {
        "high_value_count": "amount_hits",
        "impossible_location_count": "location_hits",
        "fraud_count": any_hits,
    }
    count_exprs = {"txn_count": count("*")} | {
        f"{name}_{index}": count_if(rule_fired(hits, index))
        for name, hits in metrics.items()
        for index in range(len(grid))
    }
    per_user = scored.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    totals = per_user.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
        *(
            count_if(col(f"fraud_count_{index}") > 0).alias(f"flagged_users_{index}")
            for index in range(len(grid))
        ),
    )
    records = [
        {"threshold": threshold, "gap_minutes": gap, "txn_count": col("txn_count")}
        | {name: col(f"{name}_{index}") for name in [*metrics, "flagged_users"]}
        for index, (threshold, gap) in enumerate(grid)
    ]
    return totals.select(_rows(records))


def rule_quality(
    payments: DataFrame, reviews: DataFrame, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Return the confusion matrix, precision and recall of each rule over the reviewed payments."""
    predictions = {
        "high_value": col("high_value"),
        "impossible_location": col("impossible_location"),
        "either": is_flagged(),
    }
    is_fraud = col("label")
    records = [
        {
            "rule_name": name,
            "true_positives": count_if(predicted & is_fraud),
            "false_positives": count_if(predicted & ~is_fraud),
            "false_negatives": count_if(~predicted & is_fraud),
            "true_negatives": count_if(~predicted & ~is_fraud),
        }
        for name, predicted in predictions.items()
    ]
    true_positives = col("true_positives")
    return (
        score(payments.select(*RULE_INPUTS), rules)
        .join(labels(reviews), "txn_id")
        .select(_rows(records))
        .withColumn(
            "rule_precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "rule_recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def find_spoofed_anchors(
    payments: DataFrame, rules: FraudRules = LIVE_RULES
) -> DataFrame:
    """Find foreign anchors that caused payments in the user's home location to be flagged."""
    payments = payments.filter(is_scorable())
    counts_by_location = location_counts(
        payments.select("txn_id", "user_id", "location").distinct()
    )
    home_locations = counts_by_location.groupBy("user_id").agg(
        home_location().alias("home_location")
    )
    blocked = (
        score(payments.select(*RULE_INPUTS), rules)
        .filter(col("impossible_location") & ~col("high_value"))
        .groupBy(
            "anchor_txn_id",
            "user_id",
            "anchor_location",
            col("location").alias("home_location"),
        )
        .agg(
            count("*").alias("blocked_count"),
            F.max("timestamp").alias("last_blocked_time"),
        )
    )
    return blocked.join(home_locations, ["user_id", "home_location"]).select(
        blocked.columns
    )


def _fraud_counts(
    payments: DataFrame,
    timeline: Timeline,
    thresholds: Sequence[int],
    max_gap: timedelta,
) -> tuple[int, dict[int, int]]:
    """Return the total payment count and the flagged count for each threshold."""
    scored = score_settings(
        payments, [FraudRules(threshold, max_gap) for threshold in thresholds], timeline
    )
    hits = scored.select(
        col("amount_hits").bitwiseOR(col("location_hits")).alias("hits")
    )
    total, *counts = hits.agg(
        count("*"), *(count_if(rule_fired("hits", i)) for i in range(len(thresholds)))
    ).first()
    return total, dict(zip(thresholds, counts, strict=True))


def _probe_thresholds(low: int, high: int) -> list[int]:
    return sorted(
        {
            low + (high - low) * step // PROBES_PER_PASS
            for step in range(PROBES_PER_PASS + 1)
        }
    )


def calibrate_threshold(
    payments: DataFrame,
    budgets: Sequence[int],
    max_threshold: int = 10_000,
    max_gap: timedelta = LIVE_RULES.max_gap,
) -> DataFrame:
    """For each budget (a percentage of payments), find a threshold that keeps the flag rate just within it.

    Anchors depend on the threshold, so it cannot be derived from a histogram of amounts. Each pass
    splits the interval between an over-budget and a within-budget threshold into ten steps and scores
    them for all budgets at once. The threshold is null if even ``max_threshold`` is over budget.
    """
    payments = payments.select(*RULE_INPUTS)
    timeline = user_timeline(payments)
    total, flagged_counts, best_thresholds = 0, {}, {}
    intervals = dict.fromkeys(budgets, (0, max_threshold))
    while intervals:
        pending = sorted(
            {
                probe
                for bounds in intervals.values()
                for probe in _probe_thresholds(*bounds)
            }
            - flagged_counts.keys()
        )
        for thresholds in batched(pending, MAX_SETTINGS):
            total, counts = _fraud_counts(payments, timeline, thresholds, max_gap)
            flagged_counts |= counts
        for budget in list(intervals):
            probes = _probe_thresholds(*intervals.pop(budget))
            within_budget = {
                probe
                for probe in probes
                if flagged_counts[probe] * 100 <= budget * total
            }
            if probes[-1] not in within_budget:
                best_thresholds[budget] = None
            elif probes[0] in within_budget:
                best_thresholds[budget] = probes[0]
            else:
                low, high = next(
                    (a, b) for a, b in pairwise(probes) if b in within_budget
                )
                best_thresholds[budget] = high
                if high - low > 1:
                    intervals[budget] = (low, high)
    records = [
        {
            "budget_percent": budget,
            "threshold": lit(best_thresholds[budget]).cast("int"),
            "fraud_count": lit(flagged_counts.get(best_thresholds[budget])).cast(
                "bigint"
            ),
            "txn_count": lit(total).cast("bigint"),
        }
        for budget in budgets
    ]
    return payments.sparkSession.range(1).select(_rows(records))


def high_value_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical payments that trigger the amount rule, including those with no user ID or timestamp."""
    return deduplicate_payments(
        tables.history(spark, data_dir).filter(is_high_value())
    ).select(*RULE_INPUTS)


def impossible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical payments that trigger the location rule, with the anchor location and elapsed time."""
    violations = score(tables.history(spark, data_dir).select(*RULE_INPUTS)).filter(
        "impossible_location"
    )
    minutes = minutes_between("anchor_time", "timestamp").alias("minutes_since_anchor")
    return violations.select(
        "txn_id", "user_id", "timestamp", "anchor_location", "location", minutes
    )


def fraud_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for each flagged historical payment, for analyst review."""
    return explain_flags(tables.history(spark, data_dir))


def rule_backtest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve combinations of threshold and gap around the live settings on historical payments."""
    return backtest(
        tables.history(spark, data_dir),
        thresholds=(2500, 5000, 7500),
        gaps_in_minutes=(2, 10, 60, 360),
    )


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live rules against analyst labels."""
    return rule_quality(
        tables.history(spark, data_dir), tables.reviews(spark, data_dir)
    )


def spoofed_anchor_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose home-location payments were flagged because a foreign payment became their anchor."""
    return find_spoofed_anchors(tables.history(spark, data_dir))


def calibrate_amount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the amount threshold for review budgets of 8, 10 and 15 percent of all payments."""
    return calibrate_threshold(tables.history(spark, data_dir), budgets=(8, 10, 15))
