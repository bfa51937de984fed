"""Mine short, interpretable rules for confirmed fraud that the two fixed rules miss.

Rules are learned by sequential covering with a beam search (Clark and Niblett, 1989): find the best
conjunction of a few conditions, remove the payments it covers, and repeat. A single aggregation scores
every extension of every rule in the beam, and only the top few are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    format_string,
    inline,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnlens.functions.numbers import finite_or_null
from txnlens.functions.rules import LIVE_RULES, FraudRules, is_validated
from txnlens.functions.text import normalize_text
from txnlens.functions.times import utc_hour
from txnlens.models.features import is_held_out, with_user_history
from txnlens.operators.ledger import labels
from txnlens.operators.scoring import ARRIVAL_ORDER, RULE_INPUTS, score, user_timeline
from txnlens.sources import tables
from txnlens.workspace import materialize

Rule = Sequence[str]

# Candidate SQL predicates over ``add_rule_features``. Category and location equality predicates are added per row.
CONDITIONS = (
    *(f"amount <= {limit}" for limit in (2, 5)),
    *(f"amount > {limit}" for limit in (100, 500, 1000, 2500, 4000)),
    *(f"times_usual > {factor}" for factor in (3, 10, 30)),
    *(f"minutes_since_previous <= {minutes}" for minutes in (2, 10, 60)),
    "minutes_since_previous > 60",
    "utc_hour < 6",
    "past_count < 3",
    "moved",
    "away",
)
BEAM_WIDTH = 4
# A longer rule must beat a shorter rule's score by this factor.
MIN_GAIN = 1.02
# F-score beta. Favours precision because these rules block payments.
RECALL_WEIGHT = 0.25


@dataclass(frozen=True)
class MiningLimits:
    """Maximum rule count and length, and each rule's minimum fraud count and precision in training."""

    max_rules: int = 5
    max_length: int = 3
    least_frauds: int = 5
    least_precision: float = 0.5


DEFAULT_LIMITS = MiningLimits()


def add_rule_features(history: DataFrame) -> DataFrame:
    """Return each payment with the columns that learned rules reference, so ``.where(rule)`` applies one."""
    return with_user_history(history).withColumns(
        {
            "amount": finite_or_null(),
            "category": normalize_text("merchant_category"),
            "place": normalize_text("location"),
            "utc_hour": utc_hour("timestamp"),
        }
    )


def _equality_condition(column: str) -> Column:
    """Build the SQL equality predicate for a string column's value in the current row."""
    return format_string(f"{column} = '%s'", regexp_replace(column, r"['\\]", r"\\$0"))


def _conditions_met() -> Column:
    static_conditions = [when(expr(condition), condition) for condition in CONDITIONS]
    return array_compact(
        array(
            *static_conditions,
            _equality_condition("category"),
            _equality_condition("place"),
        )
    )


def _covers(rule: Rule) -> Column:
    return reduce(
        and_, (array_contains("conditions", condition) for condition in rule), lit(True)
    )


def _find_best_rule(
    cases: DataFrame, total_frauds: int, limits: MiningLimits
) -> tuple[Rule, int]:
    """Return the highest F-score rule that meets the precision threshold, and the number of frauds it covers."""
    best, best_score, beam = ((), 0), 0.0, [[]]
    for _ in range(limits.max_length):
        stems = array_compact(
            array(
                *(when(_covers(rule), lit(rule).cast("array<string>")) for rule in beam)
            )
        )
        candidates = (
            cases.withColumn("stem", explode(stems))
            .withColumn("added", explode(array_except("conditions", "stem")))
            .groupBy("stem", "added")
            .agg(F.sum("frauds").alias("frauds"), F.sum("payments").alias("payments"))
            .filter(col("frauds") >= limits.least_frauds)
            .withColumn(
                "precise", col("frauds") >= col("payments") * limits.least_precision
            )
            .withColumn(
                "score",
                col("frauds") / (col("payments") + total_frauds * RECALL_WEIGHT**2),
            )
            .orderBy(desc("precise"), desc("score"), "stem", "added")
            .take(BEAM_WIDTH)
        )
        if not candidates:
            break
        top_candidate, beam = candidates[0], [
            [*row.stem, row.added] for row in candidates
        ]
        if top_candidate.precise and top_candidate.score > best_score * MIN_GAIN:
            best = (beam[0], top_candidate.frauds)
            best_score = top_candidate.score
    return best


def _evaluate(cases: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute training and holdout metrics for each rule, plus cumulative holdout recall in rank order."""
    held_out = col("held_out")

    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    rule_hits = [
        struct(
            lit(rank),
            lit(" AND ".join(rule)),
            _covers(rule),
            reduce(or_, map(_covers, rules[:rank])),
        )
        for rank, rule in enumerate(rules, start=1)
    ]
    hits_schema = (
        "array<struct<rule_rank int, rule string, hit boolean, hit_so_far boolean>>"
    )
    train_hit = col("hit") & ~held_out
    holdout_hit = col("hit") & held_out
    return (
        cases.select("*", inline(array(*rule_hits).cast(hits_schema)))
        .groupBy("rule_rank", "rule")
        .agg(
            sum_if("payments", train_hit).alias("training_matches"),
            try_divide(
                sum_if("frauds", train_hit), sum_if("payments", train_hit)
            ).alias("training_precision"),
            sum_if("payments", holdout_hit).alias("held_out_matches"),
            try_divide(
                sum_if("frauds", holdout_hit), sum_if("payments", holdout_hit)
            ).alias("held_out_precision"),
            try_divide(sum_if("frauds", holdout_hit), sum_if("frauds", held_out)).alias(
                "held_out_recall"
            ),
            try_divide(
                sum_if("frauds", col("hit_so_far") & held_out),
                sum_if("frauds", held_out),
            ).alias("cumulative_recall"),
        )
    )


def mine_rules(
    history: DataFrame,
    reviews: DataFrame,
    baseline: FraudRules = LIVE_RULES,
    limits: MiningLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Learn rules from reviewed payments that pass the ``baseline`` rules, and evaluate them on the last week.

    Recall is measured against the held-out fraud that the baseline rules miss. Precision is measured among
    reviewed payments, where fraud is more common than in overall traffic.
    """
    passed = score(
        history.select(*RULE_INPUTS), baseline, user_timeline(history, ARRIVAL_ORDER)
    ).filter(is_validated())
    cases = materialize(
        add_rule_features(history)
        .join(labels(reviews).join(passed, "txn_id", "left_semi"), "txn_id")
        .groupBy(
            _conditions_met().alias("conditions"),
            is_held_out(history).alias("held_out"),
        )
        .agg(count_if("label").alias("frauds"), count("*").alias("payments")),
        "reviewed-cases",
    )
    remaining = cases.filter(~col("held_out"))
    rules = []
    remaining_frauds = remaining.agg(zeroifnull(F.sum("frauds"))).first()[0]
    while len(rules) < limits.max_rules:
        rule, covered_frauds = _find_best_rule(remaining, remaining_frauds, limits)
        if not rule:
            break
        rules.append(rule)
        remaining = remaining.filter(~_covers(rule))
        remaining_frauds = remaining_frauds - covered_frauds
    return _evaluate(cases, rules)


def learn_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate rules from the reviewed archive for analysts to adopt."""
    return mine_rules(tables.history(spark, data_dir), tables.reviews(spark, data_dir))
