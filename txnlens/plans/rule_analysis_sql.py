"""DuckDB reference queries for the jobs in ``rule_analysis``."""

from txnlens.plans.shared_sql import HISTORY, LABELS, SCORED_HISTORY, scoring_cte

_MINUTES_SINCE_ANCHOR = (
    "(epoch_us(timestamp) - epoch_us(anchor.since)) / 60e6 AS minutes_since_anchor"
)
_GRID = (
    "FROM unnest([2500, 5000, 7500]) AS thresholds, unnest([2, 10, 60, 360]) AS gaps"
)

HIGH_VALUE_PAYMENTS = f"""
WITH {HISTORY}
SELECT txn_id, user_id, timestamp, amount, location FROM history WHERE amount > 5000 AND NOT isnan(amount)
"""

IMPOSSIBLE_MOVES = f"""
{SCORED_HISTORY}
SELECT txn_id, user_id, timestamp, anchor.place AS anchor_location, location, {_MINUTES_SINCE_ANCHOR}
FROM scored WHERE impossible_location
"""

FRAUD_EXPLANATIONS = f"""
{SCORED_HISTORY}
SELECT txn_id, user_id,
    CASE WHEN high_value AND impossible_location THEN 'both'
         WHEN high_value THEN 'high_value' ELSE 'impossible_location' END AS reason,
    anchor.id AS anchor_txn_id, anchor.place AS anchor_location, {_MINUTES_SINCE_ANCHOR}
FROM scored WHERE fraud_flag = 'FRAUD'
"""

RULE_BACKTEST_GRID = f"""
WITH RECURSIVE {HISTORY}, {scoring_cte("history", settings=_GRID)}
SELECT threshold, gap_minutes, count(txn_id) AS txn_count,
    count(*) FILTER (high_value) AS high_value_count,
    count(*) FILTER (impossible_location) AS impossible_location_count,
    count(*) FILTER (fraud_flag = 'FRAUD') AS fraud_count,
    count(DISTINCT user_id) FILTER (fraud_flag = 'FRAUD') AS flagged_users
FROM ({_GRID}) AS grid(threshold, gap_minutes) LEFT JOIN scored USING (threshold, gap_minutes) GROUP BY ALL
"""

RULE_PRECISION_RECALL = f"""
{SCORED_HISTORY}, {LABELS},
predictions AS (
    SELECT rule_name, label,
        CASE rule_name WHEN 'high_value' THEN high_value WHEN 'either' THEN fraud_flag = 'FRAUD'
            ELSE impossible_location END AS predicted
    FROM unnest(['high_value', 'impossible_location', 'either']) AS rules(rule_name)
    LEFT JOIN (scored JOIN labelled USING (txn_id)) ON true
)
SELECT rule_name,
    count(*) FILTER (predicted AND label) AS true_positives,
    count(*) FILTER (predicted AND NOT label) AS false_positives,
    count(*) FILTER (NOT predicted AND label) AS false_negatives,
    count(*) FILTER (NOT predicted AND NOT label) AS true_negatives,
    avg(label::INT) FILTER (predicted) AS rule_precision,
    avg(predicted::INT) FILTER (label) AS rule_recall
FROM predictions GROUP BY rule_name
"""

SPOOFED_ANCHOR_VICTIMS = f"""
{SCORED_HISTORY},
homes AS (
    SELECT user_id, location FROM scored WHERE location <> '' GROUP BY user_id, location
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, location) = 1
)
SELECT anchor.id AS anchor_txn_id, user_id, anchor.place AS anchor_location, location AS home_location,
    count(*) AS blocked_count, max(timestamp) AS last_blocked_time
FROM scored JOIN homes USING (user_id, location) WHERE impossible_location AND NOT high_value GROUP BY ALL
"""
