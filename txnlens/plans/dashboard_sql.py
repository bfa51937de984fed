"""DuckDB reference queries for the jobs in ``dashboard``."""

from txnlens.plans.shared_sql import (
    DECODED,
    FLAGGED,
    LATEST,
    LEDGER,
    WINDOW,
    sum_amounts,
    percentage,
    scoring_cte,
)

METRIC_THROUGHPUT = f"""
WITH {LEDGER}
SELECT date_trunc('minute', timestamp) AS minute_start, count(*) AS txn_count
FROM ledger WHERE timestamp IS NOT NULL GROUP BY 1
"""

METRIC_TOTAL = "SELECT count(*) AS total_processed, count(DISTINCT txn_id) AS distinct_transactions FROM txn_ledger"

METRIC_FRAUD_ATTEMPTS = f"""
SELECT merchant_category, count(*) AS fraud_attempts FROM txn_ledger WHERE {FLAGGED} GROUP BY 1
"""

METRIC_BREAKDOWN = f"""
SELECT fraud_flag, txn_count, {percentage("txn_count", "everything")} AS percentage
FROM (SELECT fraud_flag, count(*) AS txn_count, sum(count(*)) OVER () AS everything FROM txn_ledger GROUP BY 1)
"""

METRIC_INGRESS_VS_VALIDATED = f"""
SELECT count(*) AS ingress_count, count(*) FILTER (NOT {FLAGGED}) AS validated_count,
    {sum_amounts()} AS ingress_amount, {sum_amounts(f"NOT {FLAGGED}")} AS validated_amount
FROM txn_ledger
"""

FRAUD_CUBE = f"""
WITH {LATEST}
SELECT ['category_location', 'category', 'location', 'total'][grouping(merchant_category, location) + 1] AS breakdown,
    merchant_category, location, count(*) AS txn_count, count(*) FILTER ({FLAGGED}) AS fraud_count,
    count(DISTINCT user_id) FILTER ({FLAGGED}) AS flagged_users, {sum_amounts(FLAGGED)} AS fraud_amount
FROM latest GROUP BY CUBE (merchant_category, location) HAVING count(*) > 0
"""

SERVING_VIEW = f"""
WITH RECURSIVE {LATEST}, {DECODED},
pending AS (FROM usable ANTI JOIN latest USING (txn_id)),
{scoring_cte("pending", "txn_id")},
verdicts AS (
    SELECT timestamp, fraud_flag, true AS settled FROM latest UNION ALL SELECT timestamp, fraud_flag, false FROM scored
)
SELECT {WINDOW} AS window_start,
    count(*) FILTER (settled) AS settled_count, count(*) FILTER (NOT settled) AS fresh_count,
    count(*) FILTER ({FLAGGED}) AS fraud_count
FROM verdicts WHERE timestamp IS NOT NULL GROUP BY 1
"""
