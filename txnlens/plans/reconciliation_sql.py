"""DuckDB reference queries for the jobs in ``reconciliation``."""

from txnlens.plans.shared_sql import (
    COUNTS,
    FLAGGED,
    LATEST,
    LEDGER,
    PERCENTAGES,
    SCORED_HISTORY,
    WINDOW,
    sum_amounts,
    percentage,
)

WINDOW_COUNTS = f"""
WITH {LEDGER} SELECT {WINDOW} AS window_start, {COUNTS} FROM ledger WHERE timestamp IS NOT NULL GROUP BY 1
"""

TWO_MINUTE_RECONCILIATION = f"""
WITH {LEDGER}
SELECT time_bucket(INTERVAL 2 MINUTE, timestamp) AS window_start, {COUNTS}, {PERCENTAGES}
FROM ledger WHERE timestamp IS NOT NULL GROUP BY 1
"""

FRAUD_BY_CATEGORY = f"""
WITH {LEDGER}
SELECT merchant_category, count(fraud_flag) AS fraud_attempts,
    {WINDOW} || '+00:00' AS window_start, ({WINDOW} + INTERVAL 6 HOUR) || '+00:00' AS window_end
FROM ledger WHERE {FLAGGED} AND timestamp IS NOT NULL AND merchant_category IS NOT NULL GROUP BY ALL
"""

ARCHIVE_RECONCILIATION = f"""
{SCORED_HISTORY} SELECT {WINDOW} AS window_start, {COUNTS}, {PERCENTAGES} FROM scored GROUP BY 1
"""

RECONCILIATION_ROLLUP = f"""
WITH {LATEST}
SELECT width_minutes, time_bucket(to_minutes(width_minutes), timestamp) AS window_start, {COUNTS},
    {percentage("fraud_count", "total_ingress_count")} AS fraud_percentage,
    {sum_amounts()} AS ingress_amount, {sum_amounts(f"NOT {FLAGGED}")} AS validated_amount
FROM latest, unnest([2, 360, 1440]) AS widths(width_minutes) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""
