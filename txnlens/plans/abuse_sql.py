"""DuckDB reference queries for the jobs in ``abuse``."""

from txnlens.plans.shared_sql import (
    FLAGGED,
    HISTORY,
    LATEST,
    PAYMENT_COLUMNS,
    SCORABLE,
    sum_amounts,
)

CARD_TESTING_ALERTS = f"""
WITH {LATEST},
probes AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 10 MINUTE AS paused
    FROM latest WHERE {SCORABLE} AND amount > 0 AND amount <= 2
),
runs AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY timestamp) AS run FROM probes)
SELECT user_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS txn_count,
    count(*) FILTER ({FLAGGED}) AS fraud_count, {sum_amounts()} AS total_amount
FROM runs GROUP BY user_id, run HAVING txn_count >= 3
"""

UNBACKED_REFUNDS = f"""
WITH {LATEST}, {HISTORY},
everything AS (
    SELECT {PAYMENT_COLUMNS}, true AS in_ledger FROM latest
    UNION ALL SELECT {PAYMENT_COLUMNS}, false FROM history ANTI JOIN latest USING (txn_id)
),
payments AS MATERIALIZED (FROM everything WHERE {SCORABLE} AND isfinite(amount)),
balances AS (
    SELECT *, coalesce(sum(amount::DECIMAL(24, 6)) OVER earlier, 0) AS net FROM payments
    WINDOW earlier AS (
        PARTITION BY user_id, merchant_category ORDER BY timestamp, txn_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT txn_id, user_id, timestamp, merchant_category, amount, net::DOUBLE AS net_spent,
    (-amount::DECIMAL(24, 6) - greatest(net, 0))::DOUBLE AS excess
FROM balances WHERE in_ledger AND excess > 0
"""
