"""DuckDB reference queries for the jobs in ``handover``."""

from txnlens.plans.shared_sql import FLAGGED, LATEST, LEDGER, SCORABLE, WINDOW

LEDGER_IMPORT = f"""
WITH {LEDGER}
SELECT
    row_number() OVER (
        ORDER BY timestamp, user_id, merchant_category NULLS FIRST, amount NULLS FIRST, location NULLS FIRST
    ) AS new_txn_id,
    user_id, timestamp, merchant_category, amount, location,
    CASE WHEN bool_or({FLAGGED}) THEN 'FRAUD' ELSE 'NORMAL' END AS fraud_flag, count(*) AS copies
FROM ledger WHERE {SCORABLE} GROUP BY user_id, timestamp, merchant_category, amount, location
"""

WAREHOUSE_HANDOVER = f"""
WITH {LATEST},
delivered AS (
    SELECT *, strftime({WINDOW}, '%Y%m%d_%H%M') AS window_label FROM latest
    WHERE timestamp >= landed_at - INTERVAL 365 DAY
)
SELECT 'validated_transactions' AS output_name, window_label, count(*) AS row_count, count(*) AS payment_count
FROM delivered WHERE NOT {FLAGGED} GROUP BY window_label
UNION ALL
SELECT 'reconciliation_report', window_label, 1, count(*) FROM delivered GROUP BY window_label
UNION ALL
SELECT 'fraud_by_category', window_label, count(DISTINCT merchant_category), count(fraud_flag)
FROM delivered WHERE {FLAGGED} AND merchant_category IS NOT NULL GROUP BY window_label
"""
