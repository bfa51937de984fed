"""DuckDB reference queries for the jobs in ``backfill``."""

from txnlens.plans.shared_sql import (
    HISTORY,
    LATEST,
    PAYMENT_COLUMNS,
    SCORED_HISTORY,
    scoring_cte,
)

_VERDICTS = f"SELECT {PAYMENT_COLUMNS}, fraud_flag FROM scored"

SCORE_BATCH = f"{SCORED_HISTORY} {_VERDICTS}"
SCORE_BATCH_WIDE_GAP = f"WITH RECURSIVE {HISTORY}, {scoring_cte('history', settings='VALUES (5000, 360)')} {_VERDICTS}"
SCORE_BATCH_ARRIVAL_ORDER = (
    f"WITH RECURSIVE {HISTORY}, {scoring_cte('history', 'txn_id')} {_VERDICTS}"
)

SCORE_BATCH_INCREMENTAL = f"""
WITH RECURSIVE {HISTORY},
stages AS (
    SELECT 'first' AS stage, * FROM history
    WHERE received_at <= (SELECT max(received_at) - INTERVAL 24 HOUR FROM history)
    UNION ALL
    SELECT 'final', * FROM history
),
{scoring_cte("stages", chain="stage, user_id")}
SELECT txn_id, user_id,
    max(fraud_flag) FILTER (stage = 'first') AS first_flag, max(fraud_flag) FILTER (stage = 'final') AS fraud_flag
FROM scored GROUP BY txn_id, user_id
"""

LEDGER_BACKFILL_MERGE = f"""
WITH RECURSIVE {HISTORY}, {LATEST},
together AS (SELECT {PAYMENT_COLUMNS} FROM latest UNION ALL SELECT {PAYMENT_COLUMNS} FROM history ANTI JOIN latest USING (txn_id)),
{scoring_cte("together")}
SELECT txn_id, coalesce(s.user_id, l.user_id) AS user_id, coalesce(s.fraud_flag, l.fraud_flag) AS fraud_flag,
    CASE WHEN l.landed_at IS NULL THEN 'inserted'
         WHEN s.fraud_flag IS NOT NULL AND s.fraud_flag IS DISTINCT FROM l.fraud_flag THEN 'updated'
         ELSE 'unchanged' END AS action
FROM scored AS s FULL JOIN latest AS l USING (txn_id)
"""
