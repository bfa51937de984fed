"""DuckDB reference queries for the jobs in ``audits``."""

from txnlens.plans.shared_sql import (
    EARLIEST,
    FLAGGED,
    LATEST,
    LEDGER,
    PAYMENT_COLUMNS,
    RUNS,
    SCORABLE,
    WINDOW,
    scoring_cte,
)

LEDGER_DEDUPLICATE = f"""
WITH {LATEST}
FROM latest JOIN (
    SELECT txn_id, count(*) AS copies, count(DISTINCT [fraud_flag]) > 1 AS flag_changed FROM ledger GROUP BY txn_id
) USING (txn_id)
"""

ANCHOR_SNAPSHOT = f"""
WITH {LATEST}
SELECT user_id, txn_id AS anchor_txn_id, location AS prev_location, timestamp AS prev_time
FROM latest WHERE {SCORABLE} AND NOT {FLAGGED} QUALIFY txn_id = max(txn_id) OVER (PARTITION BY user_id)
"""

LEDGER_RESCORE_AUDIT = f"""
WITH RECURSIVE {LATEST}, stored AS (SELECT {PAYMENT_COLUMNS}, {FLAGGED} AS was_fraud FROM latest), {scoring_cte("stored")}
SELECT {WINDOW} AS window_start, count(*) AS txn_count,
    count(*) FILTER (NOT was_fraud AND NOT {FLAGGED}) AS both_normal,
    count(*) FILTER (was_fraud AND {FLAGGED}) AS both_fraud,
    count(*) FILTER (NOT was_fraud AND {FLAGGED}) AS newly_fraud,
    count(*) FILTER (was_fraud AND NOT {FLAGGED}) AS newly_normal
FROM scored GROUP BY 1
"""

UNREPORTED_ROWS = f"""
WITH {EARLIEST}, {RUNS},
covered AS (
    SELECT txn_id, bool_or(started_at >= landed_at) AS reported
    FROM earliest JOIN runs ON succeeded AND timestamp >= window_start AND timestamp < window_end GROUP BY txn_id
)
SELECT txn_id, timestamp, landed_at, fraud_flag,
    CASE WHEN timestamp IS NULL THEN 'no_timestamp' WHEN reported IS NULL THEN 'no_run' ELSE 'landed_late' END AS reason
FROM earliest LEFT JOIN covered USING (txn_id) WHERE reported IS NOT true
"""

LEDGER_STALLS = f"""
WITH {LEDGER},
stalls AS (
    SELECT lag(landed_at) OVER (ORDER BY landed_at) AS stall_start, landed_at AS stall_end
    FROM (SELECT DISTINCT landed_at FROM ledger) QUALIFY stall_end > stall_start + INTERVAL 10 MINUTE
)
SELECT stall_start, stall_end, (epoch_us(stall_end) - epoch_us(stall_start)) / 1e6 AS stall_seconds,
    count(DISTINCT txn_id) AS backlog_count
FROM stalls LEFT JOIN ledger ON timestamp > stall_start AND timestamp < stall_end GROUP BY 1, 2
"""
