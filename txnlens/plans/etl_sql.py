"""DuckDB reference queries for the jobs in ``etl``."""

from txnlens.plans.reconciliation_sql import FRAUD_BY_CATEGORY
from txnlens.plans.shared_sql import COUNTS, FLAGGED, LEDGER, PERCENTAGES, RUNS, WINDOW

_LABEL = f"strftime({WINDOW}, '%Y%m%d_%H%M') AS window_label"

VALIDATED_PAYMENTS = f"WITH {LEDGER} FROM ledger WHERE NOT {FLAGGED}"
FLAGGED_PAYMENTS = f"WITH {LEDGER} FROM ledger WHERE {FLAGGED}"
FRAUD_BY_CATEGORY_REPORT = FRAUD_BY_CATEGORY

LATEST_WINDOW_PAYMENTS = f"""
WITH {LEDGER}, {RUNS}
SELECT ledger.* FROM ledger, (FROM runs ORDER BY window_end DESC, run_id DESC LIMIT 1)
WHERE timestamp >= window_start AND timestamp < window_end
"""

EXPORT_VALIDATED = f"""
WITH {LEDGER}
SELECT {_LABEL}, * EXCLUDE (txn_id, landed_at) FROM ledger WHERE timestamp IS NOT NULL AND NOT {FLAGGED}
"""

RECONCILIATION_REPORT_UNDATED = f"""
WITH {LEDGER}
SELECT {WINDOW} || '+00:00' AS window_start, ({WINDOW} + INTERVAL 6 HOUR) || '+00:00' AS window_end,
    {COUNTS}, {PERCENTAGES}
FROM ledger WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

WINDOW_ETL = f"""
WITH {LEDGER}
SELECT {_LABEL}, {WINDOW} AS window_start, {WINDOW} + INTERVAL 6 HOUR AS window_end,
    count(*) AS total_ingress_count,
    count(*) FILTER ({FLAGGED}) AS fraud_count,
    count(*) FILTER (NOT {FLAGGED}) AS exported_rows,
    count(DISTINCT merchant_category) FILTER ({FLAGGED}) AS category_rows,
    count(merchant_category) FILTER (fraud_flag <> 'NORMAL') AS category_attempts
FROM ledger WHERE timestamp IS NOT NULL GROUP BY ALL
"""

SCHEDULED_WINDOW_RUNS = f"""
WITH {LEDGER}, {RUNS}
SELECT run_id, window_start, window_end, {COUNTS}, {PERCENTAGES}
FROM runs JOIN ledger ON timestamp >= window_start AND timestamp < window_end AND landed_at <= started_at
WHERE succeeded GROUP BY 1, 2, 3
"""

LATE_ROWS_RESTATEMENT = f"""
WITH {LEDGER}
SELECT {WINDOW} AS window_start,
    count(*) FILTER (landed_at <= (SELECT max(landed_at) - INTERVAL 24 HOUR FROM ledger)) AS first_ingress_count,
    {COUNTS}, validated_count AS exported_rows,
    max(landed_at) > (SELECT max(landed_at) - INTERVAL 24 HOUR FROM ledger) AS restated
FROM ledger WHERE timestamp IS NOT NULL GROUP BY 1
"""

MISSED_WINDOW_CATCHUP = f"""
WITH {LEDGER}, {RUNS},
windows AS (SELECT {WINDOW} AS window_start, {COUNTS} FROM ledger WHERE timestamp IS NOT NULL GROUP BY 1),
attempts AS (FROM runs WHERE window_end = window_start + INTERVAL 6 HOUR)
SELECT window_start, (SELECT count(*) FROM attempts WHERE attempts.window_start = windows.window_start) AS failed_runs,
    total_ingress_count, validated_count, fraud_count
FROM windows
WHERE window_start + INTERVAL 6 HOUR <= (SELECT max(started_at) FROM runs)
    AND window_start NOT IN (SELECT window_start FROM attempts WHERE succeeded)
"""
