"""DuckDB reference queries for the jobs in ``upkeep``."""

from txnlens.plans.shared_sql import HISTORY, LEDGER, REVIEWS, percentage

LEDGER_COMPACTION = f"""
WITH {LEDGER} SELECT timestamp::DATE AS payment_date, count(*) AS row_count, true AS intact FROM ledger GROUP BY 1
"""

LEDGER_QUALITY_REPORT = f"""
WITH {LEDGER},
days AS (
    SELECT landed_at::DATE AS landed_date, count(*) AS row_count,
        row_count - count(user_id) AS no_user_count,
        row_count - count(timestamp) AS no_timestamp_count,
        row_count - count(*) FILTER (merchant_category <> '') AS no_category_count,
        row_count - count(*) FILTER (isfinite(amount)) AS no_amount_count,
        row_count - count(*) FILTER (location <> '') AS no_location_count,
        row_count - count(*) FILTER (fraud_flag IN ('NORMAL', 'FRAUD')) AS unknown_flag_count,
        count(*) FILTER (timestamp > landed_at) AS dated_ahead_count,
        count(*) FILTER (timestamp < landed_at - INTERVAL 7 DAY) AS stale_count,
        count(user_id) FILTER (
            merchant_category <> '' AND isfinite(amount) AND location <> '' AND fraud_flag IN ('NORMAL', 'FRAUD')
            AND timestamp BETWEEN landed_at - INTERVAL 7 DAY AND landed_at
        ) AS clean
    FROM ledger GROUP BY 1
)
SELECT * EXCLUDE (clean), {percentage("clean", "row_count")} AS clean_percentage FROM days
"""

REVIEW_COVERAGE = f"""
WITH {HISTORY}, {REVIEWS},
decided AS (
    SELECT txn_id, list(is_fraud ORDER BY review_id) AS verdicts, min(reviewed_at) AS decided_at
    FROM reviews WHERE is_fraud IS NOT NULL GROUP BY txn_id
)
SELECT received_at::DATE AS received_date, count(*) AS txn_count,
    count(*) FILTER (txn_id IN (SELECT txn_id FROM reviews)) AS reviewed_count,
    count(verdicts) AS decided_count,
    count(*) FILTER (verdicts[1] <> verdicts[-1]) AS reversed_count,
    avg(epoch_us(decided_at) - epoch_us(received_at)) / 3600e6 AS mean_hours_to_verdict
FROM history LEFT JOIN decided USING (txn_id) GROUP BY 1
"""
