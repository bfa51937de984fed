"""DuckDB reference queries for the streaming aggregation, copy and join jobs."""

from txnlens.plans.shared_sql import (
    COUNTS,
    DECODED,
    FLAGGED,
    HISTORY,
    LATEST,
    LEDGER,
    MESSAGES,
    PERCENTAGES,
    REVIEWS,
    SCORABLE,
    WINDOW,
)

ARCHIVE_TOPIC = f"WITH {MESSAGES} FROM messages"

LEDGER_DATABASE_APPEND = f"""
WITH {LEDGER} SELECT * EXCLUDE (landed_at) REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM ledger
"""

STREAM_DEDUPLICATE_MESSAGES = f"""
WITH {MESSAGES}
SELECT txn_id, received_at, octet_length(value)::INT AS value_bytes FROM messages
QUALIFY value IS NULL
    OR (received_at <= lag(received_at) OVER (PARTITION BY value ORDER BY received_at, txn_id) + INTERVAL 10 MINUTE)
        IS NOT true
"""

STREAM_INGEST_COUNTS = f"""
WITH {DECODED}
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS message_count,
    count(*) FILTER (reject_reason IS NULL) AS accepted_count,
    count(*) FILTER (reject_reason = 'malformed') AS malformed_count,
    count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp_count,
    count(*) FILTER (reject_reason = 'bad_user_id') AS bad_user_count
FROM decoded GROUP BY 1
"""

STREAM_SPLIT_PAYMENT_ALERTS = f"""
WITH {DECODED}
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(back) AS window_start, count(*) AS txn_count,
    sum(amount::VARCHAR::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM usable, unnest([0, 5]) AS offsets(back) WHERE amount > 0 AND amount <= 5000
GROUP BY 1, 2 HAVING total_amount > 5000
"""

STREAM_CATEGORY_FRAUD_SLIDING = f"""
WITH {LEDGER}
SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(back) AS window_start, merchant_category,
    count(*) AS txn_count, count(*) FILTER ({FLAGGED}) AS fraud_attempts
FROM ledger, unnest([0, 15, 30, 45]) AS offsets(back)
WHERE timestamp IS NOT NULL AND merchant_category IS NOT NULL GROUP BY 1, 2 HAVING fraud_attempts > 0
"""

STREAM_RECONCILIATION_UPSERT = f"""
WITH {LATEST}
SELECT {WINDOW} AS window_start, {COUNTS}, {PERCENTAGES} FROM latest WHERE timestamp IS NOT NULL GROUP BY 1
"""

STREAM_USER_SESSIONS = f"""
WITH {LEDGER},
pauses AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 10 MINUTE AS resumed
    FROM ledger WHERE {SCORABLE}
),
sessions AS (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY user_id ORDER BY timestamp) AS session FROM pauses)
SELECT user_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS txn_count,
    count(*) FILTER ({FLAGGED}) AS fraud_count, count(DISTINCT nullif(location, '')) AS location_count
FROM sessions GROUP BY user_id, session
"""

STREAM_REVIEW_JOIN = f"""
WITH {HISTORY}, {REVIEWS}
SELECT review_id, reviews.txn_id, is_fraud, history.txn_id IS NOT NULL AS matched, user_id, merchant_category,
    (epoch_us(reviewed_at) - epoch_us(received_at)) / 3600e6 AS hours_to_review
FROM reviews LEFT JOIN history
    ON reviews.txn_id = history.txn_id AND reviewed_at BETWEEN received_at AND received_at + INTERVAL 30 DAY
"""
