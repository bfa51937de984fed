"""DuckDB reference queries for the jobs in ``investigation``."""

from txnlens.plans.shared_sql import (
    IS_CHARGE,
    FLAGGED,
    LATEST,
    SCORABLE,
    WINDOW,
    sum_amounts,
)

_PAYMENTS = f"{LATEST}, payments AS (FROM latest WHERE {SCORABLE})"

USER_RISK_PROFILE = f"""
WITH {_PAYMENTS},
homes AS (
    SELECT user_id, location AS home_location FROM payments WHERE location <> '' GROUP BY user_id, location
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, location) = 1
)
SELECT user_id, count(*) AS txn_count, count(*) FILTER ({FLAGGED}) AS fraud_count, {sum_amounts(FLAGGED)} AS fraud_amount,
    min(timestamp) AS first_time, max(timestamp) AS last_time, count(DISTINCT nullif(location, '')) AS location_count,
    home_location, count(*) FILTER (location NOT IN ('', home_location)) AS away_count
FROM payments LEFT JOIN homes USING (user_id) GROUP BY user_id, home_location
"""

TOP_FRAUD_USERS = f"""
WITH {_PAYMENTS},
totals AS (
    SELECT {WINDOW} AS window_start, user_id, count(*) AS fraud_count, {sum_amounts()} AS fraud_amount
    FROM payments WHERE {FLAGGED} GROUP BY 1, 2
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY fraud_count DESC, user_id))::INT AS user_rank,
    user_id, fraud_count, fraud_amount
FROM totals QUALIFY user_rank <= 10
"""

FRAUD_CORRIDORS = f"""
WITH {_PAYMENTS},
moves AS (
    SELECT *, last_value(CASE WHEN NOT {FLAGGED} THEN {{place: location, since: timestamp}} END IGNORE NULLS)
        OVER (PARTITION BY user_id ORDER BY timestamp, txn_id) AS origin
    FROM payments
)
SELECT origin.place AS from_location, location AS to_location, count(*) AS jump_count,
    count(DISTINCT user_id) AS user_count, avg(epoch_us(timestamp) - epoch_us(origin.since)) / 60e6 AS mean_minutes
FROM moves
WHERE {FLAGGED} AND timestamp <= origin.since + INTERVAL 10 MINUTE
    AND location <> '' AND origin.place NOT IN ('', location)
GROUP BY 1, 2
"""

FRAUD_EPISODES = f"""
WITH {_PAYMENTS},
marked AS (
    SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, txn_id)
        + INTERVAL 10 MINUTE THEN NULL ELSE txn_id END AS opener
    FROM payments WHERE {FLAGGED}
),
grouped AS (
    SELECT *, last_value(opener IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY timestamp, txn_id) AS first_txn_id
    FROM marked
)
SELECT first_txn_id, user_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS txn_count,
    count(DISTINCT nullif(location, '')) AS location_count, {sum_amounts()} AS total_amount
FROM grouped GROUP BY 1, 2
"""

FRAUD_RATE_SPIKES = f"""
WITH {LATEST},
rates AS (
    SELECT {WINDOW} AS window_start, merchant_category,
        count(*) AS txn_count, count(*) FILTER ({FLAGGED}) AS fraud_count
    FROM latest GROUP BY 1, 2
)
SELECT here.*, sum(past.txn_count)::BIGINT AS baseline_count, sum(past.fraud_count)::BIGINT AS baseline_fraud_count
FROM rates AS here JOIN rates AS past ON here.merchant_category = past.merchant_category
    AND past.window_start >= here.window_start - INTERVAL 168 HOUR AND past.window_start < here.window_start
GROUP BY 1, 2, 3, 4
HAVING here.fraud_count >= 3 AND here.fraud_count * baseline_count >= 2 * baseline_fraud_count * here.txn_count
"""

DUPLICATE_CHARGES = f"""
WITH {_PAYMENTS}
SELECT txn_id, lag(txn_id) OVER w AS previous_txn_id, user_id, amount,
    (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS seconds_apart
FROM payments WHERE {IS_CHARGE}
WINDOW w AS (PARTITION BY user_id, amount, merchant_category, location ORDER BY timestamp, txn_id)
QUALIFY seconds_apart <= 60
"""
