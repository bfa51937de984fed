"""DuckDB reference queries for the jobs in ``spending``."""

from txnlens.plans.shared_sql import IS_CHARGE, FLAGGED, HISTORY, LATEST, SCORABLE

USER_VELOCITY_FEATURES = f"""
WITH {HISTORY}, payments AS (FROM history WHERE {SCORABLE})
SELECT p.txn_id, p.user_id,
    count(*) FILTER (past.timestamp >= p.timestamp - INTERVAL 10 MINUTE) AS count_10m,
    count(*) FILTER (past.timestamp >= p.timestamp - INTERVAL 24 HOUR) AS count_24h,
    coalesce(fsum(past.amount) FILTER (
        past.timestamp >= p.timestamp - INTERVAL 24 HOUR AND past.amount > 0 AND isfinite(past.amount)
    ), 0) AS amount_24h,
    count(DISTINCT nullif(past.location, '')) FILTER (past.timestamp >= p.timestamp - INTERVAL 1 HOUR) AS locations_1h,
    min(epoch_us(p.timestamp) - epoch_us(past.timestamp)) / 60e6 AS minutes_since_previous
FROM payments AS p LEFT JOIN payments AS past ON past.user_id = p.user_id AND past.timestamp < p.timestamp
GROUP BY 1, 2
"""

AMOUNT_OUTLIERS = f"""
WITH {HISTORY}
SELECT txn_id, user_id, amount, count(*) OVER past AS past_count, avg(amount) OVER past AS past_mean,
    (amount - past_mean) / stddev_samp(amount) OVER past AS z_score
FROM history WHERE {SCORABLE} AND {IS_CHARGE}
WINDOW past AS (PARTITION BY user_id ORDER BY timestamp, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY past_count >= 10 AND min(amount) OVER past < max(amount) OVER past AND z_score > 3
"""

CATEGORY_AMOUNT_LIMITS = f"""
WITH {LATEST},
charges AS (FROM latest WHERE {IS_CHARGE}),
limits AS (
    SELECT merchant_category, count(*) AS validated_count,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
        list(amount ORDER BY amount)[(99 * count(*) + 99) // 100] AS amount_limit
    FROM charges WHERE NOT {FLAGGED} GROUP BY 1
)
SELECT limits.*, count(*) FILTER (amount > amount_limit) AS above_limit_count
FROM limits JOIN charges USING (merchant_category) GROUP BY ALL
"""

AMOUNT_DRIFT = f"""
WITH {HISTORY}, {LATEST},
sides AS (
    SELECT merchant_category, amount, false AS is_current FROM history
    UNION ALL SELECT merchant_category, amount, true FROM latest
),
bands(above, up_to) AS (VALUES ('-inf'::DOUBLE, 5), (5, 25), (25, 100), (100, 500), (500, 5000), (5000, 'inf'::DOUBLE)),
shares AS (
    SELECT merchant_category,
        count(*) FILTER (NOT is_current) AS baseline_count, count(*) FILTER (is_current) AS current_count,
        (count(*) FILTER (NOT is_current AND amount > above AND amount <= up_to) + 0.5) / (baseline_count + 3) AS b,
        (count(*) FILTER (is_current AND amount > above AND amount <= up_to) + 0.5) / (current_count + 3) AS c
    FROM sides, bands WHERE isfinite(amount) AND merchant_category IS NOT NULL GROUP BY merchant_category, up_to
)
SELECT merchant_category, baseline_count, current_count, sum((c - b) * ln(c / b)) AS stability_index
FROM shares WHERE baseline_count > 0 AND current_count > 0 GROUP BY ALL
"""
