"""DuckDB reference queries for the jobs in ``ingest``."""

from txnlens.plans.shared_sql import (
    DECODED,
    HISTORY,
    OBJECTS,
    PAYMENT_COLUMNS,
    SCORABLE,
)

PARSE_TRANSACTIONS = (
    f"WITH {DECODED} SELECT {PAYMENT_COLUMNS}, reject_reason FROM decoded"
)

QUARANTINE_REPAIR = f"""
WITH {DECODED},
retried AS (
    SELECT txn_id, reject_reason,
        coalesce(user_id, CASE WHEN regexp_full_match(doc ->> 'user_id', '[0-9]+')
            THEN TRY_CAST(doc ->> 'user_id' AS INT) END) AS user_id,
        coalesce(timestamp, CASE WHEN regexp_full_match((doc -> 'timestamp')::VARCHAR, '[0-9]{{10}}')
            THEN make_timestamp(TRY_CAST(doc ->> 'timestamp' AS BIGINT) * 1000000) END) AS timestamp
    FROM decoded WHERE reject_reason IS NOT NULL
)
SELECT *, {SCORABLE} AS repaired FROM retried
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH {OBJECTS},
seen AS (
    SELECT received_at, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
             WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(field.type) END AS json_type
    FROM objects, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY txn_id, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS message_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    json_type || ' ' || field_name
        IN ('number user_id', 'number amount', 'string timestamp', 'string location', 'array merchant_category')
        AS expected
FROM seen GROUP BY field_name, json_type
"""

ARRIVAL_DISORDER_REPORT = f"""
WITH {HISTORY},
arrivals AS (
    SELECT *, epoch_us(received_at) - epoch_us(timestamp) AS delay,
        max(timestamp) OVER (PARTITION BY user_id ORDER BY txn_id) > timestamp AS overtaken
    FROM history WHERE {SCORABLE}
)
SELECT received_at::DATE AS received_date, count(*) AS txn_count,
    count(*) FILTER (overtaken) AS out_of_order_count,
    count(*) FILTER (delay > 600e6) AS late_count,
    count(*) FILTER (delay < 0) AS future_count,
    max(delay) / 1e6 AS max_delay_seconds
FROM arrivals GROUP BY ALL
"""
