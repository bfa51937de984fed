"""DuckDB SQL reference queries for the streaming scoring jobs."""

from txnlens.plans.shared_sql import (
    COUNTS,
    DECODED,
    FLAGGED,
    LATEST,
    PAYMENT_COLUMNS,
    PERCENTAGES,
    SCORABLE,
    SCORED_MESSAGES,
    WINDOW,
    scoring_cte,
)

_VERDICTS = f"SELECT {PAYMENT_COLUMNS}, fraud_flag FROM scored"

SCORE_STREAM_TO_LEDGER = f"{SCORED_MESSAGES} {_VERDICTS}"
SCORE_STREAM_KEYED = SCORE_STREAM_TO_LEDGER
SCORE_STREAM_WIDE_GAP = f"WITH RECURSIVE {DECODED}, {scoring_cte('usable', 'txn_id', 'VALUES (5000, 360)')} {_VERDICTS}"

SCORE_STREAM_IDLE_EXPIRY = f"""
WITH RECURSIVE {DECODED},
pauses AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at, txn_id)
        + INTERVAL 10 MINUTE AS was_idle
    FROM usable
),
spells AS (
    SELECT *, count(*) FILTER (was_idle) OVER (PARTITION BY user_id ORDER BY received_at, txn_id) AS spell FROM pauses
),
{scoring_cte("spells", "received_at, txn_id", chain="user_id, spell")}
SELECT txn_id, user_id, anchor.id IS NOT NULL AS had_anchor, fraud_flag FROM scored
"""

SCORE_STREAM_WARM_START = f"""
WITH RECURSIVE {LATEST}, {DECODED},
seeded AS (
    SELECT false AS is_message, txn_id, user_id, timestamp, location FROM latest
    WHERE {SCORABLE} AND NOT {FLAGGED} QUALIFY txn_id = max(txn_id) OVER (PARTITION BY user_id)
    UNION ALL BY NAME
    SELECT true AS is_message, * FROM usable
),
{scoring_cte("seeded", "is_message, txn_id")}
SELECT txn_id, user_id, anchor.id AS anchor_txn_id, fraud_flag FROM scored WHERE is_message
"""

SCORE_STREAM_EVENT_TIME = f"""
WITH RECURSIVE {DECODED},
punctual AS (FROM usable WHERE received_at <= timestamp + INTERVAL 10 MINUTE),
{scoring_cte("punctual")}
SELECT txn_id, usable.user_id, usable.timestamp, coalesce(fraud_flag, 'LATE') AS fraud_flag
FROM usable LEFT JOIN scored USING (txn_id)
"""

TOPIC_TO_REPORTS = f"""
{SCORED_MESSAGES}
SELECT {WINDOW} AS window_start, {COUNTS}, {PERCENTAGES}, validated_count AS exported_rows FROM scored GROUP BY 1
"""
