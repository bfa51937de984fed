"""DuckDB reference queries for the jobs in ``what_if``."""

from txnlens.plans.shared_sql import HISTORY, SCORED_HISTORY, scoring_cte

_CANONICAL_LOCATIONS = "respelt AS (SELECT * REPLACE (nfc_normalize(lower(trim(location, ' '))) AS location) FROM history)"


def _diff_verdicts(variant_cte: str, variant_col: str) -> str:
    return f"""
SELECT txn_id, usual.user_id, usual.timestamp, usual.location, usual.fraud_flag, other.fraud_flag AS {variant_col}
FROM ({SCORED_HISTORY} FROM scored) AS usual
JOIN (WITH RECURSIVE {HISTORY}, {variant_cte} FROM scored) AS other USING (txn_id)
WHERE usual.fraud_flag <> other.fraud_flag
"""


PREVIOUS_ROW_RULE_DIFF = f"""
{SCORED_HISTORY}
SELECT txn_id, user_id, timestamp, location, fraud_flag,
    CASE WHEN high_value OR (lag(location) OVER w <> '' AND location IS DISTINCT FROM lag(location) OVER w
                             AND timestamp <= lag(timestamp) OVER w + INTERVAL 10 MINUTE)
         THEN 'FRAUD' ELSE 'NORMAL' END AS previous_row_flag
FROM scored WINDOW w AS (PARTITION BY user_id ORDER BY n) QUALIFY fraud_flag <> previous_row_flag
"""

ARRIVAL_ORDER_DIFF = _diff_verdicts(
    scoring_cte("history", "txn_id"), "arrival_order_flag"
)

LOCATION_SPELLING_DIFF = _diff_verdicts(
    f"{_CANONICAL_LOCATIONS}, {scoring_cte('respelt')}", "canonical_flag"
)
