"""DuckDB reference queries for the jobs in ``networks``."""

from txnlens.plans.shared_sql import (
    IS_CHARGE,
    FLAGGED,
    HISTORY,
    LABELS,
    LATEST,
    SCORABLE,
)


def _links_cte(filtered_source: str) -> str:
    return f"""charges AS (
    SELECT DISTINCT user_id, amount, merchant_category, location, date_trunc('minute', timestamp) AS minute
    FROM {filtered_source} AND {SCORABLE} AND {IS_CHARGE}
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM charges AS a JOIN charges AS b USING (amount, merchant_category, location, minute) WHERE a.user_id <> b.user_id
)"""


FRAUD_RINGS = f"""
WITH RECURSIVE {LATEST}, {_links_cte(f"latest WHERE {FLAGGED} AND merchant_category <> '' AND location <> ''")},
reach AS (FROM links UNION SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY user_id
"""

FRAUD_RISK_PROPAGATION = f"""
WITH RECURSIVE {HISTORY}, {LABELS}, {_links_cte("history WHERE amount > 2500")},
own AS MATERIALIZED (
    SELECT user_id, (count(*) FILTER (label) + 1) / (count(label) + 2) AS own_risk
    FROM history LEFT JOIN labelled USING (txn_id) WHERE {SCORABLE} GROUP BY user_id
),
spread AS (
    SELECT 0 AS step, user_id, 0::BIGINT AS neighbour_count, own_risk, own_risk AS risk FROM own
    UNION ALL
    SELECT spread.step + 1, own.user_id, count(*), own.own_risk, (own.own_risk + avg(spread.risk)) / 2
    FROM own JOIN links USING (user_id) JOIN spread ON spread.user_id = links.other
    WHERE spread.step < 60 GROUP BY spread.step, own.user_id, own.own_risk
)
SELECT user_id, neighbour_count, own_risk, risk FROM spread WHERE step = 60
"""
