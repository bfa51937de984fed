"""Pieces of DuckDB SQL from which the ``*_sql`` modules state what each job returns.

The statements run over views named after the tables and favour plainness over speed. They share no
code with the jobs, and give every time as a UTC timestamp without a zone.
"""

SCORABLE = "user_id IS NOT NULL AND timestamp IS NOT NULL"
FLAGGED = "(fraud_flag IS DISTINCT FROM 'NORMAL')"
IS_CHARGE = "amount > 0 AND isfinite(amount)"
WINDOW = "time_bucket(INTERVAL 6 HOUR, timestamp)"
PAYMENT_COLUMNS = "txn_id, user_id, timestamp, merchant_category, amount, location"

COUNTS = f"""count(*) AS total_ingress_count,
    count(*) FILTER (NOT {FLAGGED}) AS validated_count,
    count(*) FILTER ({FLAGGED}) AS fraud_count"""


def _in_utc(table: str, *times: str) -> str:
    return f"SELECT * REPLACE ({', '.join(f'make_timestamp(epoch_us({t})) AS {t}' for t in times)}) FROM {table}"


LEDGER = f"ledger AS ({_in_utc('txn_ledger', 'timestamp', 'landed_at')})"
RUNS = f"runs AS ({_in_utc('etl_runs', 'window_start', 'window_end', 'started_at')})"
MESSAGES = f"messages AS ({_in_utc('txn_messages', 'received_at')})"
REVIEWS = f"reviews AS ({_in_utc('txn_reviews', 'reviewed_at')})"
HISTORY = f"history AS (SELECT DISTINCT * FROM ({_in_utc('txn_history', 'timestamp', 'received_at')}))"

LATEST = f"""{LEDGER},
latest AS (FROM ledger QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC) = 1)"""
EARLIEST = f"""{LEDGER},
earliest AS (FROM ledger QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) = 1)"""
LABELS = """labelled AS (
    SELECT txn_id, arg_max(is_fraud, review_id) AS label FROM txn_reviews WHERE is_fraud IS NOT NULL GROUP BY txn_id
)"""

OBJECTS = rf"""{MESSAGES},
texts AS (SELECT *, try(decode(value)) AS text FROM messages),
objects AS MATERIALIZED (
    SELECT txn_id, received_at, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]')
        AND regexp_replace(text, '"([^"\\]|\\.)*"', '', 'g') NOT ILIKE '%inf%' THEN text END AS doc
    FROM texts
)"""

DECODED = rf"""{OBJECTS},
fields AS (
    SELECT
        txn_id, received_at, doc,
        CASE WHEN json_type(doc, 'user_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'user_id' AS INT)::BIGINT END AS user_id,
        CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(TRY_CAST(
                regexp_replace(doc ->> 'timestamp', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
        END AS timestamp,
        coalesce(array_to_string(doc ->> '$.merchant_category[*]', ','), '') AS merchant_category,
        CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
        doc ->> 'location' AS location
    FROM objects
),
decoded AS MATERIALIZED (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN timestamp IS NULL THEN 'bad_timestamp'
                   WHEN user_id IS NULL THEN 'bad_user_id' END AS reject_reason
    FROM fields
),
usable AS (SELECT {PAYMENT_COLUMNS}, received_at FROM decoded WHERE reject_reason IS NULL)"""


def sum_amounts(where: str = "true") -> str:
    """The sum of the finite amounts of the rows that meet ``where``."""
    return f"coalesce(fsum(amount) FILTER (isfinite(amount) AND {where}), 0)"


def percentage(part: str, total: str) -> str:
    """``100 * part / total``, rounded half to even to two decimals without rounding error."""
    half_up = f"((20000 * {part} + {total}) // (2 * {total}))"
    is_tie = f"(20000 * {part}) % (2 * {total}) = {total}"
    return f"({half_up} - CASE WHEN {is_tie} THEN {half_up} % 2 ELSE 0 END) / 100"


PERCENTAGES = f"""{percentage("validated_count", "total_ingress_count")} AS validated_percentage,
    {percentage("fraud_count", "total_ingress_count")} AS fraud_percentage"""


def scoring_cte(
    source: str,
    order: str = "timestamp, txn_id",
    settings: str = "VALUES (5000, 10)",
    chain: str = "user_id",
) -> str:
    """Define ``scored``: the rows of ``source``, judged one after the other under each setting.

    Needs ``WITH RECURSIVE``. ``settings`` yields pairs of threshold and gap in minutes, and ``chain``
    names the rows that share an anchor.
    """
    return f"""numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {chain}) AS chain,
        row_number() OVER (PARTITION BY {chain} ORDER BY {order}) AS n
    FROM {source} WHERE {SCORABLE}
),
walk AS (
    SELECT threshold, gap_minutes, chain, 0::BIGINT AS n, false AS high_value, false AS impossible_location,
        NULL::STRUCT(id BIGINT, place VARCHAR, since TIMESTAMP) AS anchor, anchor AS next_anchor
    FROM numbered, ({settings}) AS settings(threshold, gap_minutes) WHERE numbered.n = 1
    UNION ALL
    SELECT w.threshold, w.gap_minutes, r.chain, r.n,
        coalesce(r.amount > w.threshold AND NOT isnan(r.amount), false) AS too_high,
        coalesce(w.next_anchor.place <> '' AND r.location IS DISTINCT FROM w.next_anchor.place
            AND r.timestamp <= w.next_anchor.since + to_minutes(w.gap_minutes), false) AS too_fast,
        w.next_anchor,
        CASE WHEN too_high OR too_fast THEN w.next_anchor
            ELSE {{id: r.txn_id, place: r.location, since: r.timestamp}} END
    FROM walk AS w JOIN numbered AS r ON r.chain = w.chain AND r.n = w.n + 1
),
scored AS MATERIALIZED (
    SELECT *, CASE WHEN high_value OR impossible_location THEN 'FRAUD' ELSE 'NORMAL' END AS fraud_flag
    FROM numbered JOIN walk USING (chain, n)
)"""


SCORED_HISTORY = f"WITH RECURSIVE {HISTORY}, {scoring_cte('history')}"
SCORED_MESSAGES = f"WITH RECURSIVE {DECODED}, {scoring_cte('usable', 'txn_id')}"
