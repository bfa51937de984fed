"""Small edge-case tables that still satisfy their data contracts.

All data is synthetic, including the deliberately corrupted messages. The data is skewed: one user has a
third of the payments and one payment has hundreds of duplicates. Timestamps tie and fall exactly on
boundaries, IDs overlap between tables, and neither arrival order nor storage order follows the IDs.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS, make_arrow_table, time_at

EDGE_CASE_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -25.5,
    5.0,
    0.125,
    1250.0,
    2600.0,
    3750.0,
    5000.0,
    5000.01,
    9e5,
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "food",
    "food",
    "food",
    "fuel",
    "fuel",
    " fuel ",
    "food,fuel",
    'say "hi"\\\r\n',
    "雑貨",
]
EDGE_CASE_LOCATIONS = [None, "", "A", "a", "B", "C", "Île, D"]
# Includes bursts before 1970, across a six-hour boundary, and in the hour skipped by US daylight saving time.
BURST_START_TIMES = [
    time_at(days=-21_000),
    time_at(hours=5, minutes=50),
    time_at(days=1, hours=2),
    time_at(days=1, hours=5, minutes=50),
    time_at(days=9),
]


def _generate_payment(rng: random.Random, txn_id: int) -> dict:
    user_id = rng.choice(
        [
            1,
            1,
            1,
            1,
            2,
            2,
            rng.randrange(3, 9),
            rng.randrange(3, 9),
            rng.randrange(9, 60),
            None,
        ]
    )
    event_time = rng.choice(BURST_START_TIMES) + timedelta(
        minutes=rng.randrange(90), microseconds=rng.choice([0, 0, 0, 1, 30_000_000])
    )
    delay = rng.choice([0, 0, 1, 5, 5, 60, 600, 600.000001, 3600, 86_400, -7200])
    use_template = rng.random() < 0.15
    return {
        "txn_id": txn_id,
        "user_id": rng.randrange(1, 40) if use_template else user_id,
        "timestamp": (
            None
            if rng.random() < 0.03
            else (
                event_time.replace(minute=event_time.minute // 10)
                if use_template
                else event_time
            )
        ),
        "merchant_category": (
            "food" if use_template else rng.choice(EDGE_CASE_CATEGORIES)
        ),
        "amount": (
            2600.0
            if use_template
            else rng.choice(
                [
                    rng.choice(EDGE_CASE_AMOUNTS),
                    10.0,
                    round(rng.lognormvariate(3, 1), 2),
                ]
            )
        ),
        "location": (
            "A"
            if use_template or rng.random() < 0.5
            else rng.choice(EDGE_CASE_LOCATIONS)
        ),
        "received_at": max(event_time, time_at()) + timedelta(seconds=delay),
    }


def _generate_message(rng: random.Random, fields: dict) -> bytes | None:
    event_time: datetime | None = fields["timestamp"]
    category = fields["merchant_category"]
    body = {
        "user_id": fields["user_id"],
        "timestamp": event_time
        and rng.choice([event_time, event_time.replace(tzinfo=None)]).isoformat(),
        "merchant_category": category and category.split(","),
        "amount": fields["amount"],
        "location": fields["location"],
    }
    schema_mismatches = [
        {"user_id": "7"},
        {"user_id": 2**31},
        {"timestamp": 1772900000},
        {"amount": "6000"},
        {"extra": {"a": [1]}},
    ]
    payload = json.dumps(
        body | (rng.choice(schema_mismatches) if rng.random() < 0.1 else {})
    ).encode()
    return (
        rng.choice([None, b"", b"[]", b"\xff\xfe", payload[:-1], payload + b" x"])
        if rng.random() < 0.06
        else payload
    )


def generate_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_payments(first_id: int) -> list[dict]:
        return [
            _generate_payment(rng, 2**33 + (first_id + offset) * 7)
            for offset in range(size)
        ]

    def make_ledger_row(row: dict, delay_seconds: float) -> dict:
        flag = rng.choice(["NORMAL"] * 6 + ["FRAUD"] * 3 + [None, "normal", "NORMAL "])
        return row | {
            "fraud_flag": flag,
            "landed_at": row["received_at"] + timedelta(seconds=delay_seconds),
        }

    history = generate_payments(0)
    reviewed = [*rng.choices(history, k=size // 2), *[history[1]] * 100]
    history += (
        rng.choices(history, k=40)
        + [history[0] | {"txn_id": 5, "user_id": 1, "timestamp": BURST_START_TIMES[1]}]
        * 300
    )

    ledger = [make_ledger_row(row, 2) for row in generate_payments(size - 50)]
    retried = [
        row | rng.choice([{}, {}, {"timestamp": None}, {"user_id": 2}])
        for row in rng.sample(ledger, size // 8)
    ]
    ledger += [make_ledger_row(row, rng.choice([30, 200_000])) for row in retried] + [
        ledger[0]
    ] * 300

    messages = [
        row | {"value": _generate_message(rng, row)}
        for row in generate_payments(2 * size - 100)
    ]
    for index, row in enumerate([*rng.sample(messages, 60), *[messages[3]] * 150]):
        redelivered_at = row["received_at"] + timedelta(
            minutes=rng.choice([0, 5, 10, 10, 20, 30, 41])
        )
        messages.append(row | {"txn_id": 2**34 + index, "received_at": redelivered_at})

    review_delays = [
        timedelta(0),
        timedelta(hours=3),
        timedelta(days=30),
        timedelta(days=30, microseconds=1),
        -timedelta(1),
    ]
    reviews = [
        {
            "review_id": review_id,
            "txn_id": rng.choice([row["txn_id"]] * 12 + [None, 1]),
            "reviewed_at": (
                None
                if rng.random() < 0.05
                else row["received_at"] + rng.choice(review_delays)
            ),
            "is_fraud": rng.choice([True, False, False, None]),
        }
        for review_id, row in enumerate(reviewed)
    ]

    runs = []
    for run_id in range(14):
        window_start = time_at(hours=6 * rng.randrange(7))
        window_end = window_start + timedelta(
            minutes=rng.choice([360, 360, 360, 2, 1440, 0, -60])
        )
        started_at = window_end + timedelta(seconds=rng.choice([2, 7, 4000, 90_000]))
        succeeded = rng.choice([True, True, False, None])
        runs.append(
            dict(
                zip(
                    TABLE_SCHEMAS["etl_runs"].names,
                    [run_id, window_start, window_end, started_at, succeeded],
                    strict=True,
                )
            )
        )
    runs.append(
        runs[0]
        | {"run_id": 99, "window_start": time_at(days=-30_000), "succeeded": True}
    )
    runs.append(
        runs[-1]
        | {
            "run_id": 100,
            "window_start": time_at(0.25),
            "window_end": time_at(1e-6, hours=7),
        }
    )

    tables = dict(
        zip(TABLE_SCHEMAS, [messages, history, ledger, reviews, runs], strict=True)
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
