"""Tests for message decoding and encoding. All messages, including the corrupt ones, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest

from tests.support import make_df, records, run_sql
from txnlens import schemas
from txnlens.operators.messages import decode
from txnlens.plans import ingest
from txnlens.plans.shared_sql import HISTORY

NOON = datetime(2026, 3, 8, 12, tzinfo=UTC)
DEFAULT_JSON_FIELDS = {
    "user_id": "7",
    "timestamp": '"2026-03-08T12:00:00"',
    "merchant_category": '["food"]',
    "amount": "1.5",
    "location": '"A"',
}
DECODED_ROW = {
    "user_id": 7,
    "timestamp": NOON,
    "merchant_category": "food",
    "amount": 1.5,
    "location": "A",
}
MALFORMED_ROW = dict.fromkeys(DECODED_ROW) | {
    "merchant_category": "",
    "reject_reason": "malformed",
}
BAD_TIMESTAMP_FIELDS = {"timestamp": None, "reject_reason": "bad_timestamp"}
BAD_USER_ID_FIELDS = {"user_id": None, "reject_reason": "bad_user_id"}


def message(extra_json: str = "", **raw_fields: str | None) -> bytes:
    fields = [
        f'"{name}": {raw}'
        for name, raw in (DEFAULT_JSON_FIELDS | raw_fields).items()
        if raw is not None
    ]
    return ("{" + ", ".join(fields) + extra_json + "}").encode()


CASES = [
    (message(), {}),
    (b" \n" + message().replace(b": ", b" :\t") + b"\r\n", {}),
    (message().replace(b"user_id", b"user\\u005fid"), {}),
    (
        message(', "device": {"location": "B", "user_id": 9}, "end": 1, "~amount": 2'),
        {},
    ),
    (message(f', "note": "{"x\\\"" * 20_000}"'), {}),
    (message(', "amount": 2, "location": null'), {"amount": 2.0, "location": None}),
    (message(', "user_id": "7"'), BAD_USER_ID_FIELDS),
    (message(user_id="-2147483648"), {"user_id": -(2**31)}),
    *[
        (message(user_id=raw), BAD_USER_ID_FIELDS)
        for raw in (None, "null", '"7"', "7.0", "7e0", "2147483648", "true", "[7]")
    ],
    (message().replace(b"user_id", b"USER_ID"), BAD_USER_ID_FIELDS),
    (message(user_id=None, timestamp=None), BAD_USER_ID_FIELDS | BAD_TIMESTAMP_FIELDS),
    *[
        (message(timestamp=f'"2026-03-08T{time}"'), {})
        for time in (
            "12:00:00Z",
            "12:00:00.000",
            "17:30:00+05:30",
            "17:30:00+0530",
            "08:00:00-04",
            "12:00",
            "13:00+01",
        )
    ],
    (
        message(timestamp='"2026-03-08T02:30:00.1234567"'),
        {"timestamp": datetime(2026, 3, 8, 2, 30, 0, 123456, UTC)},
    ),
    *[
        (message(timestamp=raw), BAD_TIMESTAMP_FIELDS)
        for raw in (
            "null",
            '""',
            '"now"',
            '"2026"',
            '"2026-03-08"',
            '"2026-02-30T12:00:00"',
            "1772971200",
        )
    ],
    *[
        (message(timestamp=f'"2026-03-08T12:00:00{suffix}"'), BAD_TIMESTAMP_FIELDS)
        for suffix in ("\\n", " ", " Europe/Paris", "+25:00")
    ],
    *[
        (message(amount=raw), {"amount": None})
        for raw in (None, "null", '"6000"', '"NaN"', '"\\"5\\""', "true", "[1]")
    ],
    *[
        (message(amount=raw), {"amount": float(raw)})
        for raw in ("60", "-0.5", "6e3", "0.1234567890123", "1" * 30)
    ],
    (message(amount="NaN"), {"amount": pytest.approx(math.nan, nan_ok=True)}),
    *[
        (message(merchant_category=raw), {"merchant_category": ""})
        for raw in (None, "[]", '"food"', '"[\\"a\\"]"', "{}")
    ],
    (
        message(merchant_category='["a", null, "", "b,c", 5]'),
        {"merchant_category": "a,,b,c,5"},
    ),
    (
        message(merchant_category='["caf\\u00e9 \\"~\\" \\\\"]'),
        {"merchant_category": 'café "~" \\'},
    ),
    (
        message(location='" ~\\ud83d\\ude00\\n"', amount="-1"),
        {"location": " ~😀\n", "amount": -1.0},
    ),
    *[
        (message(location=raw), {"location": raw})
        for raw in ("5", "true", '{"a":["b","~"]}')
    ],
    *[
        (value, MALFORMED_ROW)
        for value in (
            None,
            b"",
            b" ",
            b"null",
            b"5",
            b'"text"',
            b"[1]",
            b"hello",
            b"\xff\xfe{}",
        )
    ],
    *[
        (message() + suffix, MALFORMED_ROW)
        for suffix in (b"x", b"}", b"]", b",", b",{}", b',{"end":""}]', message())
    ],
    *[(message()[:length], MALFORMED_ROW) for length in (1, 5, 13, 14, 40, -2, -1)],
    *[
        (message(location=raw), MALFORMED_ROW)
        for raw in ("'A'", '"\\q"', '"\t"', '"\\u12"', "A")
    ],
    *[
        (message(amount=raw), MALFORMED_ROW)
        for raw in ("Infinity", "-Infinity", "+Infinity", "+INF", "-INF", "-NaN")
    ],
    *[
        (message(location=raw), {"location": raw})
        for raw in ("NaN", "0.12345678901234567890123", '[1e2,"#3",NaN]')
    ],
    (
        message(merchant_category='[NaN, 1.50, "#1"]'),
        {"merchant_category": "NaN,1.50,#1"},
    ),
    *[
        (message(timestamp=f'"{time}"'), {})
        for time in (
            "20260308T120000",
            "20260308T1200Z",
            "20260308T173000,0+0530",
            "2026-03-08T12:00:00,00",
        )
    ],
    (
        message(timestamp='"2026-03-08T12:00:00,25"'),
        {"timestamp": NOON.replace(microsecond=250_000)},
    ),
    *[
        (message(timestamp=f'"{time}"'), BAD_TIMESTAMP_FIELDS)
        for time in ("20260308T12:00:00", "2026-03-08T120000", "20260308")
    ],
    (message(", 5: 1"), MALFORMED_ROW),
    (message(user_id="07"), MALFORMED_ROW),
    (message(merchant_category='["food" x]'), MALFORMED_ROW),
    (message(","), MALFORMED_ROW),
    (b"[" + message() + b"]", MALFORMED_ROW),
    (message().replace(b"A", b"\xc3"), MALFORMED_ROW),
]


def decode_values(spark, values: list[bytes | None], **options) -> list[dict]:
    messages_df = make_df(
        spark,
        [{"txn_id": n, "value": value} for n, value in enumerate(values)],
        schemas.MESSAGE,
    )
    rows = records(decode(messages_df, **options), "txn_id")
    return [{name: row[name] for name in MALFORMED_ROW} for row in rows]


def test_decodes_each_field_strictly(harsh):
    for (value, overrides), row in zip(
        CASES, decode_values(harsh, [value for value, _ in CASES]), strict=True
    ):
        assert row == DECODED_ROW | {"reject_reason": None} | overrides, value


def test_fuzzed_message_is_malformed_iff_not_a_json_object(spark):
    rng, values = random.Random(0), []
    for _ in range(5000):
        value = bytearray(
            rng.choice([message(), message(', "x": [{"y": "\\\\"}, null]')])
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(value))
            value[offset : offset + rng.randrange(3)] = rng.choices(
                b'{}[]",:\\ ~0e.-u\x00\xe9', k=rng.randrange(3)
            )
        values.append(bytes(value))

    for value, row in zip(values, decode_values(spark, values), strict=True):
        try:
            fields = json.loads(value.decode())
        except ValueError:
            assert row == MALFORMED_ROW, value
            continue
        assert row["reject_reason"] != "malformed", value
        assert row["user_id"] == (
            fields["user_id"] if isinstance(fields.get("user_id"), int) else None
        ), value
        assert row["amount"] == (
            fields["amount"] if isinstance(fields.get("amount"), int | float) else None
        ), value


def test_lenient_decoding_coerces_only_quoted_user_ids_and_epoch_seconds(harsh):
    accepted = [
        message(user_id='"7"'),
        message(user_id='"0007"', timestamp="1772971200"),
    ]
    rejected = [
        message(user_id=raw)
        for raw in ('"-7"', '" 7"', '"7\\n"', '"٧"', '"2147483648"', '""', "7.0")
    ]
    rejected += [
        message(timestamp=raw)
        for raw in ('"1772971200"', "177297120", "1772971200000", "1772971200.0")
    ]
    rows = decode_values(harsh, accepted + rejected, lenient=True)
    assert rows[:2] == [DECODED_ROW | {"reject_reason": None}] * 2
    assert all(row["reject_reason"] for row in rows[2:])


def test_field_usage_uses_last_value_of_duplicate_key(spark):
    values = [
        b'{"a": 1, "\\u0061": "x", "": null, "amount": NaN, "n": {"deep": 1}}',
        b'{"amount": "1"}',
        b'{"a": 1',
    ]
    values += [b'{"amount": Infinity}', b'{"a": [-INF]}']
    messages_df = make_df(
        spark, [{"value": value} for value in values], schemas.MESSAGE
    )
    usage_df = ingest.field_usage(messages_df).drop(
        "first_received_at", "last_received_at"
    )
    assert [
        tuple(row.values()) for row in records(usage_df, "field_name", "json_type")
    ] == [
        ("", "null", 1, False),
        ("a", "string", 1, False),
        ("amount", "number", 1, True),
        ("amount", "string", 1, False),
        ("n", "object", 1, False),
    ]


@pytest.mark.parametrize("job", [ingest.publish_transactions, ingest.encoded_payments])
def test_encoded_messages_preserve_payment_fields(harsh, awkward_dir, job):
    payments_by_id = {
        row["txn_id"]: row
        for row in run_sql(awkward_dir, f"WITH {HISTORY} FROM history").to_pylist()
    }
    encoded_rows = records(job(harsh, awkward_dir))
    assert {row["txn_id"] for row in encoded_rows} == payments_by_id.keys()
    assert job is ingest.encoded_payments or len(encoded_rows) == len(payments_by_id)
    for row in encoded_rows:
        payment = payments_by_id[row["txn_id"]]
        expected = [
            payment["user_id"],
            payment["timestamp"]
            and payment["timestamp"].isoformat(timespec="microseconds"),
            (
                payment["merchant_category"].split(",")
                if payment["merchant_category"]
                else []
            ),
            payment["amount"] if math.isfinite(payment["amount"] or 0) else None,
            payment["location"],
        ]
        assert [
            json.loads(row["value"]).get(name) for name in DEFAULT_JSON_FIELDS
        ] == expected
        assert [
            row[name]
            for name in (
                "user_id",
                "wire_timestamp",
                "categories",
                "amount",
                "location",
            )
        ] == expected
        assert row["message_key"] == (payment["user_id"] and str(payment["user_id"]))
