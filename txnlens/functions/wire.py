"""Parsing and serialization for the wire format: one UTF-8 JSON object per payment."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    timestamp_seconds,
    to_json,
    translate,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from txnlens.functions import json_tokens
from txnlens.functions.numbers import finite_or_null
from txnlens.functions.rules import is_non_empty
from txnlens.functions.times import format_window_bound
from txnlens.schemas import record

WIRE_SCHEMA = record(
    user_id=IntegerType(),
    timestamp=StringType(),
    merchant_category=ArrayType(StringType()),
    amount=DoubleType(),
    location=StringType(),
)
_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# The standard payload has all five fields in schema order with the expected types. Nearly all messages match.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER_PATTERN = r"(?:0|[1-9]\d{0,8})"
_STANDARD_PAYLOAD_PATTERN = (
    rf'^\{{"user_id": ?{_INTEGER_PATTERN}, ?"timestamp": ?{_JSON_STRING_PATTERN}, ?"merchant_category": ?\[{_JSON_STRING_PATTERN}\], ?'
    rf'"amount": ?{_INTEGER_PATTERN}(?:\.\d{{1,20}})?, ?"location": ?{_JSON_STRING_PATTERN}\}}\z'
)

_STANDARD_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
# ISO-8601 extended or basic format, but not a mix. Seconds, fractional seconds and the offset are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?=\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d)|\d{8}T\d{4}(?!:))"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def decode_utf8(value: Column) -> Column:
    """Decode message bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_payload(payload: Column, lenient: bool = False) -> Column:
    """Parse a payload into a ``WIRE_SCHEMA`` struct, or return null if it is not a single JSON object.

    Missing or mistyped fields become null, and unknown fields are ignored. ``lenient`` also
    coerces two unambiguous type mismatches: a user ID sent as a string of digits, and a timestamp
    sent as ten-digit epoch seconds.
    """

    def cast_fields(
        user_id: Column,
        timestamp: Column,
        merchant_category: Column,
        amount: Column,
        location: Column,
    ):
        parsed_user_id = json_tokens.as_integer(user_id)
        timestamp_str = json_tokens.as_string(timestamp)
        if lenient:
            user_id_str = json_tokens.as_string(user_id)
            parsed_user_id = coalesce(
                parsed_user_id,
                when(user_id_str.rlike(r"^\d+\z"), user_id_str.try_cast("int")),
            )
            digits = json_tokens.as_numeral(timestamp)
            epoch_seconds = when(digits.rlike(r"^\d{10}\z"), digits.try_cast("bigint"))
            timestamp_str = coalesce(
                timestamp_str,
                translate(
                    format_window_bound(timestamp_seconds(epoch_seconds)), " ", "T"
                ),
            )
        other_fields = (
            json_tokens.as_list(merchant_category),
            json_tokens.as_number(amount),
            json_tokens.as_text(location),
        )
        return struct(parsed_user_id, timestamp_str, *other_fields).cast(WIRE_SCHEMA)

    # Fast path: the permissive from_json parser is safe for standard payloads and takes half the time.
    strictly_parsed = json_tokens.parse_json_object(
        payload, WIRE_SCHEMA.names, cast_fields
    )
    return when(
        payload.rlike(_STANDARD_PAYLOAD_PATTERN), from_json(payload, WIRE_SCHEMA)
    ).otherwise(strictly_parsed)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    extended = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.${fraction}0$8"
    )
    normalized = regexp_replace(
        replace(extended, lit(":."), lit(":00.")), r"\.\d+\z", "$0Z"
    )
    with_offset = when(
        text.rlike(_STANDARD_TIMESTAMP_PATTERN), concat(text, lit("Z"))
    ).when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
    return with_offset.try_cast("timestamp")


def join_categories(categories: Column) -> Column:
    """Join non-null categories with commas. An empty or null array gives an empty string."""
    return concat_ws(",", categories)


def encode_payment() -> Column:
    """Serialize the row's payment columns to JSON bytes, omitting null fields."""
    empty_categories = array().cast(ArrayType(StringType()))
    categories = when(
        is_non_empty("merchant_category"), split("merchant_category", ",")
    ).otherwise(empty_categories)
    amount = finite_or_null().alias("amount")
    payment = struct(
        "user_id",
        "timestamp",
        categories.alias("merchant_category"),
        amount,
        "location",
    )
    return to_json(payment, _JSON_WRITE_OPTIONS).cast("binary")
