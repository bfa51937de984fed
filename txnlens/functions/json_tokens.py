"""Strict JSON parsing using only built-in Spark functions.

``from_json`` alone is too permissive for financial data. It ignores trailing text, parses a quoted
``"NaN"`` as a number, returns partial results for truncated messages, and prefers an earlier value
of a duplicate key to a later one of the wrong type. To avoid this, every JSON string is prefixed
with a marker character, every number is quoted and prefixed with another, and all fields are parsed
as strings. The markers identify the JSON type, numbers keep their original representation, and only
a syntax error can fail the parse. A *token* is a field parsed this way.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from txnlens.schemas import record

_MARKER = "~"
_NUMBER_MARKER = "#"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
# Accept unquoted NaN as a number because producers emit it. All forms of infinity are rejected.
_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN)(?=\s*+[,}\]])"
)
_NUMBER_PREFIX_PATTERN = rf'\G(?:[^"\dN-]++|"{_STRING_BODY_PATTERN})*+'
_END_SENTINEL = "end"
_CORRUPT_RECORD_COLUMN = "corrupt"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _parse_tokens(
    text: Column, schema: DataType, callback: Callable[[Column], Column]
) -> Column:
    """Apply ``callback`` to a struct or map of tokens; null unless ``text`` is exactly one JSON object.

    The object is parsed as the first element of an array. The second is a sentinel with an unmarked
    key that no input can produce, so finding it there rules out trailing content. Spark continues
    parsing after some syntax errors and reports them only in the corrupt record column.
    """

    def apply_if_valid(parsed: Column) -> Column:
        tokens, sentinel = (get(parsed["items"], index) for index in range(2))
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & sentinel[_END_SENTINEL].isNotNull()
            & tokens.isNotNull(),
            callback(tokens),
        )

    marked = regexp_replace(text, f'"({_STRING_BODY_PATTERN})', f'"{_MARKER}$1')
    marked = regexp_replace(
        marked,
        f"({_NUMBER_PREFIX_PATTERN})({_NUMBER_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    wrapped = concat(lit('{"items":['), marked, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    envelope_schema = record(
        items=ArrayType(schema), **{_CORRUPT_RECORD_COLUMN: StringType()}
    )
    # Bind the result to a lambda variable so that from_json is evaluated only once.
    return transform(
        array(from_json(wrapped, envelope_schema, _JSON_OPTIONS)), apply_if_valid
    )[0]


def parse_json_object(
    text: Column, field_names: Sequence[str], callback: Callable[..., Column]
) -> Column:
    """Call ``callback`` with the tokens of the named top-level fields; null if ``text`` is not one object."""
    schema = record(
        **dict.fromkeys(
            [*(_MARKER + name for name in field_names), _END_SENTINEL], StringType()
        )
    )
    return _parse_tokens(
        text,
        schema,
        lambda tokens: callback(
            **{name: tokens[_MARKER + name] for name in field_names}
        ),
    )


def top_level_fields(text: Column) -> Column:
    """Return every top-level field as ``(field_name, json_type)``, using the last value of a duplicate key."""

    def describe_field(entry: Column) -> Column:
        return struct(
            as_string(entry.key).alias("field_name"),
            json_type(entry.value).alias("json_type"),
        )

    def deduplicate_fields(fields: Column) -> Column:
        entries = reverse(map_entries(fields))
        names = array_distinct(map_keys(fields))
        last_entries = transform(
            names,
            lambda name: element_at(
                entries, array_position(entries.key, name).cast("int")
            ),
        )
        return when(size(names) == size(fields), map_entries(fields)).otherwise(
            last_entries
        )

    return transform(
        _parse_tokens(text, MapType(StringType(), StringType()), deduplicate_fields),
        describe_field,
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type name: string, number, boolean, array, object or null."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_MARKER), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _json_text(token: Column) -> Column:
    """Return the JSON text of a token that is neither a string nor a number."""
    return regexp_replace(
        token,
        f'"{_NUMBER_MARKER}([^"]*+)"|("){_MARKER}({_STRING_BODY_PATTERN})',
        "$1$2$3",
    )


def as_string(token: Column) -> Column:
    """Return the content of a JSON string; null for any other value."""
    return when(token.startswith(_MARKER), substr(token, lit(2)))


def as_numeral(token: Column) -> Column:
    """Return the original text of an unquoted number; null for any other value."""
    return when(token.startswith(_NUMBER_MARKER), substr(token, lit(2)))


def as_text(token: Column) -> Column:
    """Return the content of a JSON string, or any other value as JSON text."""
    return coalesce(as_string(token), as_numeral(token), _json_text(token))


def as_integer(token: Column) -> Column:
    """Return an unquoted integer that fits in 32 bits; null for any other value."""
    return as_numeral(token).try_cast("int")


def as_number(token: Column) -> Column:
    """Return an unquoted number as a double; null for any other value."""
    return as_numeral(token).try_cast("double")


def as_list(token: Column) -> Column:
    """Return the elements of a JSON array as text; null for any other value."""
    return when(
        token.startswith("["),
        transform(from_json(token, ArrayType(StringType())), as_text),
    )
