"""Detect a chat record's layout from its schema fingerprint and normalize it to canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Layouts are
declarative, and each defines the fingerprints it matches. A table with mixed layouts can therefore
be converted in a single pass without a shuffle.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from txnlens.llm.common.rows import unwrap_columns, wrap_columns

_FINGERPRINT_DIGITS = 16
_FIELDS_SCHEMA = "array<struct<path: string, value: variant, is_leaf: boolean>>"


def _extract_text(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class TurnRule:
    """Extracts one turn with a fixed ``role`` from the text at ``path``.

    Any text at the optional path ``more`` is appended after a blank line. An ``optional`` turn is
    omitted if its text is missing or empty.
    """

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path this rule reads to whether it is required."""
        return {self.path: not self.optional} | (
            {self.more: False} if self.more else {}
        )

    def turns(self, record: Column) -> Column:
        """Return the array of turns this rule extracts from ``record``."""
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_text(record, path), lit("")) for path in self.paths()),
        )
        turns = array(_make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnListRule:
    """Extracts one turn per element of the array at ``path``.

    ``role`` and ``text`` name the fields to read from each element, and ``aliases`` renames roles.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each field path this rule reads to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def turns(self, record: Column) -> Column:
        """Return the array of turns this rule extracts from ``record``."""

        def parse_turn(item: Column) -> Column:
            role = _extract_text(item, self.role)
            mapped_roles = (
                when(role == alias, name) for alias, name in self.aliases.items()
            )
            return _make_turn(
                coalesce(*mapped_roles, role), _extract_text(item, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """Rules for extracting a conversation's turns. ``tolerated`` lists other layouts' fields that may also be present."""

    name: str
    rules: Sequence[TurnRule | TurnListRule]
    tolerated: Sequence[str] = ()

    def schemas(self) -> Iterator[set[str]]:
        """Yield every set of field paths that matches this layout."""
        paths = dict.fromkeys(self.tolerated, False) | dict(
            chain(*(rule.paths().items() for rule in self.rules))
        )
        optional_paths = [path for path, required in paths.items() if not required]
        for count in range(len(optional_paths) + 1):
            yield from (
                set(paths) - set(omitted)
                for omitted in combinations(optional_paths, count)
            )


_SYSTEM_TURN_RULE = TurnRule("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}
# Common layouts in public fine-tuning datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        [_SYSTEM_TURN_RULE, TurnListRule("messages", "role", "content")],
        tolerated=["prompt"],
    ),
    ChatLayout(
        "conversations",
        [
            _SYSTEM_TURN_RULE,
            TurnListRule("conversations", "from", "value", _ROLE_ALIASES),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_TURN_RULE,
            TurnRule("user", "instruction", more="input"),
            TurnRule("assistant", "output"),
        ],
    ),
    ChatLayout(
        "instruction_reply",
        [
            _SYSTEM_TURN_RULE,
            TurnRule("user", "instruction", more="context"),
            TurnRule("assistant", "response"),
        ],
    ),
    ChatLayout(
        "prompt_completion",
        [
            _SYSTEM_TURN_RULE,
            TurnRule("user", "prompt"),
            TurnRule("assistant", "completion"),
        ],
    ),
    ChatLayout(
        "question_answer",
        [
            _SYSTEM_TURN_RULE,
            TurnRule("user", "question"),
            TurnRule("assistant", "answer"),
        ],
    ),
)


def _make_field(path: Column, value: Column, is_leaf: bool) -> Column:
    return struct(
        path.alias("path"), value.alias("value"), lit(is_leaf).alias("is_leaf")
    )


def _expand_field(parent: Column) -> Column:
    """Expand an object into its fields or an array into its elements. Mark any other value as a leaf."""
    path, value = parent["path"], parent["value"]
    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    items = try_variant_get(value, "$", "array<variant>")
    return coalesce(
        transform(
            entries,
            lambda entry: _make_field(
                concat_ws(".", path, entry["key"]), entry["value"], False
            ),
        ),
        transform(
            items, lambda item: _make_field(concat_ws("", path, lit("[]")), item, False)
        ),
        array(_make_field(path, value, True)),
    )


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return the sorted leaf paths of a variant, up to ``depth`` levels of nested objects and arrays.

    Outside arrays, null fields are treated as missing, as in a table with a merged schema.
    """

    def is_present_leaf(node: Column) -> Column:
        is_present = node["path"].contains("[]") | ~is_variant_null(node["value"])
        return node["is_leaf"] & node["path"].isNotNull() & is_present

    root = array(_make_field(lit(None), record, False)).cast(_FIELDS_SCHEMA)
    levels = sequence(lit(0), lit(depth))
    fields = aggregate(
        levels, root, lambda acc, _: flatten(transform(acc, _expand_field))
    )
    return sort_array(array_distinct(F.filter(fields, is_present_leaf)["path"]))


def schema_fingerprint(paths: Column) -> Column:
    """Return the truncated SHA-256 hash of an array of sorted field paths."""
    return substring(sha2(array_join(paths, "\n"), 256), 1, _FINGERPRINT_DIGITS)


def _compute_schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[
        :_FINGERPRINT_DIGITS
    ]


def _as_variant(df: DataFrame, col_name: str) -> Column:
    is_string = df.select(col_name).dtypes[0][1] == "string"
    return try_parse_json(
        col(col_name) if is_string else to_json(col_name, {"ignoreNullFields": "false"})
    )


def normalize_turns(
    df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    record_col: str = "record",
) -> DataFrame:
    """Add ``schema_fingerprint``, the matching ``layout`` name, and ``turns`` of role and text.

    ``record_col`` may contain a JSON string, a variant or a struct. The fingerprint only includes
    paths used by some layout, so extra metadata is ignored. If two layouts share a fingerprint, the
    first takes precedence. Records that are null, malformed, too large for Spark's JSON parser,
    incomplete or a mix of layouts are kept with null layout and turns. A null role or text inside an
    array becomes an empty string. Rows are processed independently, and existing columns with the
    output names are overwritten.
    """
    schemas = [
        (paths, layout.name)
        for layout in reversed(layouts)
        for paths in layout.schemas()
    ]
    layout_by_fingerprint = {
        _compute_schema_fingerprint(paths): name for paths, name in schemas
    }
    known_paths = sorted(set().union(*(paths for paths, _ in schemas)))
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)

    parsed = col("parsed")
    paths = array_intersect(lit(known_paths), extract_field_paths(parsed, depth))
    layout_name = try_element_at(
        create_map(*map(lit, chain(*layout_by_fingerprint.items()))),
        col("schema_fingerprint"),
    )
    turn_exprs = (
        when(
            col("layout") == layout.name,
            concat(*(rule.turns(parsed) for rule in layout.rules)),
        )
        for layout in layouts
    )
    normalized_df = (
        wrap_columns(df, parsed=_as_variant(df, record_col))
        .withColumn("schema_fingerprint", schema_fingerprint(paths))
        .withColumn("layout", layout_name)
        .withColumn("turns", coalesce(*turn_exprs))
    )
    return unwrap_columns(normalized_df, "schema_fingerprint", "layout", "turns")


def count_unknown_schemas(
    normalized_df: DataFrame, *, record_col: str = "record", depth: int = 8
) -> DataFrame:
    """Count the ``records`` that ``normalize_turns`` could not match to a layout, grouped by all their field ``paths``."""
    unmatched_df = normalized_df.filter(col("layout").isNull())
    paths = extract_field_paths(_as_variant(unmatched_df, record_col), depth)
    return unmatched_df.groupBy(paths.alias("paths")).agg(F.count("*").alias("records"))


def aggregate_messages(
    df: DataFrame,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_record: int = 1024,
) -> DataFrame:
    """Aggregate one row per turn into ``key``, ``part`` and a ``record`` in the ``messages`` layout.

    Conversations are split into parts of ``turns_per_record`` turn numbers, so very long ones are
    distributed across tasks. Turns are sorted by number (nulls last), then by role and text.
    Duplicates are kept, a null role or text becomes an empty string, and rows with a null key are
    grouped into one conversation.
    """
    turn_number = coalesce(col(turn).cast("long"), lit(2**63 - 1))
    message = struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("content")
    )
    turns_df = df.select(
        col(key).alias("key"),
        floor(turn_number / turns_per_record).alias("part"),
        struct(turn_number.alias("number"), message.alias("message")).alias("turn"),
    )
    messages = sort_array(collect_list("turn"))["message"].alias("messages")
    return (
        turns_df.groupBy("key", "part")
        .agg(struct(messages).alias("record"))
        .withColumnRenamed("key", key)
    )
