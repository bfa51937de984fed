"""Render canonical turns as ChatML with a loss mask, and parse both back, using native column expressions.

Every control string begins with ``<|``. Text is escaped by inserting one backslash between those two
characters, even if backslashes are already there. Escaping is reversible, prevents text from
injecting a turn, and leaves text without that pattern unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    instr,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from txnlens.llm.common.columns import let, prefix_sums
from txnlens.llm.common.rows import unwrap_columns, wrap_columns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_control_strings(text: Column) -> Column:
    """Escape all ChatML control strings in ``text``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_chats(
    conversations_df: DataFrame,
    *,
    turns_col: str = "turns",
    train_on_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Add the ``formatted`` ChatML text and ``loss_mask`` for each row's turns.

    The mask has a ``start`` and ``length``, in UTF-8 bytes, for the text of every turn whose role is
    in ``train_on_roles``. Roles are URL-encoded so they cannot break the template. A null role or
    text is treated as empty, an empty turns array gives an empty string, and a null array gives null.
    Rows are processed independently, and existing columns with the output names are overwritten.
    """

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(""))
        header = concat(lit(TURN_START), url_encode(role), lit("\n"))
        body = escape_control_strings(coalesce(turn["text"], lit("")))
        return struct(
            header.alias("head"),
            body.alias("body"),
            role.isin(list(train_on_roles)).alias("learned"),
        )

    def build_loss_span(part: Column, end_offset: Column) -> Column:
        length = octet_length(part["body"])
        return when(
            part["learned"],
            struct(
                (end_offset - len(TURN_END) - length).alias("start"),
                length.alias("length"),
            ),
        )

    blocks = transform(
        "parts", lambda part: concat(part["head"], part["body"], lit(TURN_END))
    )
    end_offsets = prefix_sums(transform("blocks", lambda block: octet_length(block)))
    output_cols = {
        "formatted": array_join("blocks", ""),
        "loss_mask": array_compact(zip_with("parts", end_offsets, build_loss_span)),
    }
    rendered_df = wrap_columns(
        conversations_df, parts=transform(turns_col, render_turn)
    ).withColumn("blocks", blocks)
    return unwrap_columns(rendered_df.withColumns(output_cols), *output_cols)


def parse_turns(formatted: Column | str) -> Column:
    """Parse text produced by ``format_chats`` into turns with a ``role`` and ``text``."""

    def parse_block(block: Column) -> Column:
        header_end = instr(block, "\n")
        body = substring(
            block, header_end + 1, F.length(block) - header_end - len(TURN_END)
        )
        return struct(
            url_decode(substring_index(block, "\n", 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return transform(
        F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda _, index: index > 0),
        parse_block,
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in ``loss_mask``."""

    def extract_spans(raw_bytes: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: substring(raw_bytes, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return transform(let(formatted.cast("binary"), extract_spans), unescape)
