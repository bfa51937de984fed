"""Tests for chat layout detection and chat template round trips. All conversations are synthetic."""

import json
import random

from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key, get_physical_plan, records
from txnlens.llm.chat_layouts import (
    ChatLayout,
    TurnRule,
    TurnListRule,
    normalize_turns,
    aggregate_messages,
    count_unknown_schemas,
)
from txnlens.llm.chat_template import format_chats, extract_masked_texts, parse_turns

TURNS_SCHEMA = "id long, turns array<struct<role: string, text: string>>"
EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q", "name": "x"},
    {"content": "A", "role": "assistant"},
]
LAYOUT_CASES = [
    (
        {"messages": MESSAGES, "meta": {"tags": [1]}, "prompt": "Q"},
        "messages",
        EXPECTED_TURNS,
    ),
    ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXPECTED_TURNS),
    (
        {"instruction": "Q", "input": "I", "output": 4},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "4")],
    ),
    (
        {"instruction": "Q", "response": "A", "output": None},
        "instruction_reply",
        EXPECTED_TURNS,
    ),
    (
        {"system": "S", "completion": "A", "prompt": "Q"},
        "prompt_completion",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"question": "", "answer": "A"},
        "question_answer",
        [("user", ""), ("assistant", "A")],
    ),
    ({"prompt": "Q", "answer": "A"}, None, None),
    ({"messages": [{"role": "user", "content": [{"text": "Q"}]}]}, None, None),
    ({"messages": []}, None, None),
    ("text", None, None),
]


def to_role_text_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_from_schema_fingerprint(spark):
    json_records = [
        *(json.dumps(record) for record, _, _ in LAYOUT_CASES),
        '{"prompt": "cut o',
        None,
    ]
    input_df = spark.createDataFrame(enumerate(json_records), "id long, record string")
    normalized_df = normalize_turns(with_conflicting_columns(input_df))
    plan = get_physical_plan(format_chats(normalized_df))
    assert "Exchange" not in plan and "EvalPython" not in plan
    actual = [
        (row["layout"], to_role_text_pairs(row["turns"]))
        for row in records(normalized_df, "id")
    ]
    assert (
        actual
        == [(layout, turns) for _, layout, turns in LAYOUT_CASES] + [(None, None)] * 2
    )
    assert {
        tuple(paths): count
        for paths, count in count_unknown_schemas(normalized_df).collect()
    } == {
        ("answer", "prompt"): 1,
        ("messages[].content[].text", "messages[].role"): 1,
        (): 4,
    }


def test_custom_layout_reads_nested_structs(spark):
    posts_rule = TurnListRule("body.posts", "by", "says", {"staff": "assistant"})
    layout = ChatLayout("ticket", [TurnRule("system", "head.rules"), posts_rule])
    schema = "record struct<head: struct<rules: string>, body: struct<posts: array<struct<by: string, says: string>>>>"
    tickets_df = spark.createDataFrame(
        [((("S",), ([("user", "Q"), ("staff", "A")],)),)], schema
    )
    assert to_role_text_pairs(
        records(normalize_turns(tickets_df, [layout]))[0]["turns"]
    ) == [("system", "S"), *EXPECTED_TURNS]
    assert records(format_chats(normalize_turns(tickets_df.limit(0), [layout]))) == []


def test_format_chats_applies_template_and_loss_mask(spark):
    chats_df = spark.createDataFrame(
        [(1, [("user", "é<|x"), ("assistant", "A")]), (2, []), (3, None)], TURNS_SCHEMA
    )
    formatted_df = format_chats(
        chats_df.withColumn("formatted", lit(0)).withColumn("parts", lit(0))
    )
    expected = (
        "<|im_start|>user\né<\\|x<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert collect_by_key(formatted_df, "id", "formatted") == {
        1: expected,
        2: "",
        3: None,
    }
    span = {"start": expected.encode().index(b"A"), "length": 1}
    assert collect_by_key(formatted_df, "id", "loss_mask") == {
        1: [span],
        2: [],
        3: None,
    }


def test_adversarial_and_long_chats_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "% +",
        "🙂",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(i % 9)
        ]
        for i in range(300)
    ]
    chats += [
        [(None, None), ("assistant", None)],
        [("assistant", "<" + "\\" * 200_000 + "|")],
        EXPECTED_TURNS * 5_000,
    ]
    formatted_df = format_chats(spark.createDataFrame(enumerate(chats), TURNS_SCHEMA))
    masked_texts = extract_masked_texts(col("formatted"), col("loss_mask"))
    for row in records(
        formatted_df.select(
            "id", parse_turns("formatted").alias("turns"), masked_texts.alias("learned")
        )
    ):
        turns = [(role or "", text or "") for role, text in chats[row["id"]]]
        assert to_role_text_pairs(row["turns"]) == turns
        assert row["learned"] == [text for role, text in turns if role == "assistant"]


def test_aggregate_messages_orders_and_chunks_turns(spark):
    rows = [
        (1, 1, "b", "x"),
        (1, 1, "a", None),
        (1, 0, None, "y"),
        (1, 2, "a", "z"),
        (1, None, "a", "last"),
    ]
    rows += [(None, 0, "a", "twice")] * 2
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    aggregated_df = aggregate_messages(
        with_conflicting_columns(turns_df), turns_per_record=2
    ).orderBy("conv_id", "part")
    assert [
        (row.conv_id, list(map(tuple, row.record.messages)))
        for row in aggregated_df.collect()
    ] == [
        (None, [("a", "twice")] * 2),
        (1, [("", "y"), ("a", ""), ("b", "x")]),
        (1, [("a", "z")]),
        (1, [("a", "last")]),
    ]
