"""Small test corpora and helpers. All text is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key draw size score Predicted lang_pred shard slot group tokens offset length item node identity rank "
    "target taken spans n_tokens fingerprint partition sequence_id total slice label name odd.name"
).split()


def generate_text(num_words: int, seed: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int) -> list[str]:
    words = split_words(text)
    return [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    ]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "One",
    "It's  two   spaces,\n\nlines\r\n\tand a tab \n",
    "ÉCOLE Straße İstanbul ǅ no break 　wide \x1c\x85 \x00 nul\x0bform\x0cfeed",
    "日本語のテキスト 🙂🙂 é Привет, мир",
    "<|endoftext|> <|im_end|>'s 'll",
    "x" * 3_000,
]
EDGE_CASE_DOCUMENTS = [
    *(make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    make_document(20, generate_text(30_000, 1), lang=None, source=None),
    make_document(None, generate_text(40, 2)),
    make_document(None, None, None, None),
    *[make_document(21, generate_text(50, 3), source="")] * 3,
    make_document(21, generate_text(50, 4)),
    make_document(-5, generate_text(50, 3)),
]


def documents(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which cannot be sorted or hashed, with names that collide with the operators' columns."""
    map_col = create_map(lit("k"), lit("v"))
    return df.select(
        "*",
        *(
            map_col.alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using brute-force label propagation."""
    labels, changed = list(range(num_nodes)), True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
