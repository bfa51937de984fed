"""Tests for shard load balancing, group co-location, slot contiguity and output files."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import records
from txnlens.llm import jobs, sharding


def compute_shard_imbalance(rows: list[dict], load_col: str | None) -> float:
    """Return (max - min) / mean of the shard loads, using row counts if ``load_col`` is ``None``."""
    totals = np.bincount(
        [row["shard"] for row in rows],
        [row[load_col] if load_col else 1 for row in rows],
    )
    return np.ptp(totals) / totals.mean()


def assert_contiguous_slots(rows: list[dict]) -> None:
    expected = {
        (shard, slot)
        for shard, size in Counter(row["shard"] for row in rows).items()
        for slot in range(size)
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected


def find_split_groups(rows: list[dict], group_col: str) -> list:
    shards_by_group = defaultdict(set)
    for row in rows:
        shards_by_group[row[group_col]].add(row["shard"])
    return [group for group, shards in shards_by_group.items() if len(shards) > 1]


def test_assigns_group_to_shard_with_highest_dot_product():
    remaining_capacity = np.array([[0.9, 0.1, 0.1], [0.5, 0.1, 0.9], [0.05, 1.0, 1.0]])
    assert list(
        sharding.place(
            np.array([[0.2, 0.0, 0.01], [0.1, 0.0, 0.4]]), remaining_capacity
        )
    ) == [0, 1]
    assert np.allclose(remaining_capacity[1], [0.4, 0.1, 0.5])


def test_shard_plan_balances_bytes_tokens_and_rows(spark, sample_dir):
    plan = records(jobs.shard_plan(spark, sample_dir), "doc_id")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert [tuple(row.values())[:4] for row in plan] == expected
    assert {row["shard"] for row in plan} == set(range(24))
    one_row_imbalance = 24 / len(plan)
    assert compute_shard_imbalance(plan, "size") < one_row_imbalance
    assert (
        compute_shard_imbalance(plan, "tokens") < 3 * one_row_imbalance
        and compute_shard_imbalance(plan, None) < 5 * one_row_imbalance
    )
    assert find_split_groups(plan, "text_crc32") == []
    assert_contiguous_slots(plan)


def test_splits_only_groups_exceeding_shard_capacity(spark):
    skewed_text = generate_text(30, 0)
    corpus = [
        make_document(i, generate_text(5 + i % 50, i % 1800 + 1)) for i in range(2_000)
    ] + [make_document(7, skewed_text)] * 1_000
    plans = [
        records(
            sharding.assign_shards(
                sharding.add_load_metrics(input_df), 8, lane_groups=400
            ),
            "shard",
            "slot",
        )
        for input_df in (
            documents(spark, corpus),
            documents(spark, corpus[::-1]).repartition(3),
        )
    ]
    assert plans[0] == plans[1] and len(plans[0]) == len(corpus)
    assert find_split_groups(plans[0], "text") == [skewed_text]
    assert compute_shard_imbalance(plans[0], "size") < 0.01
    assert_contiguous_slots(plans[0])


def test_writes_edge_case_documents_in_slot_order(harsh, tmp_path):
    assigned_df = sharding.assign_shards(
        sharding.add_load_metrics(
            with_conflicting_columns(documents(harsh, EDGE_CASE_DOCUMENTS))
        ),
        3,
    )
    sharding.write_shards(assigned_df, str(tmp_path / "out"))
    written_rows = []
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        shard_rows = [
            row
            for path in sorted(shard_dir.glob("part-*"))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += shard_rows
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        (row["doc_id"], row["text"]) for row in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_produces_empty_shard_plan(spark):
    assert (
        records(
            sharding.assign_shards(sharding.add_load_metrics(documents(spark, [])), 4)
        )
        == []
    )
