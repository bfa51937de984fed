"""Test Sainte-Lague apportionment against sequential allocation, and source mixes against their targets."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, records
from txnlens.llm import jobs, mixing
from txnlens.llm.common.columns import word_count

CORPUS = [
    make_document(i, generate_text(1 + i % 40, i), source="abc"[min(i % 10, 2)])
    for i in range(600)
]
MIX_CONFIG = mixing.MixConfig({"a": 5, "b": 1, "c": 4}, block_tokens=16, shards=5)


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6).filter(any),
    st.lists(st.integers(0, 80), min_size=1),
)
def test_sainte_lague_matches_sequential_allocation(weights, totals):
    expected = [[0] * len(weights)]
    for _ in range(max(totals)):
        allocation = list(expected[-1])
        allocation[
            max(
                range(len(weights)),
                key=lambda i: Fraction(weights[i], 2 * allocation[i] + 1),
            )
        ] += 1
        expected.append(allocation)
    actual = mixing.allocate_sainte_lague(np.array(weights, float), sorted(totals))
    assert actual.T.tolist() == [expected[total] for total in sorted(totals)]


def test_capped_targets_redistribute_excess():
    assert list(
        mixing.compute_capped_targets(
            np.array([2.0, 1, 1, 0]), np.array([10, 30, 99, 99]), 100
        )
    ) == [10, 30, 60, 0]
    assert list(
        mixing.compute_capped_targets(np.array([1.0, 1]), np.array([3, 0]), 100)
    ) == [3, 0]


def test_source_mix_job_meets_targets_within_one_block(spark, sample_dir):
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    mixed = records(jobs.source_mix(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in mixed} == sizes
    sources = sorted({row["source"] for row in mixed})
    weights = [1 + i % 3 for i in range(len(sources))]
    for source, weight in zip(sources, weights, strict=True):
        source_rows = [row for row in mixed if row["source"] == source]
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        assert source_rows[0]["target"] == pytest.approx(
            sum(sizes.values()) * weight / sum(weights)
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= jobs.DEFAULT_MIX.block_tokens
        )


def test_spans_fill_shard_quotas_within_repeat_limit(harsh):
    shard_tokens = defaultdict(Counter)
    token_counts = Counter()
    sizes = Counter()
    for row in records(
        mixing.mix_sources(documents(harsh, CORPUS), MIX_CONFIG, word_count("text"))
    ):
        sizes[row["source"]] += len(split_words(row["text"]))
        for shard, start, length in (span.values() for span in row["spans"]):
            assert 0 <= start < start + length <= len(split_words(row["text"]))
            shard_tokens[row["source"]][shard] += length
            token_counts.update(
                (row["source"], row["doc_id"], token)
                for token in range(start, start + length)
            )
    for source in mixing.plan_mix(sizes, MIX_CONFIG).to_pylist():
        sampled_sizes = [
            shard_tokens[source["name"]][shard] for shard in range(MIX_CONFIG.shards)
        ]
        assert list(np.cumsum(sampled_sizes)) == source["shard_ends"]
        assert all(
            tokens % 16 == 0 and abs(tokens - source["target"] / 5) < 32
            for tokens in sampled_sizes[:-1]
        )
    assert {(source, count) for (source, _, _), count in token_counts.items()} == {
        ("a", 3),
        ("b", 1),
        ("b", 2),
        ("c", 1),
    }


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def sample_spans(session, rows: list[dict], seed: int) -> dict:
        mixed_df = mixing.mix_sources(
            documents(session, rows), replace(MIX_CONFIG, seed=seed), word_count("text")
        )
        return collect_by_key(mixed_df, "doc_id", "spans")

    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    assert (
        sample_spans(spark, CORPUS, 1)
        == sample_spans(single_partition_session, CORPUS[::-1], 1)
        != sample_spans(spark, CORPUS, 2)
    )


def test_resampled_documents_approximate_targets(spark):
    sizes, sampled_sizes = Counter(), Counter()
    resampled = records(
        mixing.resample_documents(
            documents(spark, CORPUS), MIX_CONFIG, word_count("text")
        )
    )
    for totals, rows in ((sizes, CORPUS), (sampled_sizes, resampled)):
        for row in rows:
            totals[row["source"]] += len(split_words(row["text"]))
    assert all(row == CORPUS[row["doc_id"]] for row in resampled)
    assert max(Counter(row["doc_id"] for row in resampled).values()) == 3
    assert all(
        abs(sampled_sizes[row["name"]] - row["target"]) < 40 + 16
        for row in mixing.plan_mix(sizes, MIX_CONFIG).to_pylist()
    )


def test_mix_sources_handles_edge_cases(spark):
    corpus_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, make_document(50, "", source="hollow")])
    )
    mixed = records(mixing.mix_sources(corpus_df, jobs.DEFAULT_MIX, word_count("text")))
    assert len(mixed) == len(EDGE_CASE_DOCUMENTS) + 1
    for row in mixed:
        assert 0 <= row["taken"] <= 3 * len(split_words(row["text"]))
        assert (
            abs(
                sum(
                    other["taken"]
                    for other in mixed
                    if other["source"] == row["source"]
                )
                - row["target"]
            )
            < 64
        )
        assert row["source"] is None or row["target"] == 3 * row["source_size"]
    total = sum(len(split_words(row["text"])) for row in mixed)
    assert sum(
        {row["source"]: row["target"] for row in mixed}.values()
    ) == pytest.approx(total)
    assert (
        records(
            mixing.mix_sources(documents(spark, []), MIX_CONFIG, word_count("text"))
        )
        == []
    )
