"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import records
from txnlens.llm import jobs
from txnlens.workspace import materialize


def collect_stage_results(spark, docs_df, data_dir: str) -> list[list[dict]]:
    results, input_columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(records(docs_df))
    return results


def test_each_stage_produces_expected_output(spark, sample_dir):
    input_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }
    *stage_outputs, pieces = collect_stage_results(
        spark, jobs.read_table(spark, sample_dir, "documents"), sample_dir
    )
    assert all(
        row == input_by_id[row["doc_id"]] for rows in stage_outputs for row in rows
    )
    non_toxic, identified, deduplicated, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert (
        set(input_by_id)
        > set(non_toxic)
        >= set(identified)
        > set(deduplicated)
        > set(mixed)
    )

    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_table_rows(sample_dir, "labels")
    )
    assert (
        retention_counts[1, True] < retention_counts[1, False] / 4
        and retention_counts[0, False] < retention_counts[0, True] / 100
    )
    assert len(identified) > 0.99 * len(non_toxic)
    assert (
        len({input_by_id[doc_id]["text"] for doc_id in deduplicated})
        == deduplicated.total()
        > 0.8 * len(identified)
    )
    assert 1 < max(mixed.values()) <= 3
    assert Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == mixed

    pipeline_output = records(corpus_pipeline.run(spark, sample_dir))
    assert Counter(piece["ids_crc32"] for piece in pipeline_output) == Counter(
        piece["ids_crc32"] for piece in pieces
    )


@pytest.mark.parametrize("corpus", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, sample_dir, corpus):
    *_, mixed_rows, pieces = collect_stage_results(
        spark, with_conflicting_columns(documents(spark, corpus)), sample_dir
    )
    assert bool(mixed_rows) == bool(corpus)
    packed_counts = Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0)
    assert packed_counts == Counter(row["doc_id"] for row in mixed_rows)
