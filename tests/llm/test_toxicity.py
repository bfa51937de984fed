"""Tests for the toxicity classifier's FTRL updates, feature extraction and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records
from txnlens.llm import jobs, toxicity


def test_ftrl_updates_match_published_algorithm():
    config = toxicity.FtrlConfig(alpha=0.5, l1=0.4, l2=0.1)
    z = [0.0] * 3
    squared_grad_sums = [0.0] * 3

    def compute_weight(i: int) -> float:
        denominator = (
            config.beta + math.sqrt(squared_grad_sums[i])
        ) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    optimizer = toxicity.FtrlOptimizer(config)
    for example, label in [({0: 1, 1: 0.5}, 1), ({1: 2, 2: 0.01}, 0)] * 5:
        optimizer.update(
            np.array(list(example)), np.array(list(example.values())), label
        )
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in example.items())
                )
            )
            - label
        )
        for i, value in example.items():
            updated_sum = squared_grad_sums[i] + (error * value) ** 2
            z[i] += error * value - (
                math.sqrt(updated_sum) - math.sqrt(squared_grad_sums[i])
            ) / config.alpha * compute_weight(i)
            squared_grad_sums[i] = updated_sum
    assert list(optimizer.model().buckets) == [0, 1]
    assert optimizer.model().weights == pytest.approx(
        [compute_weight(0), compute_weight(1)], rel=1e-4
    )


def test_extracts_word_stem_and_pair_features_per_text():
    text_indices, buckets, _ = toxicity.features(
        pa.array(["One two, three four", "", "five"])
    )
    assert list(np.bincount(buckets[text_indices == 0] >> toxicity.HASH_BITS)) == [
        4,
        4,
        3,
        2,
        1,
        1,
    ]
    assert list(np.bincount(text_indices)[1:]) == [1, 3]


@pytest.fixture(scope="module")
def phrase_model(spark):
    # The synthetic toxic phrase is the skip-gram "blor <any word> vex". The reverse order is non-toxic.
    def make_example(doc_id: int) -> dict:
        first, second = ("blor", "vex") if doc_id % 3 == 0 else ("vex", "blor")
        return make_document(
            doc_id,
            f"{generate_text(doc_id % 20, doc_id)} {first} {generate_text(1, -doc_id)} {second} {generate_text(10, 1000 + doc_id)}",
        )

    label = when(col("doc_id") % 50 > 0, col("doc_id") % 3 == 0)
    train_df = with_conflicting_columns(
        documents(spark, list(map(make_example, range(600))))
    ).withColumn("toxic", label)
    return toxicity.train_toxicity_model(
        train_df, settings=toxicity.FtrlConfig(examples_per_learner=250)
    )


def test_learns_skip_gram_with_sparse_weights(spark, phrase_model):
    docs_df = documents(
        spark,
        [
            make_document(1, "so BLOR unseen vex!"),
            make_document(2, "so vex unseen blor"),
        ],
    )
    assert collect_by_key(
        toxicity.score_toxicity(docs_df, phrase_model), "doc_id", "predicted"
    ) == {1: 1, 2: 0}
    assert [
        row.doc_id for row in toxicity.drop_toxic(docs_df, phrase_model).collect()
    ] == [2]
    assert len(phrase_model.buckets) < 100


def test_trains_on_and_scores_edge_case_documents(harsh):
    corpus_df = with_conflicting_columns(documents(harsh, EDGE_CASE_DOCUMENTS * 3))
    train_df = corpus_df.withColumn("toxic", col("doc_id") == 4)
    model = toxicity.train_toxicity_model(
        train_df, settings=toxicity.FtrlConfig(l1=0.1)
    )
    scored_rows = records(toxicity.score_toxicity(corpus_df, model))
    assert len(scored_rows) == 3 * len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["doc_id"] == 4)
        for row in scored_rows
    )
    assert len({(row["text"] or "", row["score"]) for row in scored_rows}) == len(
        {row["text"] or "" for row in scored_rows}
    )
    assert toxicity.drop_toxic(corpus_df, model).columns == corpus_df.columns


def test_empty_training_set_yields_zero_scores(spark):
    model = toxicity.train_toxicity_model(
        documents(spark, []).withColumn("toxic", lit(1))
    )
    assert collect_by_key(
        toxicity.score_toxicity(documents(spark, [make_document(1, "x")]), model),
        "doc_id",
        "score",
    ) == {1: 0}


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    larger_sample_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(larger_sample_dir, "labels")
    }
    held_out_rows = [
        row
        for row in records(jobs.toxicity_scores(spark, larger_sample_dir))
        if row["held_out"]
    ]
    toxic_predictions, non_toxic_predictions = (
        [
            row["predicted"]
            for row in held_out_rows
            if labels.get(row["doc_id"]) == label
        ]
        for label in (1, 0)
    )
    assert np.mean(toxic_predictions) >= 0.9 and np.mean(non_toxic_predictions) <= 0.01
