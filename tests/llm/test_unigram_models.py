"""Tests for the segmentation lattice and the token counting and language identification built on it."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    generate_text,
    read_table_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, records
from txnlens.llm import jobs, language
from txnlens.llm.common.encoding import TokenEncoder
from txnlens.llm.common.lattice import MAX_WORD_BYTES, Lattice, PieceIndex, Trie
from txnlens.llm.common.splitting import (
    SplitTexts,
    extract_normalized_words,
    pre_tokenize,
)
from txnlens.llm.common.vocabulary import read_pieces, zipf_log_probs
from txnlens.llm.token_counts import count_tokens

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"bbbb",
    b"a\xff",
]
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES))))


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (index, len(piece))
        for index, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return (
        [
            [index, *rest]
            for index, size in prefixes
            for rest in enumerate_segmentations(word[size:])
        ]
        if word
        else [[]]
    )


def to_word_lists(split: SplitTexts) -> list[list[bytes]]:
    return pa.LargeListArray.from_arrays(
        split.bounds, split.distinct.take(split.codes)
    ).to_pylist()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from(b"ab\xff"), max_size=8).map(bytes), max_size=8)
)
def test_lattice_matches_brute_force_enumeration(words):
    lattice = Lattice(pa.array(words, pa.large_binary()), PieceIndex.of(PIECES))
    segmentations = [enumerate_segmentations(word) for word in words]
    scores = [
        np.array([LOG_PROBS[path].sum() for path in paths]) for paths in segmentations
    ]
    assert lattice.log_likelihoods(LOG_PROBS) == pytest.approx(
        [np.logaddexp.reduce(path_scores) for path_scores in scores]
    )
    token_counts, best_scores = lattice.best(LOG_PROBS)
    assert best_scores == pytest.approx([path_scores.max() for path_scores in scores])
    assert list(token_counts) == [
        len(paths[path_scores.argmax()])
        for paths, path_scores in zip(segmentations, scores, strict=True)
    ]
    expected = np.zeros(len(PIECES))
    for frequency, (paths, path_scores) in enumerate(
        zip(segmentations, scores, strict=True), 1
    ):
        for path, posterior in zip(
            paths, np.exp(path_scores - np.logaddexp.reduce(path_scores)), strict=True
        ):
            np.add.at(expected, path, frequency * posterior)
    assert lattice.expected_counts(
        LOG_PROBS, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected)


def test_trie_shares_nodes_for_common_prefixes():
    assert len(Trie.of(pa.array([b"tea", b"ten", b"te", b"in"])).parent) == 1 + len(
        "t te tea ten i in".split()
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        PieceIndex.of(PIECES[1:])


def test_normalized_words_are_lowercase_letter_sequences():
    texts = [(text or "").replace("İ", "I") for text in EDGE_CASE_TEXTS]
    expected = [
        [f" {word}".encode() for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
        for text in texts
    ]
    assert to_word_lists(extract_normalized_words(pa.array(texts), "LM")) == expected


def reference_viterbi(word: bytes, log_probs: dict[bytes, float]) -> tuple[float, int]:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        starts = [start for start in range(end) if word[start:end] in log_probs]
        candidates = [
            (best[start][0] + log_probs[word[start:end]], best[start][1] + 1)
            for start in starts
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def test_edge_case_token_counts_match_reference_viterbi(harsh):
    pieces = read_pieces(tokenizer_path(jobs.TOKENIZER_RANKS_FILE))
    log_probs = dict(zip(pieces, zipf_log_probs(len(pieces)), strict=True))
    counts_df = count_tokens(
        with_conflicting_columns(documents(harsh, EDGE_CASE_DOCUMENTS)), pieces
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    rows = records(counts_df)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        (pre_tokens,) = to_word_lists(
            pre_tokenize(pa.array([row["text"] or ""]), MAX_WORD_BYTES)
        )
        assert b"".join(pre_tokens).decode() == (row["text"] or "")
        results = [reference_viterbi(pre_token, log_probs) for pre_token in pre_tokens]
        assert (row["n_pre_tokens"], row["n_tokens"]) == (
            len(pre_tokens),
            sum(count for _, count in results),
        )
        assert row["log_prob"] == pytest.approx(sum(score for score, _ in results))


def test_count_tokens_handles_empty_input_and_null_text(spark):
    assert count_tokens(documents(spark, []), PIECES).count() == 0
    assert collect_by_key(
        count_tokens(documents(spark, [make_document(1, None)]), PIECES),
        "doc_id",
        "log_prob",
    ) == {1: 0}


def test_total_token_count_approximates_tokenizer(spark, sample_dir):
    texts = pa.array([row["text"] for row in read_table_rows(sample_dir, "documents")])
    ids, _ = TokenEncoder(tokenizer_path(jobs.TOKENIZER_FILE).read_text()).encode(texts)
    counts = collect_by_key(
        jobs.document_token_counts(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert len(counts) == len(texts)
    assert sum(counts.values()) == pytest.approx(len(ids), rel=0.05)


def test_language_identification_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = records(jobs.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 5
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_language_identification_handles_edge_case_documents(harsh):
    labeled_docs = [
        make_document(100 + i, generate_text(30, i, "абвгд"), "ru") for i in range(20)
    ]
    unlabeled_doc = make_document(99, generate_text(9, 77, "абвгд"), None)
    corpus_df = with_conflicting_columns(
        documents(harsh, [*EDGE_CASE_DOCUMENTS, *labeled_docs, unlabeled_doc])
    )
    model = language.train_language_model(
        corpus_df, PIECES, texts_per_language=10, iterations=1
    )
    assert model.languages == ("en", "ru")
    assert np.exp(model.log_probs).sum(axis=1) == pytest.approx(1)
    predictions = records(language.identify_language(corpus_df, model))
    for row in predictions:
        has_letter = bool(regex.search(r"\p{L}", row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter and 0 <= row[
            "score"
        ] <= has_letter
    assert {
        row["doc_id"]: row["lang_pred"]
        for row in predictions
        if row["doc_id"] in (20, 99)
    } == {20: "en", 99: "ru"}
    identified_df = language.drop_unidentified(corpus_df, model)
    assert identified_df.columns == corpus_df.columns
    assert Counter(row.text for row in identified_df.collect()) == Counter(
        row["text"] for row in predictions if row["score"] >= 0.5
    )


def test_drops_only_documents_in_unseen_scripts(spark, sample_dir):
    corpus_df = jobs.read_table(spark, sample_dir, "documents")
    unseen_script_docs = [
        make_document(-1 - i, generate_text(40, i, alphabet))
        for i, alphabet in enumerate(["αβγδεο", "абвгде", "日本語中文"])
    ]
    identified_df = language.drop_unidentified(
        corpus_df.union(documents(spark, unseen_script_docs)),
        jobs.fit_language_model(corpus_df),
    )
    assert set(collect_by_key(identified_df, "doc_id", "lang")) == set(
        collect_by_key(corpus_df, "doc_id", "lang")
    )


def test_breaks_language_ties_alphabetically(spark):
    corpus_df = documents(
        spark, [make_document(i, "same words", lang) for i, lang in enumerate("cab")]
    )
    model = language.train_language_model(corpus_df, PIECES, iterations=1)
    prediction = language.identify_language(corpus_df, model).first()
    assert prediction.lang_pred == "a" and math.isclose(prediction.score, 1 / 3)
    assert language.drop_unidentified(corpus_df, model).count() == 0


def test_empty_training_set_yields_undetermined_language(spark):
    model = language.train_language_model(documents(spark, []), PIECES)
    corpus_df = documents(spark, [make_document(1, "words"), make_document(2, "123")])
    assert collect_by_key(
        language.identify_language(corpus_df, model), "doc_id", "lang_pred"
    ) == {1: "und", 2: "und"}
    assert [
        row.doc_id for row in language.drop_unidentified(corpus_df, model).collect()
    ] == [1]
