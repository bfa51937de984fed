"""Tests for token encoding, bin packing bounds and sequence assembly."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import records
from txnlens.llm import jobs, packing
from txnlens.llm.common import encoding
from txnlens.llm.common.bin_packing import best_fit_decreasing, lower_bound, repack


@cache
def tokenizer_and_encoder(
    name: str = jobs.TOKENIZER_FILE,
) -> tuple[Tokenizer, encoding.TokenEncoder]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer, encoding.TokenEncoder(tokenizer_path(name).read_text())


def reference_token_ids(text: str | None, name: str = jobs.TOKENIZER_FILE) -> list[int]:
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def assert_matches_tokenizer(texts: list[str], name: str = jobs.TOKENIZER_FILE) -> None:
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(" \n\t\r\x0b\x1c\x85\xa0 　'stlrE1.,é’日🙂", max_size=14),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_are_independent_of_pre_token_boundaries(texts):
    assert_matches_tokenizer(texts)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_each_tokenizer_after_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(encoding, "REMEMBERED_PRE_TOKENS", 5)
    for _ in range(2):
        assert_matches_tokenizer([text or "" for text in EDGE_CASE_TEXTS], name)


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(deadline=None, max_examples=200)
@given(st.data(), st.integers(1, 21))
def test_optimal_bin_count_is_between_lower_bound_and_heuristics(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    )
    for bins in (
        best_fit_decreasing(lengths, capacity),
        repack(lengths, 7 * np.arange(len(lengths)), capacity),
    ):
        assert (
            0 < np.bincount(bins, lengths).min()
            and np.bincount(bins, lengths).max() <= capacity
        )
        assert (
            lengths.sum() / capacity
            <= lower_bound(lengths, capacity)
            <= optimal_bin_count(list(lengths), capacity)
        )
        assert optimal_bin_count(list(lengths), capacity) <= bins.max() + 1


def test_dual_feasible_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 34), 100) == 15


def test_best_fit_selects_fullest_feasible_bin():
    assert list(best_fit_decreasing(np.array([7, 5, 4, 1]), 10)) == [0, 1, 1, 1]


def group_and_validate_sequences(
    packed_rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece["offset"]):
        sequence = sequences[piece["sequence_id"]]
        assert (
            piece["offset"]
            == sum(previous["length"] for previous in sequence)
            <= capacity - piece["length"]
        )
        sequence.append(piece)
    return sequences


def reference_pieces(corpus: list[dict], capacity: int) -> Counter:
    pieces = Counter()
    for row in corpus:
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            pieces[
                row["doc_id"],
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[start:end].tobytes()),
            ] += 1
    return pieces


def test_packing_job_preserves_all_tokens_and_is_near_optimal(spark, sample_dir):
    packed_rows = records(jobs.packed_sequences(spark, sample_dir))
    expected = reference_pieces(read_table_rows(sample_dir, "documents"), 1024)
    assert Counter(tuple(piece.values())[:5] for piece in packed_rows) == expected
    assert len(group_and_validate_sequences(packed_rows, 1024)) <= 1.005 * lower_bound(
        np.array([piece["length"] for piece in packed_rows]), 1024
    )


def test_packs_and_assembles_edge_case_documents(harsh):
    corpus_df = with_conflicting_columns(documents(harsh, EDGE_CASE_DOCUMENTS))
    pieces_df = packing.tokenize_and_split(
        corpus_df, tokenizer_path(jobs.TOKENIZER_FILE), 128, 2
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df), 128, partition_pieces=5
    )
    packed_rows = records(packed_df)
    actual = Counter(
        (*tuple(piece.values())[:4], zlib.crc32(piece["token_ids"]))
        for piece in packed_rows
    )
    assert actual == reference_pieces(EDGE_CASE_DOCUMENTS, 128)
    expected = {
        sequence_id: b"".join(piece["token_ids"] for piece in pieces)
        for sequence_id, pieces in group_and_validate_sequences(
            packed_rows, 128
        ).items()
    }
    assert {
        row["sequence_id"]: row["token_ids"]
        for row in records(packing.assemble_sequences(packed_df))
    } == expected


def test_exchanges_reduce_sequence_count_and_certified_flag_is_correct(spark):
    lengths = np.random.default_rng(3).integers(18, 55, 900)
    pieces_df = spark.createDataFrame(pa.table({"id": range(900), "length": lengths}))
    sequence_counts = []
    for exchanges in (0, 3):
        packed_rows = records(
            packing.pack_pieces(
                pieces_df, 100, partition_pieces=30, max_exchanges=exchanges
            )
        )
        assert sorted(piece["id"] for piece in packed_rows) == list(range(900))
        sequence_counts.append(len(group_and_validate_sequences(packed_rows, 100)))
        sequences_per_partition = Counter(
            pieces[0]["partition"]
            for pieces in group_and_validate_sequences(packed_rows, 100).values()
        )
        assert all(
            piece["certified"]
            == (sequences_per_partition[piece["partition"]] == piece["lower_bound"])
            for piece in packed_rows
        )
    assert sequence_counts[1] < sequence_counts[0]


def test_retains_rows_for_unpackable_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(None,), (0,), (11,), (10,), (10,)], "length int"
    )
    packed_rows = records(packing.pack_pieces(pieces_df, 10))
    assert Counter((piece["offset"], piece["certified"]) for piece in packed_rows) == {
        (None, None): 3,
        (0, True): 2,
    }
    assert len({piece["sequence_id"] for piece in packed_rows}) == 3
