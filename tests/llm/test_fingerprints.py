"""Test MinHash fingerprints against a reference implementation and exact Jaccard similarities."""

import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, lit, std

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, records
from txnlens.llm.fingerprints import (
    MinHashConfig,
    add_fingerprints,
    fingerprint,
    estimate_jaccard,
    to_hex,
)


def signed_hash(data: bytes, seed: int = 42) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data, seed % 2**64), signed=True)


def reference_fingerprint(text: str | None, config: MinHashConfig) -> str:
    def get_bin_index(hash_value: int) -> int:
        return (hash_value + 2**63) * config.bins >> 64

    def compute_probe_hash(bin_index: int, attempt: int) -> int:
        return signed_hash(
            struct.pack("<i", attempt), signed_hash(struct.pack("<i", bin_index))
        )

    def get_bin_value(bin_index: int) -> int:
        probes = [
            get_bin_index(compute_probe_hash(bin_index, attempt))
            for attempt in range(6)
        ]
        probes += sorted(
            range(config.bins),
            key=lambda candidate: compute_probe_hash(bin_index, candidate + 6),
        )
        return (
            next((min_hashes[i] for i in [bin_index, *probes] if i in min_hashes), 0)
            % 2**config.bits
        )

    hashes = [
        signed_hash(shingle.encode())
        for shingle in build_shingles(text, config.shingle_words)
    ]
    min_hashes = {
        get_bin_index(hash_value): hash_value
        for hash_value in sorted(hashes, reverse=True)
    }
    packed = sum(
        get_bin_value(bin_index) << bin_index * config.bits
        for bin_index in range(config.bins)
    )
    return "".join(
        f"{packed >> shift & 2**64 - 1:016x}"
        for shift in range(0, config.bins * config.bits, 64)
    )


@pytest.mark.parametrize(
    "shape", [MinHashConfig(), MinHashConfig(shingle_words=2, bins=64, bits=2)]
)
def test_fingerprints_match_reference_on_edge_cases(spark, shape):
    fingerprints_df = add_fingerprints(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)).repartition(2),
        shape,
    )
    assert "Python" not in get_physical_plan(fingerprints_df)
    rows = records(fingerprints_df.select("text", to_hex("fingerprint").alias("hex")))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(row["hex"] == reference_fingerprint(row["text"], shape) for row in rows)


@pytest.mark.parametrize(
    ("shape", "words"),
    [(MinHashConfig(), 20), (MinHashConfig(), 600), (MinHashConfig(bits=1), 60)],
)
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, shape, words):
    pairs = [
        [
            f"{generate_text(words, i)} {generate_text(words // 2, 1000 * side + i)}"
            for side in (1, 2)
        ]
        for i in range(120)
    ]
    shingle_sets = [[set(build_shingles(text, 5)) for text in pair] for pair in pairs]
    expected_mean = np.mean(
        [len(left & right) / len(left | right) for left, right in shingle_sets]
    )
    estimate = estimate_jaccard(
        fingerprint("one", shape), fingerprint("other", shape), shape
    )
    mean, stddev = (
        spark.createDataFrame(pairs, ["one", "other"])
        .agg(avg(estimate), std(estimate))
        .first()
    )
    assert mean == pytest.approx(expected_mean, abs=0.025) and stddev < 0.1


def test_jaccard_estimate_handles_equal_empty_and_null_inputs(spark):
    pairs = [("a b", " a\nb "), (None, ""), ("", generate_text(99, 1))]
    left = fingerprint("one")
    right = fingerprint("other")
    null_fingerprint = lit(None).cast("array<long>")
    estimates_df = spark.createDataFrame(pairs, ["one", "other"]).select(
        estimate_jaccard(left, right), estimate_jaccard(left, null_fingerprint)
    )
    assert list(map(tuple, estimates_df.collect())) == [
        (1, None),
        (1, None),
        (pytest.approx(0, abs=0.05), None),
    ]
    assert add_fingerprints(documents(spark, [])).count() == 0


def test_config_rejects_non_power_of_two_bins():
    with pytest.raises(ValueError, match="powers of two"):
        MinHashConfig(bins=100)
