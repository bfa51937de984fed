"""Compact document fingerprints using one-permutation MinHash, implemented as native column expressions.

Each shingle is hashed once. The leading bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the
lowest bits of each bin are stored, and ``estimate_jaccard`` corrects for the resulting collisions (Li and
König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnlens.llm.common.columns import let, shingle_hashes

WORD_BITS = 64
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. A fingerprint has ``bins`` values of ``bits`` bits each, packed into 64-bit words."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < WORD_BITS
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole words, with at most 32 bits."
            )

    @property
    def shifts(self) -> range:
        """The bit offsets of the bins within a packed word."""
        return range(0, WORD_BITS, self.bits)

    def bin_of(self, hash_value: Column) -> Column:
        """Return the bin index of a signed hash. The index is non-decreasing in the hash value."""
        return (
            shiftright(hash_value, WORD_BITS + 1 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )


def _previous_bin(
    sorted_hashes: Column, index: Column, config: MinHashConfig
) -> Column:
    return coalesce(config.bin_of(get(sorted_hashes, index - 1)), lit(-1))


def _bin_minima(hashes: Column, config: MinHashConfig) -> Column:
    """Return the minimum hash of each non-empty bin, in bin order."""

    def keep_first_per_bin(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, index: config.bin_of(value)
            > _previous_bin(sorted_hashes, index, config),
        )

    return let(sort_array(hashes), keep_first_per_bin)


def _densify(minima: Column, config: MinHashConfig) -> Column:
    """Return one hash per bin, filling empty bins from the minima of the non-empty ones."""

    def pad_empty_bins(value: Column, index: Column) -> Column:
        gap = config.bin_of(value) - _previous_bin(minima, index, config) - 1
        return concat(array_repeat(lit(None).cast("long"), gap), array(value))

    def fill_bin(bin_values: Column, bin_id: Column) -> Column:
        probes = [
            get(bin_values, config.bin_of(xxhash64(bin_id, lit(attempt))))
            for attempt in range(_DIRECT_PROBES)
        ]
        # Further probes would visit the bins in a random order that depends only on this bin. Ranking the
        # non-empty bins by hash samples that order directly and terminates no matter how few there are.
        ranks = transform(
            minima,
            lambda value: xxhash64(bin_id, config.bin_of(value) + _DIRECT_PROBES),
        )
        fallback = let(
            ranks, lambda rank_values: element_at(minima, _argmin(rank_values))
        )
        return coalesce(get(bin_values, bin_id), *probes, fallback)

    bin_ids = sequence(lit(0), lit(config.bins - 1))
    padded_minima = flatten(transform(minima, pad_empty_bins))
    return let(
        padded_minima,
        lambda bin_values: transform(
            bin_ids, lambda bin_id: fill_bin(bin_values, bin_id)
        ),
    )


def _argmin(values: Column) -> Column:
    return array_position(values, array_min(values)).cast("int")


def _pack_bits(values: Column, config: MinHashConfig) -> Column:
    def pack_word(start: Column) -> Column:
        low_bits = (
            get(values, start + i).bitwiseAND((1 << config.bits) - 1)
            for i in range(len(config.shifts))
        )
        return reduce(
            lambda acc, x: acc.bitwiseOR(x), map(shiftleft, low_bits, config.shifts)
        )

    return transform(
        sequence(lit(0), lit(config.bins - 1), lit(len(config.shifts))), pack_word
    )


def fingerprint(text: Column | str, config: MinHashConfig = MinHashConfig()) -> Column:
    """Return the MinHash fingerprint of the full text's set of word shingles as an array of 64-bit words.

    A text shorter than the shingle size is treated as one shingle. Null texts and texts without words
    get an all-zero fingerprint, so they match each other and no other text.
    """

    def encode_minima(minima: Column) -> Column:
        packed = let(
            _densify(minima, config), lambda values: _pack_bits(values, config)
        )
        zeros = array_repeat(lit(0).cast("long"), config.bins // len(config.shifts))
        return when(size(minima) > 0, packed).otherwise(zeros)

    return let(
        _bin_minima(shingle_hashes(text, config.shingle_words), config), encode_minima
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, config: MinHashConfig = MinHashConfig()
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null."""
    low_bit_mask = lit(
        sum(1 << shift for shift in config.shifts) if config.bits > 1 else -1
    ).cast("long")

    def add_mismatches(total: Column, xor_word: Column) -> Column:
        shifted = (shiftrightunsigned(xor_word, bit) for bit in range(config.bits))
        return total + bit_count(
            reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(low_bit_mask)
        )

    xor_words = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
    mismatch_count = aggregate(xor_words, lit(0), add_mismatches)
    # Probability that two different hashes still differ after truncation to their lowest bits.
    no_collision_prob = 1 - 2.0**-config.bits
    return let(
        1 - mismatch_count / (config.bins * no_collision_prob),
        lambda estimate: when(estimate < 0, 0.0).otherwise(estimate),
    )


def to_hex(words: Column | str) -> Column:
    """Encode an array of 64-bit words as a lowercase hex string with 16 digits per word."""
    return lower(
        array_join(transform(words, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def add_fingerprints(
    documents: DataFrame, config: MinHashConfig = MinHashConfig(), *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Identical texts get identical fingerprints."""
    return documents.withColumn("fingerprint", fingerprint(text, config))
