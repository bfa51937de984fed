"""Split Arrow text batches into dictionary-encoded words within tasks, so each distinct word is processed once."""

import string
import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ASCII_LETTER = _build_byte_mask(string.ascii_letters.encode())
_ASCII_SPACE = _build_byte_mask(b" \t\n\v\f\r")
# Also matches the ASCII separator control characters and the UTF-8 lead bytes of non-ASCII whitespace.
_MAYBE_SPACE = _ASCII_SPACE | _build_byte_mask(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")


class SplitTexts(NamedTuple):
    """Dictionary-encoded words: ``codes[bounds[i]:bounds[i + 1]]`` indexes the words of text ``i`` in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return np.bincount(self.owners(), values[self.codes], len(self.bounds) - 1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``chunk_bytes`` bytes to bound memory usage."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_at_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    word_offsets: np.ndarray,
    max_bytes: int | None,
) -> SplitTexts:
    if max_bytes:
        too_long = np.flatnonzero(np.diff(word_offsets) > max_bytes)
        extra_offsets = [
            np.arange(word_offsets[i] + max_bytes, word_offsets[i + 1], max_bytes)
            for i in too_long
        ]
        word_offsets = (
            np.sort(np.concatenate([word_offsets, *extra_offsets]))
            if extra_offsets
            else word_offsets
        )
    encoded = binary_array(data, word_offsets).dictionary_encode()
    return SplitTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including both ends, that are guaranteed byte-level BPE token boundaries.

    Boundaries fall before an ASCII whitespace character that precedes a word in the same text, after
    that character unless it is a plain space, and between an ASCII letter and a following ASCII non-letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    precedes_word = _ASCII_SPACE[prev_bytes] & ~_MAYBE_SPACE[next_bytes]
    precedes_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_letter = _ASCII_LETTER[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (precedes_word & (prev_bytes != ord(" "))) | (
        is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    )
    is_boundary[:-2] |= precedes_word
    return is_boundary


def pre_tokenize(texts: pa.Array, max_bytes: int | None = None) -> SplitTexts:
    """Split texts losslessly using ``find_token_boundaries``, also splitting long segments every ``max_bytes``."""
    data, offsets = flatten(texts)
    is_boundary = find_token_boundaries(data, offsets)
    is_boundary[offsets] = True
    return _split_at_offsets(data, offsets, np.flatnonzero(is_boundary), max_bytes)


def _unicode_category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a byte mask of the characters whose Unicode category starts with a letter in ``categories``."""
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.union1d(
        np.arange(256), np.flatnonzero(np.bincount(code_points))
    )
    in_category = np.zeros(distinct_code_points[-1] + 1, bool)
    in_category[distinct_code_points] = [
        unicodedata.category(chr(cp))[0] in categories
        for cp in distinct_code_points.tolist()
    ]
    mask = in_category[data]
    mask[non_ascii_indices] = np.repeat(
        in_category[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return mask


def extract_normalized_words(
    texts: pa.Array, categories: str, max_bytes: int | None = None
) -> SplitTexts:
    """Return the lowercased runs of characters in the Unicode ``categories``, each prefixed with one space.

    Long words are also split every ``max_bytes``.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.large_string()))
    data, offsets = flatten(pc.utf8_replace_slice(lowercased, 0, 0, " "))
    in_word = _unicode_category_mask(data, categories)
    precedes_word = np.roll(in_word, -1) & ~in_word
    keep_mask = in_word | precedes_word
    word_bytes = data[keep_mask]
    word_starts = np.flatnonzero(precedes_word[keep_mask])
    word_bytes[word_starts] = ord(" ")
    word_offsets = np.append(word_starts, len(word_bytes))
    return _split_at_offsets(
        word_bytes,
        word_offsets[np.searchsorted(np.flatnonzero(precedes_word), offsets)],
        word_offsets,
        max_bytes,
    )
