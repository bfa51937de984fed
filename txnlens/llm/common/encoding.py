"""Encode Arrow batches of text into token IDs on executors."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from txnlens.llm.common.splitting import (
    binary_array,
    flatten,
    pre_tokenize,
    find_token_boundaries,
)

REMEMBERED_PRE_TOKENS = 1_000_000
_PARTS_PER_STRING = 64
_STRINGS_PER_CALL = 256


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """True if tokens reproduce the input bytes exactly and never cross a boundary from ``find_token_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(tokenizer.model, BPE)
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


class TokenEncoder:
    """Produces the same token IDs as a ``tokenizers`` definition, treating special tokens in the input as plain text.

    Most words in a corpus repeat, so for byte-level BPE, pre-tokens are cached and only cache misses
    are sent to the tokenizer. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core. By default the library starts one thread per machine core, each with its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembers = _is_plain_byte_level(self._tokenizer)
        if self._remembers:
            # Disable the library's cache: it would never be hit, and it stays in worker memory after the tokenizer is freed.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        encode_batch = self._tokenizer.encode_batch_fast
        batches = (
            strings[start : start + _STRINGS_PER_CALL]
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        token_ids = [
            encoding.ids
            for batch in batches
            for encoding in encode_batch(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(token_ids), np.uint32), np.cumsum(
            [0, *map(len, token_ids)]
        )

    def _learn(self, parts: pa.Array) -> None:
        """Encode and cache new pre-tokens, concatenating them at guaranteed token boundaries to reduce tokenizer calls."""
        data, offsets = flatten(parts)
        is_split_point = ~find_token_boundaries(data, offsets)[offsets]
        is_split_point[::_PARTS_PER_STRING] = is_split_point[-1] = True
        token_ids, _ = self._encode_whole(binary_array(data, offsets[is_split_point]))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), offsets, side="right"
        )
        self._known = pa.concat_arrays([self._known, parts])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.LargeListArray.from_arrays(token_offsets, token_ids)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and their offsets: the start of each text, then the end of the last."""
        if not self._remembers:
            return self._encode_whole(texts)
        if len(self._known) > REMEMBERED_PRE_TOKENS:
            self._forget()
        pre_tokens = pre_tokenize(texts)
        batch_indices = (
            pc.index_in(self._known, pre_tokens.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pre_tokens.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(pre_tokens.distinct.take(cache_misses))
        token_ids = self._known_ids.take(cache_indices[pre_tokens.codes])
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[pre_tokens.bounds],
        )
