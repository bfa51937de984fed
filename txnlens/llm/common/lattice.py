"""Segmentation lattice of vocabulary pieces, built over a trie of the input words.

Each trie node represents a prefix, and a forward score depends only on that prefix, so words with a
common prefix share computation. Operations are vectorized across all words in a batch and process
one trie level at a time.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlens.llm.common.splitting import flatten

# Callers split longer words into chunks of this size, which bounds the trie depth.
MAX_WORD_BYTES = 256
ROOT = 0


class Trie(NamedTuple):
    """Byte trie with nodes numbered in level order, and lexicographically by prefix within each level."""

    parent: np.ndarray
    byte: np.ndarray
    level_ends: np.ndarray
    terminal: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Trie":
        """Build a trie from ``words``. Word ``i`` ends at node ``terminal[i]``."""
        data, offsets = flatten(words)
        lengths = np.diff(offsets)
        parents = [np.array([ROOT])]
        labels = [np.zeros(1, np.uint8)]
        level_ends = [1]
        current_nodes = np.full(len(words), ROOT)
        active_words = pc.sort_indices(words).to_numpy().astype(np.intp)
        for depth in range(lengths.max(initial=0)):
            active_words = active_words[lengths[active_words] > depth]
            parent = current_nodes[active_words]
            byte = data[offsets[active_words] + depth]
            is_new = np.diff(parent * 256 + byte, prepend=-1) != 0
            current_nodes[active_words] = level_ends[-1] - 1 + np.cumsum(is_new)
            parents.append(parent[is_new])
            labels.append(byte[is_new])
            level_ends.append(level_ends[-1] + len(parents[-1]))
        return cls(
            np.concatenate(parents),
            np.concatenate(labels),
            np.array(level_ends),
            current_nodes,
        )


class PieceIndex(NamedTuple):
    """Vocabulary trie stored as a bitmap over (node, byte). A child's node ID is the rank of its bit."""

    bitmap: np.ndarray
    bits_before: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceIndex":
        """Index ``pieces``, which must include all 256 single bytes so that any word can be segmented."""
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("The vocabulary must hold all 256 single bytes.")
        trie = Trie.of(pa.array(pieces, pa.large_binary()))
        edges = trie.parent[1:] * 256 + trie.byte[1:]
        bitmap = np.zeros(4 * len(trie.parent), np.uint64)
        np.bitwise_or.at(
            bitmap, edges >> 6, np.uint64(1) << (edges & 63).astype(np.uint64)
        )
        popcounts = np.bitwise_count(bitmap)
        piece_at = np.full(len(trie.parent), -1, np.int32)
        piece_at[trie.terminal] = np.arange(len(pieces))
        return cls(bitmap, np.cumsum(popcounts, dtype=np.int32) - popcounts, piece_at)

    def single_byte(self, byte: int) -> int:
        """Return the ID of the single-byte piece for ``byte``."""
        return self.piece_at[ROOT + 1 + byte]

    def step(
        self, nodes: np.ndarray, byte: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``nodes`` that have a transition on ``byte``, and the resulting child nodes."""
        block_index = nodes * 4 + (byte >> 6)
        prefix_bits = self.bitmap[block_index] << (63 - (byte & 63))
        match_indices = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        return match_indices, self.bits_before[
            block_index[match_indices]
        ] + np.bitwise_count(prefix_bits[match_indices])


class Arcs(NamedTuple):
    """Lattice arcs for equal-length pieces that end on the same trie level. End nodes are unique."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class Lattice:
    """All vocabulary piece matches in a word trie, ordered by the level where they end."""

    def __init__(self, words: pa.Array, index: PieceIndex):
        trie = Trie.of(words)
        self.terminal = trie.terminal
        self.size = len(trie.parent)
        arcs_by_level: list[list[Arcs]] = [[] for _ in trie.level_ends]
        end = np.arange(1, self.size)
        start = trie.parent[1:]
        vocab_nodes = np.full(len(end), ROOT)
        for length in count(1):
            match_indices, vocab_nodes = index.step(vocab_nodes, trie.byte[end])
            if not len(match_indices):
                break
            start = start[match_indices]
            end = end[match_indices]
            piece = index.piece_at[vocab_nodes]
            arcs = Arcs(start[piece >= 0], end[piece >= 0], piece[piece >= 0])
            bounds = np.searchsorted(arcs.end, trie.level_ends)
            for level in range(length, len(bounds)):
                if bounds[level - 1] < bounds[level]:
                    arcs_by_level[level].append(
                        Arcs(
                            *(
                                column[bounds[level - 1] : bounds[level]]
                                for column in arcs
                            )
                        )
                    )
            # Propagate each partial match to the children of its end node.
            match_by_node = np.full(self.size, -1, np.int32)
            match_by_node[end] = np.arange(len(end))
            parent_match = match_by_node[trie.parent]
            end = np.flatnonzero(parent_match >= 0)
            start = start[parent_match[end]]
            vocab_nodes = vocab_nodes[parent_match[end]]
        self.arcs = [arcs for level in arcs_by_level for arcs in level]

    def _scores(self) -> np.ndarray:
        scores = np.full(self.size, -np.inf)
        scores[ROOT] = 0
        return scores

    def best(self, log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece count and log probability of each word's most likely (Viterbi) segmentation.

        Ties are broken in favor of the longer final piece.
        """
        scores = self._scores()
        piece_counts = np.zeros(self.size, np.int32)
        for start, end, piece in self.arcs:
            candidate_scores = scores[start] + log_probs[piece]
            update_indices = np.flatnonzero(candidate_scores >= scores[end])
            scores[end[update_indices]] = candidate_scores[update_indices]
            piece_counts[end[update_indices]] = piece_counts[start[update_indices]] + 1
        return piece_counts[self.terminal], scores[self.terminal]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        scores = self._scores()
        for start, end, piece in self.arcs:
            scores[end] = np.logaddexp(scores[end], scores[start] + log_probs[piece])
        return scores

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations."""
        return self._forward(log_probs)[self.terminal]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior probability."""
        forward_scores = self._forward(log_probs)
        node_counts = np.bincount(self.terminal, frequencies, self.size)
        piece_counts = np.zeros(len(log_probs))
        for start, end, piece in reversed(self.arcs):
            arc_counts = node_counts[end] * np.exp(
                forward_scores[start] + log_probs[piece] - forward_scores[end]
            )
            np.add.at(node_counts, start, arc_counts)
            np.add.at(piece_counts, piece, arc_counts)
        return piece_counts
