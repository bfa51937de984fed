"""Utilities for loading public tokenizer files."""

import base64
import os
from pathlib import Path

import numpy as np


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)


def read_pieces(rank_file: str | Path) -> list[bytes]:
    """Return the pieces of a ``.tiktoken`` file in rank order. Each line holds a Base64-encoded piece and its rank."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines())
    ranked = sorted(
        (int(fields[1]), base64.b64decode(fields[0]))
        for fields in lines
        if len(fields) == 2
    )
    return [piece for _, piece in ranked if piece]


def zipf_log_probs(vocab_size: int) -> np.ndarray:
    """Return unigram log probabilities under Zipf's law, where probability is inversely proportional to rank."""
    weights = 1 / np.arange(1, vocab_size + 1)
    return np.log(weights / weights.sum())
