"""Count tokens under a unigram model using dynamic programming over a trie.

Each task splits its texts into pre-tokens, inserts the distinct ones into a trie, and computes the
best forward score once per prefix. A pre-token's terminal node holds its token count, and a text's
count is the sum over its pre-tokens. No shuffle is required, regardless of word frequency.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from txnlens.llm.common.columns import sanitize_utf8
from txnlens.llm.common.lattice import MAX_WORD_BYTES, Lattice, PieceIndex
from txnlens.llm.common.rows import unwrap_columns, wrap_columns
from txnlens.llm.common.splitting import iter_chunks, pre_tokenize
from txnlens.llm.common.vocabulary import zipf_log_probs

OUTPUT_COLUMNS = ("n_pre_tokens", "n_tokens", "log_prob")


def _count(texts: pa.Array, index: PieceIndex, log_probs: np.ndarray) -> pa.StructArray:
    pre_tokens = pre_tokenize(texts, MAX_WORD_BYTES)
    token_counts, scores = Lattice(pre_tokens.distinct, index).best(log_probs)
    totals = [
        pre_tokens.counts(),
        pre_tokens.totals(token_counts).astype(np.int64),
        pre_tokens.totals(scores),
    ]
    return pa.StructArray.from_arrays(totals, OUTPUT_COLUMNS)


def count_tokens(
    documents: DataFrame,
    vocabulary: Sequence[bytes],
    log_probs: Sequence[float] | None = None,
    *,
    text: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens``, plus the ``n_tokens`` and ``log_prob`` of each text's most likely segmentation.

    ``vocabulary`` must include all single-byte tokens. If ``log_probs`` is omitted, the vocabulary is
    assumed to be sorted by rank and to follow Zipf's law. A pre-token is a word with its leading
    space, or the punctuation or line break after it, and is split every ``MAX_WORD_BYTES`` bytes.

    Counts depend only on a row's full text, so duplicates get identical results. Null or empty text
    has no tokens and log probability 0. Existing output columns are overwritten.
    """
    scores = (
        zipf_log_probs(len(vocabulary))
        if log_probs is None
        else np.asarray(log_probs, float)
    )
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (tuple(PieceIndex.of(vocabulary)), scores)
    )

    @arrow_udf("n_pre_tokens long, n_tokens long, log_prob double")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, piece_scores = model_bc.value
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _count(texts[row_slice], PieceIndex(*index), piece_scores)
                    for row_slice in iter_chunks(texts)
                ]
            )

    return unwrap_columns(
        wrap_columns(documents, counts=count_tokens_udf(sanitize_utf8(text))).select(
            "row", "counts.*"
        ),
        *OUTPUT_COLUMNS
    )
