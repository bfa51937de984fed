"""Toxicity scoring using logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). L1 regularization keeps all but a few thousand weights at exactly zero, so the
model is broadcast in sparse form and scoring needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from txnlens.llm.common.columns import sanitize_utf8
from txnlens.llm.common.splitting import (
    SplitTexts,
    iter_chunks,
    extract_normalized_words,
)

# Word distances for pair features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes are also features, so inflected forms of an insult share a weight.
STEM_LENGTH = 5
# Each feature type has its own bucket range, so the far more numerous pairs cannot collide with words.
HASH_BITS = 20
FIRST_PAIR_BUCKET = 2 << HASH_BITS
BIAS_BUCKET = FIRST_PAIR_BUCKET + (len(PAIR_DISTANCES) << HASH_BITS)
PAIR_FEATURE_VALUE = 0.5
SHORT_TEXT_WORDS = 64

_CHUNK_BYTES = 1 << 20
_REPLAY_BUFFER_FEATURES = 16_000_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 5
    examples_per_learner: int = 16_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of non-zero weights and their buckets, with at most ``BIAS_BUCKET + 1`` entries."""

    buckets: np.ndarray
    weights: np.ndarray


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )


def _iter_feature_occurrences(
    words: SplitTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document index and hash bucket of every occurrence, one feature type at a time."""
    stems = pc.utf8_slice_codeunits(
        words.distinct.cast(pa.large_string()), 1, 1 + STEM_LENGTH
    )
    doc_idx = words.owners()
    word_hashes = _hash_words(words.distinct)[words.codes]
    features_by_type = [
        (doc_idx, word_hashes),
        (doc_idx, _hash_words(stems)[words.codes]),
    ]
    for distance in PAIR_DISTANCES:
        is_same_doc = doc_idx[distance:] == doc_idx[:-distance]
        pair_hashes = word_hashes[:-distance] * _GOLDEN_RATIO + word_hashes[distance:]
        features_by_type.append(
            (doc_idx[distance:][is_same_doc], pair_hashes[is_same_doc])
        )
    for type_idx, (feature_doc_idx, feature_hashes) in enumerate(features_by_type):
        yield feature_doc_idx, (feature_hashes >> (64 - HASH_BITS)).astype(np.int64) + (
            type_idx << HASH_BITS
        )


def features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, bucket and value of every feature, sorted by document and bucket.

    ``bucket_mask`` optionally selects which buckets to include. Values scale with the square root of
    the feature count and are normalized by the square root of text length, so long texts do not
    score as toxic just because they contain more features.
    """
    words = extract_normalized_words(texts, "LMN")
    keys = [(np.arange(len(texts)) << 32) | BIAS_BUCKET]
    for doc_idx, buckets in _iter_feature_occurrences(words):
        selection = slice(None) if bucket_mask is None else bucket_mask[buckets]
        keys.append((doc_idx[selection] << 32) | buckets[selection])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    doc_idx = keys >> 32
    buckets = keys.astype(np.int32)
    values = np.sqrt(
        counts / (1 + words.counts() / SHORT_TEXT_WORDS)[doc_idx], dtype=np.float32
    )
    values[buckets >= FIRST_PAIR_BUCKET] *= PAIR_FEATURE_VALUE
    values[buckets == BIAS_BUCKET] = 1
    return doc_idx, buckets, values


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class FtrlOptimizer:
    """Online FTRL-proximal optimizer. Tracks the adjusted gradient sum and sum of squared gradients per bucket."""

    def __init__(self, settings: FtrlConfig):
        self.settings = settings
        self.sums = np.zeros(BIAS_BUCKET + 1, np.float32)
        self.squares = np.zeros(BIAS_BUCKET + 1, np.float32)

    def _weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        config = self.settings
        return (np.clip(grad_sums, -config.l1, config.l1) - grad_sums) / (
            (config.beta + grad_norms) / config.alpha + config.l2
        )

    def update(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply the update for one training example. ``buckets`` must not contain duplicates."""
        buckets = buckets.astype(np.intp)
        values = values.astype(np.float32)
        grad_sums = self.sums[buckets]
        grad_sq_sums = self.squares[buckets]
        grad_norms = np.sqrt(grad_sq_sums)
        weights = self._weights(grad_sums, grad_norms)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        grad_sq_sums += gradient * gradient
        self.sums[buckets] = (
            grad_sums
            + gradient
            - (np.sqrt(grad_sq_sums) - grad_norms) / self.settings.alpha * weights
        )
        self.squares[buckets] = grad_sq_sums

    def model(self) -> ToxicityModel:
        """Return a sparse model of the weights that are non-zero after L1 regularization."""
        buckets = np.flatnonzero(np.abs(self.sums) > self.settings.l1)
        return ToxicityModel(
            buckets, self._weights(self.sums[buckets], np.sqrt(self.squares[buckets]))
        )


def _iter_replay_buffers(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Example]]:
    """Yield bounded-size buffers of examples. The caller runs all epochs on each buffer before the next."""
    buffer, num_features = [], 0
    for batch in batches:
        for chunk in (
            batch[row_slice] for row_slice in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            doc_idx, buckets, values = features(chunk["text"])
            boundaries = np.flatnonzero(np.diff(doc_idx)) + 1
            example_fields = (
                np.split(buckets, boundaries),
                np.split(values.astype(np.float16), boundaries),
                chunk["label"].to_pylist(),
            )
            buffer.extend(zip(*example_fields, strict=True))
            num_features += len(buckets)
            if num_features >= _REPLAY_BUFFER_FEATURES:
                yield buffer
                buffer.clear()
                num_features = 0
    yield buffer


def train_toxicity_model(
    examples: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on all ``examples``. A true or non-zero ``label`` marks a text as toxic.

    Examples are hash-partitioned by key, text and label across parallel learners, whose weights are
    then averaged. Rows with a null label are skipped, null text is treated as empty, and rows are
    not deduplicated. Returns an empty model if there are no examples.
    """
    labeled_df = examples.select(
        sanitize_utf8(text).alias("text"),
        col(label).cast("boolean").cast("int").alias("label"),
        xxhash64(lit(settings.seed), key, text, label).alias("draw"),
    ).filter(col("label").isNotNull())
    num_learners = max(1, math.ceil(labeled_df.count() / settings.examples_per_learner))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = FtrlOptimizer(settings)
        rng = np.random.default_rng(settings.seed)
        for buffer in _iter_replay_buffers(batches):
            for _ in range(settings.epochs):
                for index in rng.permutation(len(buffer)):
                    optimizer.update(*buffer[index])
        model = optimizer.model()
        yield pa.record_batch({"bucket": model.buckets, "weight": model.weights})

    partitioned_df = labeled_df.repartitionById(
        num_learners, pmod("draw", lit(num_learners)).cast("int")
    ).sortWithinPartitions("draw")
    weights_df = partitioned_df.mapInArrow(train_partition, "bucket long, weight float")
    avg_weights_df = weights_df.groupBy("bucket").agg(
        (F.sum("weight") / num_learners).cast("float").alias("weight")
    )
    table = avg_weights_df.toArrow().sort_by("bucket")
    return ToxicityModel(table["bucket"].to_numpy(), table["weight"].to_numpy())


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Scores depend only on the text, so duplicates get identical results. Null or empty text is scored
    from the bias term alone, and an empty model scores 0. Existing output columns are overwritten.
    """
    scored_df = documents.withColumn(
        "score", _score(documents.sparkSession, model, text)
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Filter to rows whose ``score_toxicity`` score is below ``threshold``, leaving them unchanged."""
    return documents.filter(_score(documents.sparkSession, model, text) < threshold)


def _score(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    if not len(model.buckets):
        return lit(0.0)
    model_bc = spark.sparkContext.broadcast((model.buckets, model.weights))

    @arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(BIAS_BUCKET + 1, np.float32)
        np.put(weights, *model_bc.value)
        nonzero_mask = weights != 0
        for texts in batches:
            margins = []
            for row_slice in iter_chunks(texts, _CHUNK_BYTES):
                doc_idx, buckets, values = features(texts[row_slice], nonzero_mask)
                margins.append(np.bincount(doc_idx, weights[buckets] * values))
            yield pa.array(_sigmoid(np.concatenate(margins)))

    return toxicity_udf(sanitize_utf8(text))
