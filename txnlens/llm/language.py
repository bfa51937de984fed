"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Rather than choosing one segmentation, the forward algorithm computes a word's probability in each
language by summing over all of its segmentations into vocabulary pieces. The piece probabilities
are learned by expectation-maximisation (EM) over the same marginal likelihoods.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from txnlens.llm.common.columns import sanitize_utf8
from txnlens.llm.common.lattice import MAX_WORD_BYTES, Lattice, PieceIndex
from txnlens.llm.common.rows import unwrap_columns, wrap_columns
from txnlens.llm.common.splitting import (
    SplitTexts,
    iter_chunks,
    extract_normalized_words,
)
from txnlens.session import parallelism
from txnlens.sources.tables import repartition_if_needed
from txnlens.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# Fraction of each language's probability mass that is distributed uniformly, so no piece has zero probability.
SMOOTHING = 0.01
# Unknown languages form one background class with this much mass, distributed uniformly. It scores slightly higher
# on pieces a language never uses and much lower on the rest, so it wins only when nearly all pieces are unseen.
UNKNOWN_LANGUAGE_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models with one log prior and one row of ``log_probs`` per language, over the pieces in ``index``."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray
    index: PieceIndex


def _extract_words(texts: pa.Array) -> SplitTexts:
    return extract_normalized_words(texts, "LM", MAX_WORD_BYTES)


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_id in pc.unique(batch["language"]):
            yield language_id.as_py(), batch.filter(
                pc.equal(batch["language"], language_id)
            )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language_id, batch in _split_by_language(batches):
        for words in (
            _extract_words(batch["text"][chunk]) for chunk in iter_chunks(batch["text"])
        ):
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language_id),
                    "word": words.distinct,
                    "n": counts,
                }
            )


def _expected_counts(
    word_counts: DataFrame, broadcast_index: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step over the word counts and return expected piece counts with the same shape as ``log_probs``."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language_id, batch in _split_by_language(batches):
            lattice = Lattice(batch["word"], PieceIndex(*broadcast_index.value))
            counts = lattice.expected_counts(
                broadcast_log_probs.value[language_id], batch["n"].to_numpy()
            )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language_id * len(counts) + piece_ids, "n": counts[piece_ids]}
            )

    totals = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)


def train_language_model(
    examples: DataFrame,
    pieces: Sequence[bytes],
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model for the languages in ``label``. The vocabulary ``pieces`` must include all single-byte pieces.

    Languages with more than ``texts_per_language`` examples are downsampled to about that many using
    a hash of the key and text. Rows with a null label or no letters are skipped, and duplicate
    rows count once per occurrence. If there are no examples, the model has no languages.
    """
    spark = examples.sparkSession
    labelled = examples.select(
        col(label).cast("string").alias("name"),
        sanitize_utf8(text).alias("text"),
        (xxhash64(key, text) / 2.0**64 + 0.5).alias("draw"),
    ).filter(col("name").isNotNull() & _has_letter("text"))
    label_counts = dict(
        labelled.groupBy("name").count().orderBy("name").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} holds more than {MAX_LANGUAGES} languages.")
    index = PieceIndex.of(pieces)
    log_probs = np.full(
        (len(label_counts), len(pieces)), -np.log(len(pieces)), np.float32
    )
    if not label_counts:
        return LanguageModel((), np.zeros(0), log_probs, index)

    language_id = array_position(lit(list(label_counts)), col("name")) - 1
    sample_rate = get(
        lit([texts_per_language / count for count in label_counts.values()]),
        language_id.cast("int"),
    )
    sample = labelled.filter(col("draw") <= sample_rate).select(
        language_id.alias("language"), "text"
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language long, word binary, n long"
    )
    word_counts = (
        partial_counts.repartition(parallelism(spark), "word")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = repartition_if_needed(
        materialize(word_counts.sortWithinPartitions("language", "word"), "words")
    )

    broadcast_index = spark.sparkContext.broadcast(tuple(index))
    for _ in range(iterations):
        counts = _expected_counts(word_counts, broadcast_index, log_probs)
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probs = np.log((1 - SMOOTHING) * probs + SMOOTHING / len(pieces)).astype(
            np.float32
        )
    return LanguageModel(
        tuple(label_counts),
        np.log(np.array(list(label_counts.values())) / sum(label_counts.values())),
        log_probs,
        index,
    )


def _has_letter(text: str) -> Column:
    return coalesce(col(text).rlike(r"\p{L}"), lit(False))


def _unknown_language_log_probs(model: LanguageModel) -> np.ndarray:
    vocab_size = model.log_probs.shape[1]
    space_id = model.index.single_byte(ord(" "))
    log_probs = np.full(vocab_size, np.log(UNKNOWN_LANGUAGE_SHARE / vocab_size))
    # Every word is prefixed with a space, so it must not count as evidence for a known language.
    log_probs[space_id] = model.log_probs[:, space_id].max()
    return log_probs


def joint_log_probs(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return joint log probabilities by language (row) and text (column). The last row is for unknown languages."""
    words = _extract_words(texts)
    unknown_log_probs = _unknown_language_log_probs(model)
    lattice = Lattice(words.distinct, model.index)
    log_likelihoods = [
        words.totals(lattice.log_likelihoods(log_probs))
        for log_probs in [*model.log_probs, unknown_log_probs]
    ]
    return (
        np.array(log_likelihoods)
        + np.append(model.log_priors, np.log(UNKNOWN_LANGUAGE_SHARE))[:, None]
    )


def _predict_language(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    broadcast_model = spark.sparkContext.broadcast(
        (model.languages, model.log_priors, model.log_probs, tuple(model.index))
    )

    @arrow_udf("lang_pred string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *model_fields, index = broadcast_model.value
        local_model = LanguageModel(*model_fields, PieceIndex(*index))
        for texts in batches:
            log_joint = np.hstack(
                [
                    joint_log_probs(texts[chunk], local_model)
                    for chunk in iter_chunks(texts)
                ]
            )
            posterior = np.exp(
                log_joint[:-1].max(axis=0) - np.logaddexp.reduce(log_joint)
            )
            predicted_languages = pa.array(local_model.languages).take(
                log_joint[:-1].argmax(axis=0)
            )
            yield pa.StructArray.from_arrays(
                [predicted_languages, posterior], ["lang_pred", "score"]
            )

    return predict_language_udf(sanitize_utf8(text))


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Predictions depend only on the text, so duplicates get the same result. Ties go to the language
    whose name sorts first. Texts in a script not seen during training score near 0.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    predictions = wrap_columns(
        documents,
        best=_predict_language(documents.sparkSession, model, text),
        has_letter=_has_letter(text),
    )
    output_columns = {
        "lang_pred": when(col("has_letter"), col("best.lang_pred")).otherwise(
            UNDETERMINED
        ),
        "score": when(col("has_letter"), col("best.score")).otherwise(0.0),
    }
    return unwrap_columns(predictions.withColumns(output_columns), *output_columns)


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that contain a letter and whose predicted language scores at least ``min_score``.

    If the model has no languages, only rows without letters are dropped.
    """
    with_letters = documents.filter(_has_letter(text))
    if not model.languages:
        return with_letters
    return with_letters.filter(
        _predict_language(documents.sparkSession, model, text)["score"] >= min_score
    )
