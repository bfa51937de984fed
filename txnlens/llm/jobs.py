"""Predefined jobs that each apply one corpus operator, with production settings, to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``. Tokenizer files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, crc32, lit

from txnlens.llm import (
    embedding_dedup,
    language,
    mixing,
    packing,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from txnlens.llm.common.columns import word_count
from txnlens.llm.common.splitting import CHUNK_BYTES
from txnlens.llm.common.vocabulary import read_pieces, resolve_tokenizer_path
from txnlens.llm.fingerprints import to_hex
from txnlens.operators.joins import MAX_BROADCAST_IDS
from txnlens.sources.tables import repartition_if_needed
from txnlens.workspace import materialize

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKENIZER_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 24
DEFAULT_MIX = mixing.MixConfig(
    weights=lambda sources: list(islice(cycle((1, 2, 3)), len(sources))),
    shards=NUM_SHARDS,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Prepare documents for text processing: repartition to use all cores and limit the Arrow batch size.

    The limit is a session-level config, and a value set by the user is preserved. Each batch is copied
    several times off-heap on its way to Python, and by default it can reach 64 MB.
    """
    conf = documents.sparkSession.conf
    if conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(ARROW_BATCH_CONFIG_KEY, CHUNK_BYTES)
    return repartition_if_needed(documents)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Nulls are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on labelled documents, excluding the 20% holdout. A document is toxic if any of its labels is toxic."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    labels = labels.hint("broadcast") if labels.count() <= MAX_BROADCAST_IDS else labels
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.train_toxicity_model(texts.join(labels, "doc_id"))


def fit_language_model(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> language.LanguageModel:
    """Train a language identification model on the ``lang`` labels, excluding the 25% holdout."""
    pieces = read_pieces(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir))
    return language.train_language_model(
        documents.filter(~_is_language_holdout()), pieces
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with its token IDs replaced by a checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, marking each cluster's lowest ID as kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), label="label"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences using best-fit decreasing bin packing."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks those whose labels were excluded from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 24 shards of nearly equal byte size, co-locating identical texts.

    The plan guarantees balance (``law`` is ``bytes``) but not stable assignments when a shard is added, so
    ``grown_shard`` is null.
    """
    with_metrics = sharding.add_load_metrics(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    with_checksum = with_metrics.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    ).drop("text")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = sharding.assign_shards(with_checksum, NUM_SHARDS)
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "tokens"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix whose source weights cycle through 1, 2 and 3."""
    word_counts = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mixing.mix_sources(
        materialize(word_counts, "sizes"),
        DEFAULT_MIX,
        col("size"),
        order_by=("doc_id", "size"),
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language; ``held_out`` marks those excluded from training."""
    model = fit_language_model(read_table(spark, data_dir, "documents"), tokenizer_dir)
    predictions = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of four-word shingles are within a Hamming distance of 4."""
    groups = simhash.find_simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex(array("fingerprint")))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's tokens using a unigram model over the packing tokenizer's vocabulary."""
    pieces = read_pieces(resolve_tokenizer_path(TOKENIZER_RANKS_FILE, tokenizer_dir))
    return token_counts.count_tokens(_read_documents(spark, data_dir), pieces).select(
        "doc_id", *token_counts.OUTPUT_COLUMNS
    )
