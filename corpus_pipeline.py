"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last return input rows with
columns and text unchanged, and empty input produces empty output. ``sf_dir`` is the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from txnlens.llm import jobs, language, mixing, simhash, toxicity
from txnlens.llm.common.columns import word_count
from txnlens.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return toxicity.drop_toxic(
        jobs.prepare_documents(docs), jobs.fit_toxicity_model(spark, sf_dir)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or cannot be confidently assigned a corpus language."""
    return language.drop_unidentified(
        jobs.prepare_documents(docs), jobs.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ``doc_id`` per group."""
    return simhash.drop_near_duplicates(jobs.prepare_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears zero to three times and keeps its ``doc_id``."""
    size = word_count("text")
    return mixing.resample_documents(
        jobs.prepare_documents(docs),
        jobs.DEFAULT_MIX,
        size,
        order_by=("doc_id", "text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences. Repeated documents are packed independently."""
    return jobs.pack_documents(jobs.prepare_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
