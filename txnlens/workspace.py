"""Output and scratch directories on shared cluster storage."""

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnlens.sources.files import SharedPath

logger = logging.getLogger(__name__)
_scoped_folders: ContextVar[list[SharedPath]] = ContextVar("scoped_folders")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint root (``spark.checkpoint.dir``). Only local sessions fall back to a temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.path.join(tempfile.gettempdir(), "txnlens")


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job, and log it so that the output can be located."""
    path = _unique_path(spark, prefix)
    logger.info("Writing to %s", path)
    return path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory for intermediate results, deleted when the application or enclosing ``scratch_scope`` exits."""
    scratch_dir = SharedPath(spark, _unique_path(spark, f"scratch-{prefix}"))
    scratch_dir.make_temporary()
    _scoped_folders.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories this thread created in the scope, so streaming jobs do not accumulate them."""
    reset_token = _scoped_folders.set([])
    try:
        yield
    finally:
        scratch_dirs = _scoped_folders.get()
        _scoped_folders.reset(reset_token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
