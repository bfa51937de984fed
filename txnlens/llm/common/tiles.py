"""Pairwise comparison within hash buckets, using bounded-size tiles instead of materializing a table of pairs.

A small bucket is a single tile. A larger one is hash-partitioned into stripes, and each pair of stripes
forms a tile, so a skewed bucket is distributed across many tasks without missing any pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from txnlens.llm.common.rows import skew_join_groups
from txnlens.llm.common.splitting import slice_by_size
from txnlens.session import parallelism
from txnlens.workspace import materialize

TILE_KEY_COLUMNS = ("bucket", "low_stripe", "high_stripe")


def assign_tiles(entries: DataFrame, stripe_rows: int) -> DataFrame:
    """Replicate each entry to every tile in which it must be compared, dropping singleton buckets.

    Each entry has a ``bucket``, a ``node`` and a nullable ``clique``. Nodes in the same clique are known
    to be connected, so if a bucket contains exactly one clique, its members are only compared with non-members.
    """
    clique_size = when(F.min("clique") == F.max("clique"), count("clique")).otherwise(0)
    bucket_counts = entries.groupBy("bucket").agg(
        count("*").alias("members"), clique_size.alias("inner")
    )
    buckets = materialize(
        bucket_counts.filter(col("members") > greatest("inner", lit(1))), "buckets"
    )

    non_clique_stripes = ceil((col("members") - col("inner")) / stripe_rows)
    clique_stripes = ceil(col("inner") / stripe_rows)
    in_clique = col("clique").isNotNull() & (col("inner") > 0)
    node_hash = xxhash64("node")
    stripe = when(
        in_clique, non_clique_stripes + pmod(node_hash, clique_stripes)
    ).otherwise(pmod(node_hash, non_clique_stripes))
    partner_stripes = sequence(
        lit(0), non_clique_stripes + when(in_clique, 0).otherwise(clique_stripes) - 1
    )
    replicated = skew_join_groups(entries, buckets, ["bucket"], "members").select(
        *entries.columns,
        stripe.alias("stripe"),
        explode(partner_stripes).alias("partner"),
    )
    return replicated.select(
        *entries.columns,
        least("stripe", "partner").cast("int").alias("low_stripe"),
        greatest("stripe", "partner").cast("int").alias("high_stripe"),
        (col("stripe") > col("partner")).alias("is_high"),
    )


def partition_by_tile(tiled: DataFrame) -> DataFrame:
    """Repartition by tile and sort in the order that ``align_batches_to_tiles`` and ``iter_tile_pairs`` expect."""
    return tiled.repartition(
        parallelism(tiled.sparkSession), *TILE_KEY_COLUMNS
    ).sortWithinPartitions(*TILE_KEY_COLUMNS, "is_high")


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in TILE_KEY_COLUMNS])
    return np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)


def align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = _find_tile_starts(combined)[-1]
        pending = [combined[last_start:]]
        if last_start:
            yield combined[:last_start]
    yield from (batch for batch in pending if len(batch))


def iter_tile_pairs(
    batch: pa.RecordBatch, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in each tile of ``batch``, in chunks of about ``at_once`` pairs."""
    starts = _find_tile_starts(batch)
    sizes = np.diff(starts, append=len(batch))
    is_high = batch["is_high"].to_numpy(zero_copy_only=False)
    ends = np.repeat(starts + sizes, sizes)
    high_starts = ends - np.repeat(
        np.add.reduceat(is_high, starts, dtype=np.int64), sizes
    )
    row_indices = np.arange(len(batch))
    is_diagonal = batch["low_stripe"].to_numpy() == batch["high_stripe"].to_numpy()
    pair_counts = ends - np.where(
        is_diagonal, row_indices + 1, np.where(is_high, ends, high_starts)
    )
    for chunk in slice_by_size(pair_counts, at_once):
        counts = pair_counts[chunk]
        yield np.repeat(row_indices[chunk], counts), np.arange(
            counts.sum()
        ) + np.repeat(ends[chunk] - np.cumsum(counts), counts)
