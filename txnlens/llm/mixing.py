"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Each block is allocated to the source with the highest ``target / (2 * allocated_blocks + 1)``.
Increasing the total never reduces a source's allocation, so consecutive block ranges give every
shard integer quotas close to the weights. Each source fills its quotas from a seeded shuffle of its
documents, starting at a seeded block offset and wrapping around as needed. Blocks are only counted,
never materialized as rows.
"""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from txnlens.llm.common.columns import count_below
from txnlens.llm.common.rows import CumulativeOffsets, unwrap_columns, wrap_columns

# Limits the quota table (one entry per source and shard), which is computed on the driver and broadcast.
MAX_QUOTAS = 5_000_000
OUTPUT_COLUMNS = ("source_size", "target", "taken", "spans")

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``weights`` is either a mapping from source to weight or a callable that returns the weights for
    a list of sources, sorted by code point with null last. The mix contains ``share`` times the
    corpus token count and samples each document at most ``max_epochs`` times.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 64
    shards: int = 24
    seed: int = 0

    def weigh(self, sources: list[str | None]) -> np.ndarray:
        """Return the weights of ``sources``. Sources missing from the mapping default to 0."""
        weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite and not negative.")
        return np.array(weights, float)


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def allocate_sainte_lague(weights: np.ndarray, totals: Sequence[int]) -> np.ndarray:
    """Return block counts per source (row) for each of the ascending ``totals`` (column). Ties go to the lower index."""
    allocations = np.zeros((len(weights), len(totals)), np.int64)
    counts = np.zeros(len(weights), np.int64)
    for column, total in enumerate(totals if weights.any() else []):
        # Allocate in bulk using a common divisor, so only the last few blocks go through the heap.
        counts = np.maximum(
            counts,
            (weights * (max(total - len(weights), 0) / weights.sum()) + 0.5).astype(
                np.int64
            ),
        )
        quotients = list(
            zip(
                (-weights / (2 * counts + 1)).tolist(), range(len(weights)), strict=True
            )
        )
        heapq.heapify(quotients)
        for _ in range(total - counts.sum()):
            source_idx = quotients[0][1]
            counts[source_idx] += 1
            heapq.heapreplace(
                quotients,
                (-weights[source_idx] / (2 * counts[source_idx] + 1), source_idx),
            )
        allocations[:, column] = counts
    return allocations


def plan_mix(sizes: Mapping[str | None, int], config: MixConfig) -> pa.Table:
    """Return each source's size, target, start offset (``origin``) and cumulative token quota per shard."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    source_sizes = np.array([sizes[name] for name in sources], np.int64)
    targets = compute_capped_targets(
        config.weigh(sources),
        config.max_epochs * source_sizes,
        config.share * source_sizes.sum(),
    )
    num_blocks = math.ceil(targets.sum() / config.block_tokens - 1e-9)
    quotas = allocate_sainte_lague(
        targets,
        [num_blocks * (shard + 1) // config.shards for shard in range(config.shards)],
    )
    origins = [
        Random(f"{config.seed} {name!r}").randrange(
            0, sizes[name] or 1, config.block_tokens
        )
        for name in sources
    ]
    # Truncate a source's last block if it would sample a document more than max_epochs times.
    shard_ends = np.minimum(
        quotas * config.block_tokens, config.max_epochs * source_sizes[:, None]
    )
    return pa.table(
        {
            "name": pa.array(sources, pa.string()),
            "source_size": source_sizes,
            "target": targets,
            "origin": pa.array(origins, pa.int64()),
            "shard_ends": pa.array(list(shard_ends), pa.list_(pa.int64())),
        }
    )


def _compute_spans(config: MixConfig) -> Column:
    """Return a document's sampled token spans, split by pass over the source and by shard."""
    shard_ends = col("shard_ends")
    size = col("size")

    def intersect(position: Column, low: Column, high: Column) -> tuple[Column, Column]:
        return greatest(position, low), least(position + size, high)

    def build_pass_spans(position: Column) -> Column:
        def build_shard_span(shard: Column) -> Column:
            low, high = intersect(
                position,
                coalesce(get(shard_ends, shard - 1), lit(0)),
                get(shard_ends, shard),
            )
            return struct(
                shard.alias("shard"),
                (low - position).alias("start"),
                (high - low).alias("length"),
            )

        start, end = intersect(position, lit(0), element_at(shard_ends, -1))
        shard_ids = sequence(
            count_below(shard_ends, start + 1, config.shards),
            count_below(shard_ends, end, config.shards),
        )
        return when(start < end, transform(shard_ids, build_shard_span)).otherwise(
            array()
        )

    pass_offsets = [
        col("offset") - col("origin") + i * col("source_size")
        for i in range(config.max_epochs + 1)
    ]
    return F.filter(
        flatten(transform(array(*pass_offsets), build_pass_spans)),
        lambda span: span["length"] > 0,
    )


def _apply_mix(
    documents: DataFrame,
    config: MixConfig,
    size: Column,
    source: str,
    order_by: Sequence[str],
) -> DataFrame:
    wrapped_df = wrap_columns(
        documents,
        # Wrap the source in a struct to make the join key null-safe.
        source=struct(make_valid_utf8(col(source).cast("string")).alias("name")),
        size=greatest(size.cast("long"), lit(0)),
        draw=xxhash64(lit(config.seed), *order_by),
    )
    offsets = CumulativeOffsets(wrapped_df, "source", col("size"))
    max_sources = MAX_QUOTAS // config.shards
    sizes = dict(offsets.totals().select("source.name", "total").take(max_sources + 1))
    if len(sizes) > max_sources:
        raise ValueError(
            f"A mix of {config.shards} shards can have at most {max_sources} sources."
        )
    plan_df = documents.sparkSession.createDataFrame(
        plan_mix(sizes, config)
    ).withColumn("source", struct("name"))
    spans_df = (
        offsets.with_offset("offset")
        .join(plan_df.hint("broadcast"), "source")
        .withColumn("spans", _compute_spans(config))
    )
    return spans_df.withColumn(
        "taken", aggregate("spans.length", lit(0).cast("long"), lambda acc, x: acc + x)
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    size: Column,
    *,
    source: str = "source",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each document's sampled ``spans``, their total length ``taken``, ``source_size`` and ``target``.

    Each span has a ``shard``, plus a ``start`` and ``length`` in tokens. ``size`` is the document's
    token count. Each source is shuffled by a hash of ``order_by``, so results are deterministic as
    long as those columns identify distinct rows. Duplicate rows are treated as separate documents,
    null as its own source, and a null or negative size as 0. Existing output columns are overwritten.
    """
    return unwrap_columns(
        _apply_mix(documents, config, size, source, order_by), *OUTPUT_COLUMNS
    )


def resample_documents(
    documents: DataFrame,
    config: MixConfig,
    size: Column,
    *,
    source: str = "source",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row, unchanged, as many times as ``mix_sources`` samples it. Rows with no tokens are dropped.

    A source's sampled range can start and end mid-document. Those two boundary documents are
    rounded to a whole number of copies.
    """
    mixed_df = _apply_mix(documents, config, size, source, order_by)
    num_copies = F.round(try_divide("taken", "size")).cast("int")
    return unwrap_columns(
        mixed_df.select("row", explode(array_repeat(lit(0), num_copies)))
    )
