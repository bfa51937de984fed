"""Near-duplicate detection using SimHash with pivot-based pruning.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the difference in any coordinate is a lower bound on the distance between two
fingerprints. This prunes nearly all candidate pairs, and only the remainder are verified.

Pivots prune pairs but do not distribute the work, so the bits are also split into blocks. Similar
fingerprints match on all but a few blocks and therefore share at least one bucket. Both steps are
exact, with no false negatives.

A dense cluster of near-duplicates skews its buckets with distinct fingerprints, producing a
quadratic number of pairs. These clusters are connected first using a sorted-neighborhood pass, and
their members are then compared only with non-members.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from txnlens.llm.common.clusters import (
    LINK_SCHEMA,
    propagate_component_min,
    find_connected_components,
    empty_edges,
    contract_to_stars,
)
from txnlens.llm.common.columns import digest
from txnlens.llm.common.rows import (
    skew_join_groups,
    quoted_col,
    unwrap_columns,
    wrap_columns,
)
from txnlens.llm.common.tiles import (
    assign_tiles,
    partition_by_tile,
    iter_tile_pairs,
    align_batches_to_tiles,
)
from txnlens.session import parallelism
from txnlens.workspace import materialize

BITS = 64
HASH_SEED = 42
# Target number of unrelated fingerprints per bucket. Blocks are added until it is met.
BUCKET_ROWS = 64
# A bucket is skewed above this many stripes, estimated by sampling a few fingerprints per stripe.
CROWDED_STRIPES, _SAMPLED_PER_STRIPE = 4, 8
# To find dense clusters, compare each fingerprint with its next neighbors in several bit-rotated sort orders.
_ORDERS, _NEIGHBOURS = 4, 16
_PAIRS_AT_ONCE = 200_000
_VOTES_AT_ONCE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching settings. ``pivots`` and ``stripe_rows`` affect performance only, not results."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    stripe_rows: int = 1024


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint (bitwise majority of the word shingle hashes) as a signed integer.

    The input is bytes, so lowercasing and whitespace splitting are ASCII-only. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _document_sort_key(key: str, text: str) -> Column:
    """Return a struct that identifies a document and sorts by key ascending, nulls last."""
    return struct(
        isnull(key).alias("no_key"), col(key).alias("key"), digest(text).alias("text")
    )


def _compute_fingerprints(
    documents: DataFrame, key: str, text: str, shingle_words: int
) -> DataFrame:
    """Return each row's sort key as ``identity`` and its fingerprint as ``node``."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return documents.select(
        _document_sort_key(key, text), simhash_udf(col(text).cast("binary"))
    ).toDF("identity", "node")


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    num_matching = 1
    while num_fingerprints > BUCKET_ROWS * 2 ** (
        BITS * num_matching / (num_matching + max_distance)
    ):
        num_matching += 1
    num_blocks = num_matching + max_distance
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def compute_pivot_distances(fingerprints: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    pivots = np.random.default_rng(0).integers(
        1 << BITS, size=num_pivots, dtype=np.uint64
    )
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch,
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    settings: SimHashConfig,
) -> pa.RecordBatch:
    """Prune row index ``pairs`` by pivot distance and return edges connecting those within ``max_distance``."""
    fingerprints = batch["node"].to_numpy()
    edges = empty_edges()
    pivot_distances = compute_pivot_distances(fingerprints, settings.pivots)
    for left, right in pairs:
        exceeds_max = (
            np.abs(
                pivot_distances.take(left, axis=0) - pivot_distances.take(right, axis=0)
            )
            > settings.max_distance
        )
        # On rows this short, einsum is several times faster than reducing with max or any.
        is_candidate = np.einsum("ij->i", exceeds_max.view(np.uint8)) == 0
        candidates = np.stack(
            [fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]]
        )
        is_match = (
            np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
            <= settings.max_distance
        )
        edges = contract_to_stars(np.hstack([edges, candidates[:, is_match]]))
    return pa.record_batch(list(edges), ["node", "other"])


def _explode_buckets(nodes: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each row into one row per mask, with the corresponding ``bucket``."""
    exploded_df = nodes.withColumn("mask", explode(lit(masks).cast("array<long>")))
    return exploded_df.withColumn(
        "bucket", xxhash64("mask", col("node").bitwiseAND(col("mask")))
    ).drop("mask")


def _has_skewed_bucket(nodes: DataFrame, masks: list[int], stripe_rows: int) -> bool:
    """Estimate from a sample whether any bucket is skewed. A wrong estimate affects only the plan, not the results."""
    sample_df = nodes.filter(
        pmod(xxhash64("node"), lit(stripe_rows)) < _SAMPLED_PER_STRIPE
    )
    bucket_counts_df = _explode_buckets(sample_df, masks).groupBy("bucket").count()
    return not bucket_counts_df.filter(
        col("count") > CROWDED_STRIPES * _SAMPLED_PER_STRIPE
    ).isEmpty()


def assign_dense_clusters(
    nodes: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each fingerprint ``node`` with its dense cluster ID as ``clique``, or null if it has none.

    A dense cluster has more than ``stripe_rows`` fingerprints connected by verified edges. Its ID is
    its smallest fingerprint. The number of comparisons is linear in the input size.
    """

    def find_neighbor_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = np.arange(len(batch))
            yield _verify_candidate_pairs(
                batch,
                (
                    (row_idx[:-step], row_idx[step:])
                    for step in range(1, _NEIGHBOURS + 1)
                ),
                settings,
            )

    def rotate_left(bits: int) -> Column:
        return shiftleft("node", bits).bitwiseOR(
            shiftrightunsigned("node", -bits % BITS)
        )

    rotations = posexplode(
        array(*map(rotate_left, range(0, BITS, BITS // _ORDERS)))
    ).alias("order", "place")
    partitioned_df = nodes.select("node", rotations).repartitionByRange(
        parallelism(nodes.sparkSession), "order", "place"
    )
    edges_df = materialize(
        partitioned_df.sortWithinPartitions("order", "place").mapInArrow(
            find_neighbor_edges, LINK_SCHEMA
        ),
        "neighbours",
    )
    clusters_df = find_connected_components(edges_df).filter(
        col("size") > settings.stripe_rows
    )
    return materialize(
        nodes.join(clusters_df, "node", "left").select(
            "node", col("component").alias("clique")
        ),
        "crowds",
    )


def build_fingerprint_edges(
    nodes: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``, with the same connectivity as all matching pairs."""

    def find_tile_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidate_pairs(
                batch, iter_tile_pairs(batch, _PAIRS_AT_ONCE), settings
            )
            for batch in align_batches_to_tiles(batches)
        )

    masks = build_block_masks(nodes.count(), settings.max_distance)
    nodes = nodes.select("node", lit(None).cast("long").alias("clique"))
    if _has_skewed_bucket(nodes, masks, settings.stripe_rows):
        nodes = assign_dense_clusters(nodes, settings)
    tiled_df = partition_by_tile(
        assign_tiles(_explode_buckets(nodes, masks), settings.stripe_rows)
    )
    return tiled_df.mapInArrow(find_tile_edges, LINK_SCHEMA).union(
        nodes.filter(col("node") != col("clique"))
    )


def _cluster_documents(
    documents: DataFrame, key: str, text: str, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint (``node``) and each fingerprint's cluster representative (``first``)."""
    fingerprints_df = materialize(
        _compute_fingerprints(documents, key, text, settings.shingle_words), "simhash"
    )
    nodes_df = fingerprints_df.groupBy("node").agg(
        F.min("identity").alias("first"), count("*").alias("copies")
    )
    nodes_df = materialize(nodes_df, "fingerprints")
    return fingerprints_df, propagate_component_min(
        nodes_df,
        materialize(build_fingerprint_edges(nodes_df, settings), "links"),
        "first",
    )


def find_simhash_groups(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (the smallest key in its connected component).

    Lowercasing is ASCII-only. Fingerprints are deduplicated first, so exact duplicates add no search
    cost. Text that is null or has no words gets fingerprint 0 and is matched as usual. Duplicate rows
    are preserved. ``component_id`` is null only if every key in the component is null. Other columns
    are ignored.
    """
    fingerprints_df, nodes_df = _cluster_documents(documents, key, text, settings)
    return skew_join_groups(
        fingerprints_df, materialize(nodes_df, "groups"), ["node"], "copies"
    ).select(
        col("identity.key").alias(key),
        col("node").alias("fingerprint"),
        col("first.key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each ``find_simhash_groups`` group to the single row with the smallest key, unchanged.

    Null keys sort last. Ties are broken by the text hash, then the row hash.
    """
    _, nodes_df = _cluster_documents(documents, key, text, settings)
    representatives_df = nodes_df.select(col("first").alias("identity")).distinct()
    non_text_columns = struct(
        lit(0), *(quoted_col(name) for name in documents.columns if name != text)
    )
    # Match the materialized type so the join needs no cast, which would shuffle the texts a second time.
    join_key = _document_sort_key(key, text).cast(
        representatives_df.schema["identity"].dataType
    )
    wrapped_df = wrap_columns(
        documents, identity=join_key, tie=xxhash64(non_text_columns.cast("string"))
    )
    # Spark also applies the rank limit before the shuffle, so heavily duplicated rows are dropped map-side.
    ranked_df = wrapped_df.withColumn(
        "rank", row_number().over(Window.partitionBy("identity").orderBy("tie"))
    )
    return unwrap_columns(
        ranked_df.filter(col("rank") == 1).join(
            representatives_df, "identity", "left_semi"
        )
    )
