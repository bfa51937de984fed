"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, cosine similarity maps to Euclidean distance. Each hash table quantises a set of random
Gaussian projections, and only vectors that share a bucket are compared. A pair is verified only in
the first table where it collides, so edges are counted without materializing the full edge list.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from txnlens.llm.common.clusters import (
    propagate_component_min,
    empty_edges,
    contract_to_stars,
)
from txnlens.llm.common.columns import digest
from txnlens.llm.common.rows import CROWDED_GROUPS, skew_join_groups, numbered
from txnlens.llm.common.tiles import (
    assign_tiles,
    partition_by_tile,
    iter_tile_pairs,
    align_batches_to_tiles,
)
from txnlens.workspace import materialize

# Bucket width as a multiple of the near-duplicate distance threshold.
BUCKET_WIDTH = 4
# Sample size for dense cluster detection, and the minimum number of sampled vectors per cluster.
CROWD_SAMPLE, MIN_CROWD = 1024, 8
# Shuffle budget for false positives, in elements per vector and table. A lower one costs more in tables than it saves.
STRAY_NUMBERS = 4
# Sample one in every SAMPLE_STEP nodes to detect buckets that are too large for a single task.
SAMPLE_STEP = 64
_NUMBERS_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. ``miss_rate`` is the false negative rate at ``min_cosine``; it is far lower for closer pairs."""

    min_cosine: float = 0.98
    miss_rate: float = 1e-5
    seed: int = 0
    stripe_rows: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1.")


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


class HashTables(NamedTuple):
    """A family of ``count`` LSH tables, each using ``projections`` random projections."""

    count: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(cls, num_vectors: int, settings: LshConfig) -> "HashTables":
        """Choose enough projections to separate unrelated vectors, then enough tables to meet the target miss rate."""
        radius = math.sqrt(2 - 2 * settings.min_cosine)
        width = BUCKET_WIDTH * radius
        projections = math.ceil(
            math.log(max(num_vectors, 2))
            / -math.log(collision_probability(math.sqrt(2), width))
        )
        collision_prob = collision_probability(radius, width) ** projections
        return cls(
            math.ceil(math.log(settings.miss_rate) / math.log1p(-collision_prob)),
            projections,
            width,
            settings.seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector (column) in each table (row).

        Vectors and directions are rounded to fixed-point values so that their dot products are exact. This
        makes the buckets deterministic across machines, regardless of summation order.
        """
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        rounded_vectors = np.round(unit_vectors * 2.0**24) / 2.0**24
        buckets = np.empty((self.count, len(unit_vectors)), np.int64)
        for table in buckets:
            directions = (
                np.round(
                    rng.standard_normal((unit_vectors.shape[1], self.projections))
                    * 2.0**12
                )
                / 2.0**12
            )
            cells = np.floor(
                rounded_vectors @ directions / self.width + rng.random(self.projections)
            ).astype(np.int64)
            table[:] = cells @ rng.integers(1 << 63, size=self.projections)
        return buckets


class DenseCluster(NamedTuple):
    """The centroid of many near-duplicates within one ``scope``, a hash of the label and vector dimension."""

    scope: int
    centre: np.ndarray


def _iter_unit_vectors(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, preserving order, and yield each group with its L2-normalized vectors."""
    dimensions = batch["vector"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        vectors = (
            rows["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Rescale first to avoid overflow or underflow when computing the norm.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_dense_clusters(nodes: DataFrame, min_cosine: float) -> list[DenseCluster]:
    """Find dense clusters in a bounded sample. They only save comparisons, so missing one does not affect results."""
    sample = (
        nodes.orderBy("content")
        .limit(CROWD_SAMPLE)
        .select("scope", "vector")
        .toArrow()
        .combine_chunks()
    )
    clusters = []
    for rows, unit_vectors in (
        group for batch in sample.to_batches() for group in _iter_unit_vectors(batch)
    ):
        scopes = rows["scope"].to_numpy()
        adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
            scopes[:, None] == scopes
        )
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= MIN_CROWD:
            vector_sum = unit_vectors[members].sum(axis=0)
            clusters.append(
                DenseCluster(
                    scopes[members][0], vector_sum / np.linalg.norm(vector_sum)
                )
            )
            adjacency[:, members] = False
    return clusters


def _hash_nodes(nodes: DataFrame, tables: HashTables, min_cosine: float) -> DataFrame:
    """Compute each node's LSH ``buckets`` and assign a ``clique`` ID to nodes near a dense cluster's centroid.

    By the triangle inequality, vectors within half the threshold angle of a centroid all match each other.
    """
    clusters = _find_dense_clusters(nodes, min_cosine)
    min_clique_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in (
            group for batch in batches for group in _iter_unit_vectors(batch)
        ):
            clique_ids = np.full(len(rows), -1, np.int32)
            for cluster_id, cluster in enumerate(clusters):
                eligible = (rows["scope"].to_numpy() == cluster.scope) & (
                    clique_ids < 0
                )
                if eligible.any():
                    clique_ids[
                        eligible & (unit_vectors @ cluster.centre >= min_clique_cosine)
                    ] = cluster_id
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * tables.count
            buckets = pa.ListArray.from_arrays(
                offsets, tables.buckets(unit_vectors).T.ravel()
            )
            hashed = rows.drop_columns("vector").append_column(
                "clique", pa.array(clique_ids, mask=clique_ids < 0)
            )
            yield hashed.append_column("buckets", buckets)

    schema = "node long, copies long, scope long, clique int, buckets array<long>"
    return materialize(
        nodes.select("node", "copies", "scope", "vector").mapInArrow(
            hash_batches, schema
        ),
        "hashes",
    )


def _verify_tile_pairs(
    rows: pa.RecordBatch,
    unit_vectors: np.ndarray,
    tables: HashTables,
    min_cosine: float,
) -> pa.RecordBatch:
    """Return each matched row's ``node``, an ``other`` node in its component, and its local match count ``links``."""
    table_ids, node_ids, copies = (
        rows[name].to_numpy() for name in ("table", "node", "copies")
    )
    clique_ids = rows["clique"].fill_null(-1).to_numpy()
    buckets = tables.buckets(unit_vectors)
    match_counts = np.zeros(len(rows), np.int64)
    star_edges = empty_edges()
    for left, right in iter_tile_pairs(
        rows, _NUMBERS_AT_ONCE // unit_vectors.shape[1] + 1
    ):
        pairs = np.stack([left, right])[
            :, (clique_ids[left] != clique_ids[right]) | (clique_ids[left] < 0)
        ]
        for table_id, bucket in enumerate(buckets):
            pairs = pairs[
                :,
                (table_ids[pairs[0]] <= table_id)
                | (bucket[pairs[0]] != bucket[pairs[1]]),
            ]
        pairs = pairs[
            :,
            np.einsum("ij,ij->i", unit_vectors[pairs[0]], unit_vectors[pairs[1]])
            >= min_cosine,
        ]
        np.add.at(match_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        star_edges = contract_to_stars(np.hstack([star_edges, pairs]))
    root_ids = node_ids.copy()
    root_ids[star_edges[0]] = node_ids[star_edges[1]]
    return pa.record_batch(
        {"node": node_ids, "other": root_ids, "links": match_counts}
    ).filter(match_counts > 0)


def choose_hash_tables(nodes: DataFrame, settings: LshConfig) -> HashTables:
    """Size the tables by the shuffle cost of collisions: scope size times dimension, averaged over all vectors."""
    scope_stats = nodes.groupBy("scope").agg(
        F.count("*").alias("vectors"), F.sum(size("vector")).alias("numbers")
    )
    (avg_elements,) = scope_stats.agg(
        F.sum(col("numbers").cast("double") * col("vectors")) / F.sum("vectors")
    ).first()
    return HashTables.sized_for(
        math.ceil((avg_elements or 0) / STRAY_NUMBERS), settings
    )


def select_candidate_buckets(hashed: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``clique`` and ``table`` for buckets that may contain a pair's first collision.

    Most buckets are singletons, and near-duplicates produce buckets with identical members in most tables. A single
    shuffle drops the singletons and deduplicates the rest, keeping the earliest table. The largest buckets bypass it.
    """

    def explode_buckets(nodes: DataFrame) -> DataFrame:
        cells = nodes.select(
            "node", "clique", "scope", posexplode("buckets").alias("table", "cell")
        )
        return cells.select(
            xxhash64("scope", "table", "cell").alias("bucket"),
            "node",
            "clique",
            "table",
        )

    sample_counts = (
        explode_buckets(hashed.filter(pmod(xxhash64("node"), lit(SAMPLE_STEP)) == 0))
        .groupBy("bucket")
        .count()
    )
    skewed_buckets = (
        sample_counts.filter(col("count") >= MIN_CROWD)
        .orderBy(desc("count"), "bucket")
        .limit(CROWDED_GROUPS)
    )
    skewed_buckets = materialize(skewed_buckets, "largest").hint("broadcast")
    entries = explode_buckets(hashed)

    bucket_window = Window.partitionBy("bucket")
    signature_aggs = {
        "size": F.count("*"),
        "least": F.min("node"),
        "checksum": bit_xor(xxhash64("node")),
    }
    with_signature = entries.join(skewed_buckets, "bucket", "left_anti").withColumns(
        {name: agg.over(bucket_window) for name, agg in signature_aggs.items()}
    )
    by_signature = with_signature.filter(col("size") > 1).groupBy(
        "node", "clique", *signature_aggs
    )
    deduplicated = by_signature.agg(
        min_by("bucket", "table").alias("bucket"), F.min("table").alias("table")
    )
    return materialize(
        entries.join(skewed_buckets, "bucket", "left_semi").unionByName(
            deduplicated.drop(*signature_aggs)
        ),
        "entries",
    )


def _build_similarity_edges(nodes: DataFrame, settings: LshConfig) -> DataFrame:
    """Return (``node``, ``other``) edges spanning each component, with ``links`` summing to each node's match count."""
    tables = choose_hash_tables(nodes, settings)
    hashed = _hash_nodes(nodes, tables, settings.min_cosine)

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_tiles(batches):
            yield from (
                _verify_tile_pairs(rows, unit_vectors, tables, settings.min_cosine)
                for rows, unit_vectors in _iter_unit_vectors(batch)
            )

    # Join the vectors last, after nearly all entries have been filtered out.
    vectors = nodes.select("node", "copies", "vector")
    tiled = assign_tiles(select_candidate_buckets(hashed), settings.stripe_rows).join(
        vectors, "node"
    )
    verified_edges = partition_by_tile(tiled).mapInArrow(
        verify_batches, "node long, other long, links long"
    )

    members = hashed.filter(col("clique").isNotNull()).select(
        "clique", "node", "copies"
    )
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    clique_edges = members.join(cliques.hint("broadcast"), "clique").withColumn(
        "links", col("total") - col("copies")
    )
    return materialize(
        verified_edges.unionByName(clique_edges.select(verified_edges.columns)), "links"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: LshConfig = LshConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``n_links``, ``component_id`` (its connected component's smallest key) and ``kept``.

    Rows match if their cosine similarity is at least ``settings.min_cosine`` and, when ``label`` is given,
    their labels are equal and non-null. Vectors that are null, empty or all zeros, or that contain a null or
    non-finite element, match nothing. Vectors of different dimensions never match.

    Identical vectors, including duplicate rows, are deduplicated for the search and match each other, but
    every input row is returned. ``kept`` is true when a row's key equals its ``component_id``; a null key
    qualifies only if its component has no non-null key. Other input columns are ignored.
    """
    label_col = col(label) if label else lit(0)
    is_valid = label_col.isNotNull() & _is_finite_nonzero(col(vector))
    rows = vectors.select(
        col(key).alias("key"),
        col(vector).alias("vector"),
        xxhash64(label_col, size(vector)).alias("scope"),
        when(is_valid, digest(label_col, vector)).alias("content"),
    )
    by_content = rows.filter(col("content").isNotNull()).groupBy(
        "content", "scope", "vector"
    )
    nodes = numbered(
        by_content.agg(
            F.min("key").alias("component_id"), F.count("*").alias("copies")
        ),
        "node",
        "vectors",
    )

    edges = _build_similarity_edges(nodes, settings)
    match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = nodes.drop("scope", "vector").join(match_counts, "node", "left")
    components = materialize(
        propagate_component_min(
            nodes_with_counts, edges.select("node", "other"), "component_id"
        ),
        "groups",
    )

    keys = materialize(rows.select("key", "content"), "keys")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    valid_rows = skew_join_groups(keys, components, ["content"], "copies").select(
        "key", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = keys.filter(col("content").isNull()).select("key", lit(0), "key")
    is_canonical = col("key").eqNullSafe(col("component_id"))
    return valid_rows.union(invalid_rows).select(
        col("key").alias(key), "n_links", "component_id", is_canonical.alias("kept")
    )
