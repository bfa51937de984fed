"""Test SimHash and embedding deduplication against brute force, along with the underlying tiling and clustering."""

import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    reference_connected_components,
    generate_text,
    build_shingles,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import records
from txnlens.llm import embedding_dedup, jobs, simhash
from txnlens.llm.common import clusters, rows, tiles
from txnlens.llm.embedding_dedup import (
    HashTables,
    LshConfig,
    collision_probability,
    find_near_duplicate_vectors,
)

VECTOR_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
)


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in build_shingles(lowered, 4)
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints: list[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]


def get_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    components = reference_connected_components(len(ids), edges)
    non_null_members = sorted(
        (component, row_id)
        for component, row_id in zip(components, ids, strict=True)
        if row_id is not None
    )
    min_ids = dict(reversed(non_null_members))
    return [min_ids.get(component) for component in components]


def reference_simhash_groups(corpus: list[dict]) -> Counter:
    ids = [row["doc_id"] for row in corpus]
    fingerprints = [reference_simhash(row["text"]) for row in corpus]
    return Counter(
        zip(
            ids,
            fingerprints,
            get_component_ids(ids, find_close_pairs(fingerprints)),
            strict=True,
        )
    )


def test_simhash_job_matches_brute_force(spark, sample_dir):
    actual = jobs.simhash_duplicates(spark, sample_dir).collect()
    assert all(
        len(row.fingerprint) == 16 and row.fingerprint == row.fingerprint.lower()
        for row in actual
    )
    assert Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in actual
    ) == reference_simhash_groups(read_table_rows(sample_dir, "documents"))


def test_simhash_groups_match_brute_force_on_edge_cases(harsh):
    actual = simhash.find_simhash_groups(
        with_conflicting_columns(documents(harsh, EDGE_CASE_DOCUMENTS))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == reference_simhash_groups(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("bucket_rows", [64, 0.001])
def test_fingerprint_edges_preserve_connectivity_in_skewed_buckets(
    harsh, monkeypatch, bucket_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng, fingerprints = random.Random(1), [2**63 + 5, 77]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    fingerprints = sorted(set(fingerprints))
    nodes_df = harsh.createDataFrame(
        pa.table({"node": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = simhash.build_fingerprint_edges(
        nodes_df, simhash.SimHashConfig(stripe_rows=5)
    ).collect()
    actual = [
        (fingerprints.index(src % 2**64), fingerprints.index(dst % 2**64))
        for src, dst in edges
    ]
    assert reference_connected_components(
        len(fingerprints), actual
    ) == reference_connected_components(
        len(fingerprints), find_close_pairs(fingerprints)
    )


def generate_near_duplicate_fingerprints(num_copies: int, seed: int) -> np.ndarray:
    """Return distinct fingerprints for near duplicates of one text, simulating edits as noise on each bit's score."""
    rng = np.random.default_rng(seed)
    bit_scores = rng.standard_normal(64) + 0.25 * rng.standard_normal((num_copies, 64))
    return np.unique(np.packbits(bit_scores > 0).view(np.int64))


def test_dense_clusters_group_near_duplicates_and_exclude_outliers(spark):
    dense_groups = [
        generate_near_duplicate_fingerprints(4_000, seed) for seed in (1, 2)
    ]
    outliers = np.random.default_rng(3).integers(-(2**63), 2**63, 500)
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.concatenate([*dense_groups, outliers])})
    )
    cluster_ids = dict(
        simhash.assign_dense_clusters(
            nodes_df, simhash.SimHashConfig(stripe_rows=64)
        ).collect()
    )
    assert {cluster_ids[node] for node in outliers.tolist()} == {None}
    for group in dense_groups:
        components = np.array(
            reference_connected_components(
                len(group), find_close_pairs(group.view(np.uint64).tolist())
            )
        )
        largest_component = set(
            group[components == np.bincount(components).argmax()].tolist()
        )
        clustered_nodes = {
            node for node in group.tolist() if cluster_ids[node] is not None
        }
        assert clustered_nodes <= largest_component and len(
            clustered_nodes
        ) > 0.97 * len(largest_component)
        assert {cluster_ids[node] for node in clustered_nodes} == {min(clustered_nodes)}


def test_components_near_dense_cluster_match_brute_force(spark):
    fingerprints = generate_near_duplicate_fingerprints(1_500, 4)
    fingerprints = np.union1d(
        fingerprints,
        fingerprints[::20]
        ^ np.random.default_rng(5).integers(1 << 10, size=len(fingerprints[::20])),
    )
    nodes_df = spark.createDataFrame(pa.table({"node": fingerprints}))
    edges = simhash.build_fingerprint_edges(
        nodes_df, simhash.SimHashConfig(stripe_rows=32)
    ).collect()
    expected = reference_connected_components(
        len(fingerprints), find_close_pairs(fingerprints.view(np.uint64).tolist())
    )
    assert (
        reference_connected_components(
            len(fingerprints), np.searchsorted(fingerprints, edges).tolist()
        )
        == expected
    )
    assert len(set(expected)) > 1


def test_pivots_prune_nearly_all_distant_pairs():
    distances = simhash.compute_pivot_distances(
        np.random.default_rng(5).integers(-(2**63), 2**63, 500),
        simhash.SimHashConfig.pivots,
    )
    assert (np.abs(distances[:, None] - distances).max(axis=2) <= 4).sum() < 500 + 50


def test_deduplication_keeps_one_original_row_per_group(spark):
    text = generate_text(2_000, 9)
    duplicates = [
        make_document(31, text),
        make_document(30, text.upper() + " more"),
        *[make_document(32, generate_text(9, 8))] * 2,
    ]
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + duplicates)
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, *range(3, 10), 20, None, 21, -5, 30, 32]
    )


def vectors(spark, vector_rows: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(VECTOR_SCHEMA.names, row)) for row in vector_rows], VECTOR_SCHEMA
        )
    )


def reference_vector_groups(vector_rows: list[tuple]) -> Counter:
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    ids = [row[0] for row in vector_rows]
    unit_vectors = [
        None if row[2] is None else normalize(row[1]) for row in vector_rows
    ]
    edges = [
        (a, b)
        for a, b in combinations(
            [i for i, vector in enumerate(unit_vectors) if vector is not None], 2
        )
        if vector_rows[a][2] == vector_rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = get_component_ids(ids, edges)
    return Counter(
        (ids[i], degree[i], component_ids[i], ids[i] == component_ids[i])
        for i in range(len(vector_rows))
    )


def test_vector_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 300)
    monkeypatch.setattr(rows, "CROWDED_GROUPS", 3)
    monkeypatch.setattr(embedding_dedup, "SAMPLE_STEP", 4)
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((40, 24))
    dense_cluster = centroids[0] + rng.standard_normal((150, 24)) * rng.uniform(
        0.01, 0.2, (150, 1)
    )
    small_clusters = centroids.repeat(5, axis=0) + rng.standard_normal((200, 24)) * 0.14
    vector_rows = [
        (i, vector, 1 if i % 7 else 2)
        for i, vector in enumerate(np.vstack([dense_cluster, small_clusters]).tolist())
    ]
    vector_rows += [
        (400 + step, [math.cos(step / 6), math.sin(step / 6)], 1) for step in range(20)
    ]
    duplicate = vector_rows[200][1]
    vector_rows += [
        (500, duplicate, 1),
        (500, duplicate, 1),
        (None, duplicate, 1),
        (501, duplicate, None),
        (502, duplicate, None),
        (None, duplicate, 9),
    ]
    vector_rows += [
        (503, [x * 1e200 for x in duplicate], 1),
        (504, [x * 1e-200 for x in duplicate], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    vector_rows += [(600 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    input_df = with_conflicting_columns(vectors(spark, vector_rows))
    actual = find_near_duplicate_vectors(
        input_df, LshConfig(stripe_rows=20), label="label"
    ).collect()
    assert Counter(map(tuple, actual)) == reference_vector_groups(vector_rows)


def test_embedding_job_matches_brute_force(spark, sample_dir):
    vector_rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert Counter(
        map(tuple, jobs.embedding_duplicates(spark, sample_dir).collect())
    ) == reference_vector_groups(vector_rows)


@pytest.mark.parametrize("count", [0, 10**3, 10**10])
def test_hash_tables_bound_false_negative_rate_at_every_size(count):
    hash_tables = HashTables.sized_for(count, LshConfig())
    assert (
        1 - collision_probability(0.2, hash_tables.width) ** hash_tables.projections
    ) ** hash_tables.count <= 1e-5
    assert (
        count
        * collision_probability(math.sqrt(2), hash_tables.width)
        ** hash_tables.projections
        <= 1
    )


def test_unrelated_high_dimensional_vectors_rarely_collide(spark):
    points = np.random.default_rng(6).standard_normal((1_500, 256))
    nodes_df = spark.createDataFrame(
        pa.table({"scope": [0] * len(points), "vector": list(points)})
    )
    hash_tables = embedding_dedup.choose_hash_tables(nodes_df, LshConfig())
    buckets = hash_tables.buckets(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    num_shuffled = sum(
        size
        for table in buckets
        for size in Counter(table.tolist()).values()
        if size > 1
    )
    assert (
        num_shuffled * points.shape[1] / buckets.size <= embedding_dedup.STRAY_NUMBERS
    )


def test_candidate_buckets_are_deduplicated_by_membership(harsh):
    buckets_by_node = {
        1: [0, 5, 5, 5, 5],
        2: [1, 5, 5, 5, 5],
        3: [2, 6, 7, 5, 5],
        4: [3, 7, 8, 9, 9],
    }
    hashed_df = harsh.createDataFrame(
        [(node, None, 0, buckets) for node, buckets in buckets_by_node.items()],
        "node long, clique int, scope long, buckets array<long>",
    )
    actual = (
        embedding_dedup.select_candidate_buckets(hashed_df)
        .select("table", "node")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(1, 1), (1, 2), (3, 1), (3, 2), (3, 3)]


def test_tiles_yield_each_pair_once_and_skip_intra_clique_pairs(harsh):
    entries = [(1, node, 7 if node < 40 else None) for node in range(55)] + [
        (2, 100, None),
        (3, 101, 7),
        (3, 102, 7),
    ]
    tiled_df = tiles.assign_tiles(
        harsh.createDataFrame(entries, "bucket long, node long, clique int"),
        stripe_rows=6,
    )
    pairs = []
    for batch in tiles.align_batches_to_tiles(
        tiles.partition_by_tile(tiled_df).toArrow().to_batches(5)
    ):
        nodes = batch["node"].to_numpy()
        for left, right in tiles.iter_tile_pairs(batch, at_once=10):
            pairs += [
                tuple(sorted(pair))
                for pair in zip(nodes[left], nodes[right], strict=True)
            ]
    assert sorted(pairs) == [
        pair for pair in combinations(range(55), 2) if pair[1] >= 40
    ]


def test_empty_tables_have_no_duplicates(spark):
    assert records(find_near_duplicate_vectors(vectors(spark, []))) == []
    assert records(simhash.find_simhash_groups(documents(spark, []))) == []
