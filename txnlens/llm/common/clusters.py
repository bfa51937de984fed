"""Cluster near-duplicate pairs into connected components."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from txnlens.llm.common.rows import skew_join_groups
from txnlens.operators.components import connected_components
from txnlens.workspace import materialize

LINK_SCHEMA = "node long, other long"
LINKS_PER_TASK = 1_000_000


def contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to one edge from each non-root node to its component's minimum node ID."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def empty_edges() -> np.ndarray:
    """Return an empty edge array."""
    return np.zeros((2, 0), np.int64)


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    yield pa.record_batch(
        list(contract_to_stars(np.hstack([empty_edges(), *edges]))), ["node", "other"]
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (the minimum reachable node ID) and the component ``size``.

    ``links`` must be materialized. Edges are first contracted within partitions of bounded size, so
    the distributed algorithm only has to merge components that span partitions.
    """
    num_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
    return connected_components(
        links.repartition(num_partitions).mapInArrow(_contract_partition, LINK_SCHEMA)
    )


def propagate_component_min(
    nodes_df: DataFrame, links: DataFrame, value: str
) -> DataFrame:
    """Replace column ``value`` with its minimum per connected component. Both DataFrames must be materialized."""
    components_df = find_connected_components(links).select("node", "component")
    labeled_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labeled_df = materialize(labeled_df, "components")
    component_min_df = labeled_df.groupBy("component").agg(
        F.min(value).alias(value), count("*").alias("nodes")
    )
    return skew_join_groups(
        labeled_df.drop(value),
        materialize(component_min_df, "least"),
        ["component"],
        "nodes",
    ).select(nodes_df.columns)
