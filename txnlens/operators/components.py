"""Connected components of a graph given as a table of edges.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Long chains shrink geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from txnlens.operators.joins import join_totals
from txnlens.workspace import materialize


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    pairs = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    return edges.select(inline(pairs))


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbour(edges).withColumnRenamed("node", "other")
    return join_totals(edges, parents, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    joined = join_totals(edges, _min_neighbour(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node id) and component ``size`` for each non-isolated node.

    ``edges`` has two columns of node ids and is treated as undirected.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    edges = materialize(
        oriented.filter(col("node") != col("other")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    leaves = edges.withColumnRenamed("other", "component")
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", col("component"))
    return (
        join_totals(leaves, sizes, "component")
        .unionByName(roots)
        .select("node", "component", "size")
    )
