"""Sum values over each node's distinct neighbours, where neighbours are nodes that share a group.

Enumerating pairs would be quadratic in the group size. Instead, the inclusion-exclusion principle
adds the totals of a node's groups, subtracts their two-way intersections, adds their three-way
intersections, and so on. A node in k groups needs at most 2^k - 1 terms, regardless of group size.

Nodes with identical group memberships are *twins* and share their terms. The few *hubs*, which have
too many groups for this expansion, skip the intersections and enumerate their adjacent twin sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from txnlens.operators.joins import join_totals
from txnlens.session import run_concurrently
from txnlens.workspace import materialize

MAX_NON_HUB_GROUPS = 8


@dataclass(frozen=True)
class Neighbourhoods:
    """Each node's neighbourhood, including itself, as a weighted sum of pools (group intersections and twin sets).

    Attributes:
        nodes: Maps each ``node`` to its representative ``twin``, the smallest node in its twin set.
        members: One row per ``pool`` and member ``node``.
        terms: The ``weight`` of each ``pool`` in the sum for each ``twin``.
    """

    nodes: DataFrame
    members: DataFrame
    terms: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame) -> "Neighbourhoods":
        """Build neighbourhoods from distinct rows of ``node`` and a numeric ``group``."""
        memberships = materialize(memberships.select("node", "group"), "memberships")
        nodes = materialize(_with_representatives(memberships), "twins")
        representatives = nodes.filter(col("node") == col("twin"))
        twin_memberships = join_totals(memberships, representatives, "node").select(
            "twin", "group", "is_hub"
        )
        overlaps = materialize(
            _shared_overlaps(twin_memberships.filter(~col("is_hub"))), "overlaps"
        )

        # Intersections containing only the node's own twin set were omitted. All signs sum to 1, so use the remainder.
        signs = (
            overlaps.select("twin", -col("weight"))
            .union(representatives.select("twin", lit(1)))
            .toDF("twin", "weight")
        )
        self_terms = (
            signs.groupBy("twin", _overlap_key(twin="twin"))
            .agg(F.sum("weight").alias("weight"))
            .filter("weight <> 0")
        )
        terms = overlaps.unionByName(self_terms).unionByName(
            _hub_terms(twin_memberships)
        )
        members = join_totals(nodes, overlaps, "twin").select("node", "pool")
        members = members.union(nodes.select("node", _overlap_key(twin="twin")))
        spark = memberships.sparkSession
        materialized = run_concurrently(
            spark,
            lambda: materialize(members, "pools"),
            lambda: materialize(terms, "terms"),
        )
        return cls(nodes.select("node", "twin"), *materialized)

    def totals(self, values: DataFrame) -> DataFrame:
        """Return the neighbourhood ``total`` for each ``twin``, given rows of ``node`` and ``value``."""
        pool_totals = (
            join_totals(self.members, values, "node")
            .groupBy("pool")
            .agg(F.sum("value").alias("value"))
        )
        terms_by_twin = join_totals(self.terms, pool_totals, "pool").groupBy("twin")
        return terms_by_twin.agg(F.sum(col("weight") * col("value")).alias("total"))


def _overlap_key(groups: Column | None = None, twin: str | None = None) -> Column:
    """Build the ``pool`` key for a group intersection or a twin set."""
    overlap = (
        (array() if groups is None else groups).cast("array<bigint>").alias("groups")
    )
    return struct(
        overlap, (col(twin) if twin else lit(None)).cast("bigint").alias("twin")
    ).alias("pool")


def _with_representatives(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its representative (smallest) ``twin`` and an ``is_hub`` flag."""
    # Fingerprint the set of groups with two sums of 64-bit hashes, since it may be too large to collect.
    digest = struct(
        *(
            F.sum(xxhash64(lit(salt), "group").cast("decimal(27,0)"))
            for salt in range(2)
        )
    )
    is_hub = count("*") > MAX_NON_HUB_GROUPS
    node_digests = memberships.groupBy("node").agg(
        digest.alias("digest"), is_hub.alias("is_hub")
    )
    representatives = node_digests.groupBy("digest").agg(F.min("node").alias("twin"))
    return join_totals(node_digests, representatives, "digest").select(
        "node", "twin", "is_hub"
    )


def _shared_overlaps(non_hub_memberships: DataFrame) -> DataFrame:
    """Return each subset of a twin's groups shared with another twin set, as ``pool`` with its sign as ``weight``."""
    twin_groups = non_hub_memberships.groupBy("twin").agg(
        sort_array(collect_list("group")).alias("groups")
    )
    bitmasks = sequence(lit(1), call_function("shiftleft", lit(1), size("groups")) - 1)
    subset = F.filter("groups", lambda _, index: getbit("choice", index) == 1)
    sign = (bit_count("choice") % 2 * 2 - 1).cast("bigint")
    subsets = twin_groups.withColumn("choice", explode(bitmasks)).select(
        "twin", _overlap_key(subset), sign.alias("weight")
    )
    shared_pools = subsets.groupBy("pool").count().filter(col("count") > 1)
    return join_totals(subsets, shared_pools, "pool", "left_semi")


def _hub_terms(twin_memberships: DataFrame) -> DataFrame:
    """Return terms linking each hub to its adjacent twin sets, in both directions."""
    hubs = twin_memberships.filter("is_hub").select(col("twin").alias("hub"), "group")
    edges = (
        twin_memberships.join(hubs, "group")
        .filter(col("twin") != col("hub"))
        .select("hub", "twin", "is_hub")
        .distinct()
    )
    pairs = (
        edges.select("hub", "twin")
        .union(edges.filter(~col("is_hub")).select("twin", "hub"))
        .toDF("twin", "other")
    )
    return pairs.select(
        "twin", _overlap_key(twin="other"), lit(1).cast("bigint").alias("weight")
    )
