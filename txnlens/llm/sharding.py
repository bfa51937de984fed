"""Balance shards by bytes, tokens and rows using vector bin packing.

Identical texts form a group, represented as a vector of these three loads. Groups are assigned in
descending size order to the shard whose remaining capacity has the highest dot product with the
load vector (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The few large groups are
assigned first. The rest are hash-partitioned into lanes that run in parallel, each filling a
proportional share of every shard's remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from txnlens.llm.common.columns import digest, word_count
from txnlens.llm.common.rows import (
    CumulativeOffsets,
    skew_join_groups,
    numbered,
    unwrap_columns,
    wrap_columns,
)
from txnlens.workspace import materialize

LOAD_COLUMNS = ("size", "tokens", "rows")
# Per-row storage overhead, excluding the text.
ROW_OVERHEAD_BYTES = 8
# A group is large if any load exceeds 1/N of a shard's capacity, which bounds the number of large groups.
LARGE_GROUPS_PER_SHARD = 64


def add_load_metrics(
    documents: DataFrame, *, text: str = "text", tokens: str | None = None
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``ROW_OVERHEAD_BYTES``), ``tokens`` and ``group`` (a digest of the text).

    ``tokens`` names a token count column; if omitted, the word count is used. Null text is treated as empty.
    """
    text_col = coalesce(text, lit(""))
    size = octet_length(text_col).cast("long") + ROW_OVERHEAD_BYTES
    token_count = col(tokens) if tokens else word_count(text_col)
    return unwrap_columns(
        wrap_columns(documents, size=size, tokens=token_count, group=digest(text_col)),
        "size",
        "tokens",
        "group",
    )


def place(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return a shard ID for each row of ``loads``, updating ``free_capacity`` (one row per shard) in place.

    Both arrays are fractions of shard capacity. Groups are processed in descending order of their
    largest load. Only shards with enough free bytes are candidates; if there are none, the group
    falls back to the shard with the most free bytes.
    """
    shard_ids = np.empty(len(loads), np.int32)
    for group_idx in np.argsort(-loads.max(axis=1), kind="stable").tolist():
        load = loads[group_idx]
        scores = np.where(
            free_capacity[:, 0] >= load[0], np.maximum(free_capacity, 0) @ load, -1
        )
        best_shard = scores.argmax()
        shard_ids[group_idx] = best_shard = (
            best_shard if scores[best_shard] >= 0 else free_capacity[:, 0].argmax()
        )
        free_capacity[best_shard] -= load
    return shard_ids


def _normalize_loads(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in LOAD_COLUMNS]) / capacity
    )


def _aggregate_groups(items: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in LOAD_COLUMNS]
    return materialize(
        items.groupBy("group", "part").agg(*sums, F.min("draw").alias("first_draw")),
        "groups",
    )


def _split_oversized(
    items: DataFrame, oversized_groups: DataFrame, shard_bytes: float
) -> DataFrame:
    """Split ``oversized_groups`` into shard-sized parts. There are always fewer such groups than shards."""
    keys_df = oversized_groups.select("group").hint("broadcast")
    offsets_df = CumulativeOffsets(
        items.join(keys_df, "group", "left_semi"), "group", col("size")
    ).with_offset("offset")
    part_idx = floor((col("offset") + col("size") / 2) / shard_bytes).cast("int")
    parts_df = offsets_df.withColumn("part", part_idx).select(items.columns)
    return materialize(
        items.join(keys_df, "group", "left_anti").unionByName(parts_df), "parts"
    )


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, capacity: np.ndarray, num_lanes: int
) -> DataFrame:
    """Assign each group part to a shard, returning ``group``, ``part``, ``rows`` and ``shard``."""
    group_columns = ["group", "part", "rows"]
    schema = groups.select(*group_columns, lit(0).alias("shard")).schema
    sort_keys = [("first_draw", "ascending"), ("part", "ascending")]
    max_load_ratio = greatest(
        *(
            col(name) / float(limit)
            for name, limit in zip(LOAD_COLUMNS, capacity, strict=True)
        )
    )
    is_large = max_load_ratio * LARGE_GROUPS_PER_SHARD > 1

    large_groups = groups.filter(is_large).toArrow().sort_by(sort_keys)
    free_capacity = np.ones((num_shards, len(LOAD_COLUMNS)))
    large_groups = large_groups.select(group_columns).append_column(
        "shard",
        pa.array(place(_normalize_loads(large_groups, capacity), free_capacity)),
    )
    remaining_capacity = np.maximum(free_capacity, 1e-12)

    def assign_lane_groups(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        loads = _normalize_loads(table, capacity)
        # Rotate the shard order per lane so tie-breaking is not biased toward any shard.
        shard_order = np.roll(
            np.arange(num_shards, dtype=np.int32), table["lane"][0].as_py()
        )
        lane_capacity = (
            remaining_capacity[shard_order]
            / remaining_capacity.sum(axis=0)
            * loads.sum(axis=0)
        )
        return table.select(group_columns).append_column(
            "shard", pa.array(shard_order[place(loads, lane_capacity)])
        )

    small_groups_df = groups.filter(~is_large).withColumn(
        "lane", pmod("first_draw", lit(num_lanes))
    )
    assignments_df = small_groups_df.groupBy("lane").applyInArrow(
        assign_lane_groups, schema
    )
    return materialize(
        assignments_df.unionByName(
            groups.sparkSession.createDataFrame(large_groups, schema)
        ),
        "placed",
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    lane_groups: int = 50_000,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` (contiguous position in the shard) to ``add_load_metrics`` output.

    Identical texts are co-located unless their combined bytes exceed one shard, in which case they
    span several. Slots are ordered by a hash of key and group, giving a deterministic shuffle within
    each shard. Duplicate rows and null keys get slots as usual, and null loads count as 0. Existing
    output columns are overwritten. Other columns are materialized once and joined to the final assignments.
    """
    loads = {
        name: coalesce(col(name).cast("long"), lit(0)) for name in ("size", "tokens")
    }
    wrapped_df = wrap_columns(
        documents, **loads, group=col("group"), draw=xxhash64(key, "group")
    )
    indexed_df = numbered(wrapped_df, "item", "measured")
    items_df = indexed_df.drop("row").withColumns({"rows": lit(1), "part": lit(0)})

    groups_df = _aggregate_groups(items_df)
    num_groups, max_group_bytes, *totals = groups_df.agg(
        count("*"), F.max("size"), *map(F.sum, LOAD_COLUMNS)
    ).first()
    capacity = np.array([total or 1 for total in totals]) / num_shards
    if num_groups and max_group_bytes > capacity[0]:
        items_df = _split_oversized(
            items_df,
            groups_df.filter(col("size") > float(capacity[0])),
            float(capacity[0]),
        )
        groups_df = _aggregate_groups(items_df)

    assignments_df = _assign_groups_to_shards(
        groups_df, num_shards, capacity, max(1, math.ceil(num_groups / lane_groups))
    )
    sharded_df = skew_join_groups(
        items_df.select("item", "draw", "group", "part"),
        assignments_df,
        ["group", "part"],
        "rows",
    )
    shard_offsets = CumulativeOffsets(
        materialize(sharded_df.select("item", "draw", "shard"), "sharded"),
        "shard",
        lit(1),
    )
    return unwrap_columns(
        indexed_df.join(shard_offsets.with_offset("slot"), "item"), "shard", "slot"
    )


def write_shards(documents: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard. ``output_dir`` must not exist.

    Multiple tasks write each shard. Reading its files in filename order yields rows in slot order.
    """
    sorted_df = documents.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
