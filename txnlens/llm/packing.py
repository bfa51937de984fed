"""Pack documents into training sequences using best-fit decreasing, with an optimality check on bin counts.

Only documents longer than a sequence are split. Pieces shorter than a sequence are distributed
across bounded-size partitions. Each partition is packed and its bin count compared with a lower
bound. Partitions that meet the bound are optimal and final; the rest are repacked in pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnlens.llm.common.bin_packing import best_fit_decreasing, lower_bound, repack
from txnlens.llm.common.columns import sanitize_utf8
from txnlens.llm.common.encoding import TokenEncoder
from txnlens.llm.common.rows import numbered, unwrap_columns, wrap_columns
from txnlens.llm.common.splitting import binary_array, iter_chunks
from txnlens.workspace import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")
OUTPUT_COLUMNS = ("sequence_id", "offset", "partition", "lower_bound", "certified")
_PACKED_SCHEMA = (
    "item long, length long, draw long, partition long, sequence_id long, offset long, "
    "lower_bound long, certified boolean"
)
# sequence_id = (partition << _BIN_BITS) + bin index within the partition.
_BIN_BITS = 32
_CHUNK_BYTES = 1 << 20


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    eos_token_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split it into pieces of ``capacity`` tokens.

    The first piece may be shorter. Returns ``key``, ``piece`` (zero-based index), ``start`` (token
    offset in the document), ``length`` and ``token_ids`` (little-endian uint32). Null or empty text
    yields only ``eos_token_id``. Every row produces its own pieces, even with a null or duplicate
    key. Other columns are ignored.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            encoder = encoder or TokenEncoder(tokenizer_bc.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(
                ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], eos_token_id
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx))
                - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
            )
            ends = (doc_lengths - (piece_counts - 1) * capacity)[
                doc_idx
            ] + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            token_ids = binary_array(
                ids, TOKEN_ID_DTYPE.itemsize * np.append(0, np.cumsum(lengths))
            ).cast(pa.binary())
            columns = [
                chunk["key"].take(doc_idx),
                piece_idx.astype(np.int32),
                ends - lengths,
                lengths,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["key", "piece", "start", "length", "token_ids"]
            )
        # Free the encoder's cache explicitly, since the Python worker is reused after this task.
        del encoder
        pa.default_memory_pool().release_unused()

    texts_df = documents.select(
        col(key).alias("key"), sanitize_utf8(text).alias("text")
    )
    schema = f"key {texts_df.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema).withColumnRenamed("key", key)


def _build_packing_table(
    items: pa.Table, bins: np.ndarray, partition_id: int, capacity: int
) -> pa.Table:
    """Build one partition's packing table, including its lower bound and whether the packing meets it."""
    lengths = items["length"].to_numpy()
    used_bins, bins = np.unique(bins, return_inverse=True)
    order = np.lexsort((-lengths, bins))
    bins = bins[order]
    offsets = np.cumsum(lengths[order]) - lengths[order]
    min_bins = lower_bound(lengths, capacity)
    packing_columns = {
        "partition": np.full(len(bins), partition_id),
        "sequence_id": (partition_id << _BIN_BITS) + bins,
        "offset": offsets - offsets[np.searchsorted(bins, bins)],
        "lower_bound": np.full(len(bins), min_bins),
        "certified": np.full(len(bins), len(used_bins) == min_bins),
    }
    return pa.table(
        {name: items[name].take(order) for name in ("item", "length", "draw")}
        | packing_columns
    )


def _stratify_by_length(items: DataFrame, num_partitions: int) -> DataFrame:
    """Assign items to partitions with similar length distributions.

    Items are hash-bucketed, sorted by length, then assigned round-robin, offset by their bucket index.
    """
    bucketed_df = items.withColumn("hand", pmod("draw", lit(num_partitions)))
    rank = row_number().over(Window.partitionBy("hand").orderBy("length", "draw"))
    return bucketed_df.withColumn(
        "partition", (col("hand") + rank) % num_partitions
    ).drop("hand")


def _pack_partitions(
    items: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int
) -> DataFrame:
    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
        return _build_packing_table(
            table, bins, table["partition"][0].as_py(), capacity
        )

    def repack_pair(table: pa.Table) -> pa.Table:
        """Repack two partitions. One gets the fuller bins, so it tends to meet its bound; the other gets the rest."""
        table = table.sort_by([("draw", "ascending"), ("sequence_id", "ascending")])
        lengths = table["length"].to_numpy()
        partition_ids = np.unique(table["partition"]).tolist()
        bins = repack(lengths, table["sequence_id"].to_numpy(), capacity)
        bin_splits = np.array_split(
            np.argsort(np.bincount(bins, lengths), kind="stable"), len(partition_ids)
        )
        masks = (
            (partition_id, np.isin(bins, bin_ids))
            for partition_id, bin_ids in zip(partition_ids, bin_splits, strict=True)
        )
        return pa.concat_tables(
            _build_packing_table(table.filter(mask), bins[mask], partition_id, capacity)
            for partition_id, mask in masks
        )

    num_partitions = max(1, math.ceil(items.count() / partition_pieces))
    packed_df = materialize(
        _stratify_by_length(items, num_partitions)
        .groupBy("partition")
        .applyInArrow(pack_partition, _PACKED_SCHEMA),
        "packed",
    )
    optimal_dfs = []
    for bit in range(min(max_exchanges, (num_partitions - 1).bit_length())):
        uncertified_df = packed_df.filter(~col("certified"))
        if uncertified_df.isEmpty():
            break
        optimal_dfs.append(packed_df.filter("certified"))
        # Pair partitions whose IDs differ only in this bit, so each round forms new pairs.
        pairs = uncertified_df.withColumn(
            "pair", col("partition").bitwiseAND(~(1 << bit))
        ).groupBy("pair")
        packed_df = materialize(
            pairs.applyInArrow(repack_pair, _PACKED_SCHEMA), "packed"
        )
    return reduce(DataFrame.unionByName, optimal_dfs, packed_df)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    partition_pieces: int = 32_768,
    max_exchanges: int = 3,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, aiming for the fewest sequences of ``capacity`` tokens.

    Also adds the piece's ``partition``, the ``lower_bound`` on that partition's sequence count, and
    ``certified``, which is true if the bound is met. Full-length pieces skip partitioning, are always
    certified, and get a negative sequence ID.

    Duplicate rows are treated as separate pieces, and a row hash breaks ties on length. Pieces whose
    length is null, below 1 or above ``capacity`` get null outputs. Existing output columns are
    overwritten.
    """
    row_hash = xxhash64(col("row").cast("string"))
    indexed_df = numbered(
        wrap_columns(pieces, length=col(length).cast("long")).withColumn(
            "draw", row_hash
        ),
        "item",
        "pieces",
    )
    partial_df = indexed_df.filter(col("length").between(1, capacity - 1)).select(
        "item", "length", "draw"
    )
    packed_df = _pack_partitions(
        partial_df, capacity, partition_pieces, max_exchanges
    ).select("item", *OUTPUT_COLUMNS)
    full_piece_values = {
        "sequence_id": -1 - col("item"),
        "offset": lit(0),
        "certified": lit(True),
    }
    overrides = {
        name: when(col("length") == capacity, value).otherwise(col(name))
        for name, value in full_piece_values.items()
    }
    return unwrap_columns(
        indexed_df.join(packed_df, "item", "left").withColumns(overrides),
        *OUTPUT_COLUMNS,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and ``piece_lengths`` (for the attention mask)."""
    by_sequence = packed_pieces.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    sequences_df = by_sequence.agg(
        sort_array(collect_list(struct("offset", "length", "token_ids"))).alias(
            "pieces"
        )
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )
