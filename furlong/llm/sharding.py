"""Range partitioning of documents into shards of nearly equal size, using sampled splitters."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from furlong.llm.frames import stage_narrow, row_struct
from furlong.llm.splitters import (
    OVERSIZE_FACTOR,
    Ranges,
    lookup,
    find_range_index,
    target_range_size,
    split_ranges,
)
from furlong.sources.scratch import ScratchFolder

# The sort key has the group hash in its high bits and the id hash in its low bits, so that
# oversized groups can be split.
GROUP_BITS = 40
ID_BITS = 22

MAX_RANGE_BYTES = 256 << 20

ADDED_COLUMNS = ("size", "shard", "slot")


def document_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column | str = "text",
    ranges_per_shard: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (zero-based position within the shard).

    Rows are ordered by a hash of ``group`` and split into small ranges at the quantiles of a
    size-weighted sample. Oversized ranges are resampled and split again, first between groups and
    then within any group too large for one range. Consecutive ranges form a shard, so a shard
    deviates from its target size by at most ``2 / ranges_per_shard`` of that size, or one document.
    Slots are numbered per range, so no task sorts a whole shard.

    Every row is returned. Null and empty texts have size 1. Rows with the same group and id
    (including null) share a shard and get different slots. Small inputs may leave some shards empty.
    Input columns with the same names as the added columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group_hash = shiftrightunsigned(xxhash64(lit(seed), group), 64 - GROUP_BITS)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - ID_BITS)
    keyed = docs.select(
        (shiftleft(group_hash, ID_BITS) + id_hash).alias("key"),
        document_size().alias("size"),
        "doc_id",
        row_struct(),
    )
    with ScratchFolder(docs.sparkSession, "shards") as scratch:
        keys = stage_narrow(scratch, keyed.select("key", "size"))
        target_size = target_range_size(
            keys, num_shards * ranges_per_shard, MAX_RANGE_BYTES
        )
        group_keys = keys.withColumns(
            {"key": shiftright("key", ID_BITS), "member": col("key")}
        )
        group_ranges = split_ranges(group_keys, target_size)
        ranges = replace(group_ranges, splitters=group_ranges.splitters << ID_BITS)
        if np.any((ranges.size > OVERSIZE_FACTOR * target_size) & (ranges.rows > 1)):
            ranges = split_ranges(keys, target_size, ranges.splitters)

    shard_ids, slot_offsets = _assign_ranges_to_shards(ranges, num_shards)
    position_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    )
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ADDED_COLUMNS
    ]
    return keyed.withColumn(
        "range", find_range_index(ranges.splitters, col("key"))
    ).select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "size",
        lookup(shard_ids, col("range")).cast("int").alias("shard"),
        (lookup(slot_offsets, col("range")) + position_in_range).alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each shard's files in slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _assign_ranges_to_shards(
    ranges: Ranges, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each range, the shard containing its byte midpoint and its first row's slot."""
    midpoints = np.cumsum(ranges.size) - ranges.size / 2
    shard_ids = np.minimum(
        midpoints * num_shards // max(ranges.size.sum(), 1), num_shards - 1
    ).astype(np.int64)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    return shard_ids, row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
