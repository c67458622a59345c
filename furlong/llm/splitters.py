"""Range-partition a key space into roughly equal-sized ranges using size-weighted sampling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from furlong.llm.frames import array_literal

SAMPLES_PER_RANGE = 32

# A range is oversized when it exceeds this multiple of the target size.
OVERSIZE_FACTOR = 2

# Soft cap on the range count, applied by raising the target size. Bounds the data collected.
MAX_RANGES = 1 << 17


@dataclass(frozen=True)
class Ranges:
    """Key ranges, where range ``i`` covers ``[splitters[i - 1], splitters[i])``.

    The other fields are exact per-range statistics: row count, total size, min key and max key.
    """

    splitters: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def lookup(values: np.ndarray, index: Column) -> Column:
    """Return the value at a zero-based index, or null if the index is out of bounds."""
    return get(array_literal(values.tolist(), "array<long>"), index)


def find_range_index(splitters: np.ndarray, key: Column) -> Column:
    """Return the index of the range containing ``key``, using binary search."""
    strides = [1 << power for power in range(len(splitters).bit_length(), -1, -1)]

    def search_step(index: Column, stride: Column) -> Column:
        should_advance = lookup(splitters, index + stride - 1) <= key
        return when(should_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), search_step)


def target_range_size(keys_df: DataFrame, min_ranges: int, max_size: int) -> int:
    """Return a range size for at least ``min_ranges`` ranges, capped at ``max_size`` if possible."""
    total_size = keys_df.agg(F.sum("size")).first()[0] or 0
    return max(min(total_size // min_ranges, max_size), total_size // MAX_RANGES, 1)


def split_ranges(
    keys_df: DataFrame, target_size: int, splitters: np.ndarray | None = None
) -> Ranges:
    """Split ranges until each is near the target size or contains a single key.

    ``keys_df`` must have non-null ``key`` and ``size`` columns. Each pass computes range statistics
    over all rows, samples the oversized ranges and splits them at the sample quantiles. Sampling
    uses a hash of all columns, so the result does not depend on how the input is partitioned.
    """
    splitters = np.empty(0, np.int64) if splitters is None else splitters
    while True:
        ranges = _compute_range_stats(keys_df, splitters)
        is_oversized = (ranges.size > OVERSIZE_FACTOR * target_size) & (
            ranges.low < ranges.high
        )
        if not is_oversized.any():
            return ranges
        quantiles = _quantile_splitters(
            *_sample_keys(keys_df, splitters, is_oversized, target_size), target_size
        )
        low = ranges.low[is_oversized]
        high = ranges.high[is_oversized]
        is_unsplit = np.searchsorted(quantiles, low, "right") == np.searchsorted(
            quantiles, high, "right"
        )
        midpoints = np.maximum(low // 2 + high // 2, low + 1)
        splitters = np.unique(
            np.concatenate([splitters, quantiles, midpoints[is_unsplit]])
        )


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> Ranges:
    stats_table = (
        keys_df.groupBy(find_range_index(splitters, col("key")))
        .agg(count("*"), F.sum("size"), F.min("key"), F.max("key"))
        .toArrow()
    )
    range_indices, *columns = (column.to_numpy() for column in stats_table.columns)
    stats = np.zeros((len(columns), len(splitters) + 1), np.int64)
    stats[:, range_indices] = columns
    return Ranges(splitters, *stats)


def _sample_keys(
    keys_df: DataFrame, splitters: np.ndarray, range_mask: np.ndarray, target_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the selected ranges in proportion to size, returning sorted keys and their weights."""
    stride = max(target_size // SAMPLES_PER_RANGE, 1)
    sample_hash = pmod(xxhash64(*keys_df.columns, lit(len(splitters))), lit(stride))
    sample = (
        keys_df.filter(sample_hash < col("size"))
        .filter(
            lookup(range_mask.astype(int), find_range_index(splitters, col("key"))) == 1
        )
        .groupBy("key")
        .agg(F.sum(greatest("size", lit(stride))).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    return sample["key"].to_numpy(), sample["weight"].to_numpy()


def _quantile_splitters(
    keys: np.ndarray, weights: np.ndarray, target_size: int
) -> np.ndarray:
    """Place a splitter after each key that fills a range, and before any key that fills one alone."""
    cumulative_weights = np.cumsum(weights)
    is_boundary = (
        cumulative_weights // target_size
        > (cumulative_weights - weights) // target_size
    )
    return np.union1d(keys[is_boundary] + 1, keys[weights >= target_size])
