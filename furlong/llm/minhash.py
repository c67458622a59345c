"""Shingling, MinHash half-band keys, and exact Jaccard clustering for a few hundred sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa

from furlong.llm.arrays import NON_SPACE, TextBuffer, combine, mix

# Sets are compared using a binary incidence matrix, processed in chunks of this many cells.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold``. The false negative rate is at most ``miss_rate``
    for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    hashes_per_collection: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate lie between 0 and 1")
        if min(self.shingle_words, self.hashes_per_collection) < 1:
            raise ValueError("a shingle needs a word, and a collection a hash")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def collections(self) -> int:
        """The number of hash collections needed for a similar pair to collide in at least two.

        Every pair of collections forms an LSH table, so ``m`` collections give ``m (m - 1) / 2``
        tables and the hashing cost grows only with the square root of the table count.
        """
        p_match = self.threshold**self.hashes_per_collection
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)
            <= self.miss_rate
        )


def shingle_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    texts = TextBuffer.of(column)
    words = TextBuffer(texts.data.lower(), texts.bounds).tokens(NON_SPACE)
    shingles, starts = words.ngrams(shingle_size)
    ends = np.cumsum(words.counts)
    sets = []
    for hashes, end, n_words in zip(
        np.split(shingles, starts.searchsorted(ends)), ends, words.counts
    ):
        if 0 < n_words < shingle_size:
            hashes = combine(words.hashes[end - n_words : end], np.arange(n_words)).sum(
                keepdims=True
            )
        hashes.sort()
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def half_band_keys(sets: list[np.ndarray], config: SimilarityConfig) -> np.ndarray:
    """Return one key per set and hash collection by hashing the collection's MinHash values."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    values = np.concatenate(sets).astype(np.uint32)
    shape = (config.collections, config.hashes_per_collection)
    multipliers = (
        mix(np.arange(1, np.prod(shape) + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    keys = np.zeros((len(sets), config.collections), np.uint64)
    for collection_index, collection in enumerate(multipliers.reshape(shape)):
        key = np.full(len(starts), collection_index)
        for multiplier in collection:
            key = combine(
                key, np.minimum.reduceat(values * multiplier, starts).astype(np.uint64)
            )
        keys[sizes > 0, collection_index] = key
    return keys.view(np.int64)


def cluster_similar_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = _intersection_sizes(sets, sizes)
    union = sizes[:, None] + sizes - overlap
    is_similar = (overlap > 0) & (
        threshold.denominator * overlap >= threshold.numerator * union
    )
    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(is_similar, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = np.diff(shingles[order]) == 0
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    n_columns = columns[-1] + 1 if len(columns) else 0
    chunk_width = max(MATRIX_CELLS // len(sets), 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*columns.searchsorted([start, start + chunk_width]))
        matrix = np.zeros((len(sets), min(chunk_width, n_columns - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
