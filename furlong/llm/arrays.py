"""Vectorised tokenization, hashing and duplicate detection for the texts of an Arrow batch."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 20

ENTRIES_PER_BUCKET = 500_000

# Alphabets: lookup tables indicating whether each byte value is part of a token.
NON_SPACE = bytes(not (byte == 32 or 9 <= byte <= 13) for byte in range(256))
NON_NEWLINE = bytes(byte != 10 for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def count(self, alphabet: bytes) -> np.ndarray:
        """Count the bytes of each text that are in the alphabet."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self._within(alphabet)), self.bounds)
        )

    def tokens(self, alphabet: bytes) -> Tokens:
        """Tokenize into maximal runs of alphabet bytes. Tokens never cross text boundaries."""
        starts, ends, rows, counts = self.token_spans(alphabet)
        return Tokens(hash_spans(self.data, starts, ends), starts, ends, rows, counts)

    def token_spans(self, alphabet: bytes) -> tuple[np.ndarray, ...]:
        """Return the starts, ends, rows and counts of :meth:`tokens` without the hashing cost."""
        in_token = self._within(alphabet)
        is_continuation = np.zeros(len(in_token) + 1, bool)
        is_continuation[1:-1] = in_token[:-1] & in_token[1:]
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        counts = np.diff(np.searchsorted(starts, self.bounds))
        rows = np.repeat(np.arange(len(counts)), counts)
        return starts, ends, rows, counts

    def _within(self, alphabet: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(alphabet), bool)


@dataclass(frozen=True)
class Tokens:
    """The hash, byte span and row index of each token, plus the token count of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first token index of each n-gram of ``size`` tokens within a text."""
        num_windows = max(len(self.hashes) - size + 1, 0)
        ngram_hashes = self.hashes[:num_windows]
        for offset in range(1, size):
            ngram_hashes = combine(
                ngram_hashes, self.hashes[offset : offset + num_windows]
            )
        ngram_starts = np.flatnonzero(self.rows[:num_windows] == self.rows[size - 1 :])
        return ngram_hashes[ngram_starts], ngram_starts

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.int64)


def tokenize_normalized(column: pa.Array) -> Tokens:
    """Tokenize valid UTF-8 texts into lowercase words, dropping ASCII punctuation."""
    return TextBuffer.of(pc.utf8_lower(column)).tokens(ALPHANUMERIC)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding about ``size`` bytes of ``column`` each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    return mix(first.view(np.uint64) + second.view(np.uint64) * GOLDEN_RATIO_64)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    return _hash_chunks(_uint64_windows(data), starts, ends)


def hash_windows(data: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``length`` bytes (at least 8) at each start offset."""
    hashes, width = mix(_uint64_windows(data)), 8
    while width < length:
        step = min(width, length - width)
        hashes = combine(hashes[:-step], hashes[step:])
        width = width + step
    return hashes[: max(len(data) - length + 1, 0)]


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the duplicated values and of each value's first occurrence."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_duplicate, is_first = np.zeros((2, len(values)), bool)
    is_duplicate[order[~(is_boundary[:-1] & is_boundary[1:])]] = True
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_boundary[:-1]))] = True
    return is_duplicate, is_first


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open spans into sorted ``(start, end)`` rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[gaps[:-1]], ends[gaps[1:]]])


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group values by key, preserving their order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def get_bucket_count(num_entries: int | None) -> int:
    """Return the number of buckets :func:`pack_buckets` needs to keep each task small."""
    return max(math.ceil((num_entries or 0) / ENTRIES_PER_BUCKET), 1)


def pack_buckets(entries: np.ndarray, num_buckets: int) -> list[dict]:
    """Partition records by their ``hash`` field and serialize each bucket as one shuffle row."""
    groups = group_by_key(entries["hash"] % np.uint64(num_buckets), entries)
    return [
        {"bucket": bucket, "entries": records.tobytes()} for bucket, records in groups
    ]


def unpack_records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a binary column into a single array of records, skipping nulls."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)


def _uint64_windows(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def _hash_chunks(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each span's 8-byte chunks. Large inputs are halved to save memory."""
    chunk_counts = (ends - starts + 7) >> 3
    if chunk_counts.sum() > SLICE_BYTES and len(chunk_counts) > 1:
        halves = zip(np.array_split(starts, 2), np.array_split(ends, 2))
        return np.concatenate([_hash_chunks(windows, *half) for half in halves])
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    offsets = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - offsets
    chunks = windows[offsets] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(combine(chunks, remaining_bytes), first_chunk)
