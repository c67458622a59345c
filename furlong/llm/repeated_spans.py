"""Byte-level exact substring deduplication using matches from a suffix index.

A match means two suffixes share a prefix. Its *context* is the text covered by the windows that
select that suffix as their anchor. Identical windows select anchors with identical prefixes, so
contexts are sorted by prefix and compared with their neighbors in bounded chunks. If a run of
contexts may cross a chunk boundary, as with a very common passage, its distinct windows are also
shuffled by hash and compared across the cluster.

A passage of many short words can fall below the byte threshold for removal. Its word windows are
included in the same contexts, and any duplicates are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, percentile_approx, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from furlong.llm import arrays
from furlong.llm.arrays import TextBuffer
from furlong.llm.frames import ROW_KEY, hint_shuffle_hash, row_key
from furlong.llm.suffix_index import (
    BYTES,
    ANCHOR_CHUNK_WINDOWS,
    KINDS,
    Anchors,
    SuffixIndex,
    prefix_hashes,
    prefixes,
    find_word_windows,
)
from furlong.session import shuffle_partitions
from furlong.sources.scratch import ScratchFolder

KEY_FIELDS = dict.fromkeys(ROW_KEY, pa.int64())

# Document offsets of a context's byte windows and word windows. Its text covers both ranges.
EDGES = ["start", "end", "words_start", "words_end"]

# A context with a null prefix and text is already known to be a duplicate.
CONTEXT_SCHEMA = pa.schema(
    KEY_FIELDS
    | dict.fromkeys(EDGES, pa.int64())
    | {"prefix": pa.binary(), "text": pa.binary()}
)
# Each row holds either packed windows pending comparison or one document's packed repeated spans.
MATCH_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "entries": pa.binary()} | KEY_FIELDS | {"spans": pa.binary()}
)
SPANS_SCHEMA = pa.schema(KEY_FIELDS | {"spans": pa.binary()})
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": SPAN_LIST_TYPE,
        "kept": pa.binary(),
        "repeats": SPAN_LIST_TYPE,
    }
)

WINDOW_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("row_id", "i8"),
        ("row_hash", "i8"),
        ("kind", "i1"),
        ("start", "i4"),
        ("end", "i4"),
        ("is_settled", "?"),
    ]
)

BUCKETS_PER_PARTITION = 4


def deduplicate_passages(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    min_words: int | None = None,
) -> DataFrame:
    """Index all documents in batches by id range, then apply :func:`remove_repeated_spans`."""
    index_dir = ScratchFolder(docs.sparkSession, "index").path
    index = SuffixIndex(docs.sparkSession, index_dir, min_length, min_words=min_words)
    doc_id = col("doc_id")
    probabilities = [i / batches for i in range(batches)]
    quantiles = docs.agg(percentile_approx(doc_id, probabilities)).first()[0] or []
    boundaries = sorted(set(quantiles[1:]))
    for low, high in zip([None, *boundaries], [*boundaries, None]):
        batch = docs if low is None else docs.where(doc_id > low)
        batch = (
            batch if high is None else batch.where(doc_id.isNull() | (doc_id <= high))
        )
        index.add(batch, f"ids up to {high}")
    return remove_repeated_spans(docs, index)


def remove_repeated_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove every substring of ``index.min_length`` bytes that occurs more than once.

    ``docs`` must be the full set of indexed documents. Returns one row per document: ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` and the remaining bytes, ``kept``. That column is
    binary because a removal can split a character. All occurrences are removed, including the first.
    Occurrences may overlap or be in the same document, but never cross a document boundary.
    Substrings are compared by 64-bit hash.

    ``repeats`` holds the maximal spans of all duplicates, removed or not: ``spans``, plus each run
    of ``index.min_words`` whole words that occurs elsewhere, byte for byte. Words are split on ASCII
    whitespace. These word runs are only reported and do not affect ``kept``.

    Null text is treated as empty, ids may be null, identical rows count as duplicates of each other,
    and other columns are ignored.
    """
    min_length = index.min_length
    min_words = index.min_words
    matches = index.matches()
    num_buckets = max(
        arrays.get_bucket_count(matches.count() * min_length // 2),
        BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession),
    )
    # Both joins reuse a single shuffle of the texts.
    texts = docs.select(
        *row_key(), col("doc_id").cast("long"), col("text").cast("binary")
    )
    offsets = matches.groupBy(ROW_KEY).agg(collect_set("offset").alias("offsets"))

    contexts = _extract_contexts(
        texts.join(hint_shuffle_hash(offsets), ROW_KEY), min_length, min_words
    )
    sort_keys = ["prefix", xxhash64("text"), *ROW_KEY, *EDGES]
    chunk_matches = _scan(
        contexts.orderBy(sort_keys), min_length, min_words, num_buckets
    )
    spans = (
        _resolve_cross_chunk_matches(chunk_matches)
        .groupBy(ROW_KEY)
        .agg(collect_set("spans").alias("spans"))
    )
    texts_with_spans = texts.join(hint_shuffle_hash(spans), ROW_KEY, "left")
    return texts_with_spans.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(RESULT_SCHEMA)
    )


def _extract_contexts(
    matched_docs: DataFrame, min_length: int, min_words: int | None = None
) -> DataFrame:
    """Extract each matched suffix's context, emitting the text of duplicates once per slice."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            texts = TextBuffer.of(batch["text"])
            anchors = Anchors.of(texts, min_length, min_words)
            rows = np.repeat(np.arange(len(batch)), batch["offsets"].value_lengths())
            positions = texts.bounds[rows] + batch["offsets"].flatten().to_numpy()
            is_matched = np.isin(
                prefix_hashes(texts, anchors.rows, anchors.places),
                prefix_hashes(texts, rows, positions),
            )
            anchor_indices = np.flatnonzero(is_matched)
            cumulative_bytes = np.cumsum(
                np.ptp(anchors.spans[anchor_indices], axis=(1, 2))
            )
            for _, chunk_indices in arrays.group_by_key(
                cumulative_bytes // (4 * arrays.SLICE_BYTES), anchor_indices
            ):
                yield from _context_rows(
                    batch.select(ROW_KEY), texts, anchors, chunk_indices
                )

    # Output depends on which rows share a slice, so sort to keep task retries deterministic.
    return matched_docs.sortWithinPartitions(ROW_KEY).mapInArrow(
        extract_from_batches, from_arrow_schema(CONTEXT_SCHEMA)
    )


def _context_rows(
    keys: pa.RecordBatch,
    texts: TextBuffer,
    anchors: Anchors,
    anchor_indices: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        rows: np.ndarray, spans: np.ndarray, *content: pa.Array | list
    ) -> pa.RecordBatch:
        offsets = spans.reshape(-1, len(EDGES)).T - texts.bounds[rows]
        return pa.record_batch(
            [*keys.take(rows).columns, *offsets, *content], CONTEXT_SCHEMA
        )

    rows = anchors.rows[anchor_indices]
    spans = anchors.spans[anchor_indices]
    starts = spans.min(axis=(1, 2))
    ends = spans.max(axis=(1, 2))
    relative_offsets = spans.reshape(-1, len(EDGES)).T - starts
    hashes = reduce(
        arrays.combine, relative_offsets, arrays.hash_spans(texts.data, starts, ends)
    )
    is_repeated, is_first = arrays.find_duplicates(hashes)
    context_texts = [
        texts.data[start:end] for start, end in zip(starts[is_first], ends[is_first])
    ]
    anchor_prefixes = prefixes(texts, anchors.places[anchor_indices[is_first]])
    yield build_batch(rows[is_first], spans[is_first], anchor_prefixes, context_texts)
    for row, row_spans in arrays.group_by_key(rows[is_repeated], spans[is_repeated]):
        merged = np.concatenate(
            [_merge_spans_of_kind(row_spans, kind) for kind in KINDS]
        )
        nulls = pa.nulls(len(merged), pa.binary())
        yield build_batch(np.full(len(merged), row), merged, nulls, nulls)


def _merge_spans_of_kind(spans: np.ndarray, kind: int) -> np.ndarray:
    """Merge the anchor spans of the given kind, leaving those of the other kind empty."""
    kind_spans = spans[:, kind]
    union = arrays.merge_spans(*kind_spans[kind_spans[:, 0] < kind_spans[:, 1]].T)
    merged = np.zeros_like(spans[: len(union)])
    merged[:, kind] = union
    return merged


def _scan(
    contexts: DataFrame, min_length: int, min_words: int | None, num_buckets: int
) -> DataFrame:
    """Find duplicate windows within each chunk of the sorted contexts."""

    def find_chunk_matches(chunk: pa.RecordBatch) -> Iterator[dict]:
        texts = TextBuffer.of(chunk["text"])
        row_id, row_hash = (chunk[name].to_numpy() for name in ROW_KEY)
        spans = np.stack([chunk[name].to_numpy() for name in EDGES]).reshape(
            len(KINDS), 2, -1
        )
        shift = texts.bounds[:-1] - spans.min(axis=(0, 1))
        is_known_duplicate = np.diff(texts.bounds) == 0
        byte_bounds, word_bounds = np.where(is_known_duplicate, 0, spans + shift)
        windows = [_byte_windows(texts, *byte_bounds, min_length)]
        if min_words:
            windows.append(_word_windows(texts, *word_bounds, min_length, min_words))

        boundary_prefixes = chunk["prefix"].take([0, len(chunk) - 1])
        may_cross_chunks = pc.is_in(chunk["prefix"], boundary_prefixes).to_numpy(
            zero_copy_only=False
        )
        for kind, (rows, starts, ends, hashes) in zip(KINDS, windows):
            is_repeated, is_first = arrays.find_duplicates(hashes)
            to_shuffle = np.flatnonzero(is_first & may_cross_chunks[rows])
            source_rows = rows[to_shuffle]
            fields = [
                hashes[to_shuffle],
                row_id[source_rows],
                row_hash[source_rows],
                np.full(len(to_shuffle), kind),
            ]
            fields += [
                starts[to_shuffle] - shift[source_rows],
                ends[to_shuffle] - shift[source_rows],
                is_repeated[to_shuffle],
            ]
            yield from arrays.pack_buckets(
                np.rec.fromarrays(fields, WINDOW_DTYPE), num_buckets
            )

            runs = _merge_adjacent_windows(
                rows[is_repeated], starts[is_repeated], ends[is_repeated]
            )
            runs[1:] -= shift[runs[0]]
            start, end = spans[kind]
            duplicate_rows = np.flatnonzero(is_known_duplicate & (start < end))
            source_rows, *offsets = np.hstack(
                [runs, [duplicate_rows, start[duplicate_rows], end[duplicate_rows]]]
            )
            kinds = np.full(len(source_rows), kind)
            for span_row in _span_rows(
                row_id[source_rows], row_hash[source_rows], kinds, *offsets
            ):
                yield span_row | {"bucket": span_row["row_hash"] % num_buckets}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                list(find_chunk_matches(chunk)), MATCH_SCHEMA
            )

    return contexts.mapInArrow(scan_batches, from_arrow_schema(MATCH_SCHEMA))


def _byte_windows(
    texts: TextBuffer, low: np.ndarray, high: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and hash of each byte window within its text's given bounds."""
    counts = np.maximum(high - low - min_length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = arrays.concat_ranges(low, counts)
    hashes = [
        arrays.hash_windows(
            texts.data[offset : offset + ANCHOR_CHUNK_WINDOWS + min_length - 1],
            min_length,
        )
        for offset in range(0, len(texts.data) + 1, ANCHOR_CHUNK_WINDOWS)
    ]
    return rows, starts, starts + min_length, np.concatenate(hashes)[starts]


def _word_windows(
    texts: TextBuffer,
    low: np.ndarray,
    high: np.ndarray,
    min_length: int,
    min_words: int,
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and hash of each word window within its text's given bounds."""
    starts, ends, rows, _ = tokens = texts.token_spans(arrays.NON_SPACE)
    # Hash adjacent word pairs so that the whitespace between them is included.
    hashes = arrays.hash_spans(texts.data, starts[:-1], ends[1:])
    num_pairs = 1
    while num_pairs < min_words - 1:
        step = min(num_pairs, min_words - 1 - num_pairs)
        hashes = arrays.combine(hashes[:-step], hashes[step:])
        num_pairs = num_pairs + step
    start_indices, spans = find_word_windows(tokens, min_length, min_words)
    rows = rows[start_indices]
    in_bounds = (spans[:, 0] >= low[rows]) & (spans[:, 1] <= high[rows])
    return rows[in_bounds], *spans[in_bounds].T, hashes[start_indices[in_bounds]]


def _resolve_cross_chunk_matches(chunk_matches: DataFrame) -> DataFrame:
    """Combine the spans found within chunks with those of windows duplicated across chunks."""

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        windows = arrays.unpack_records(bucket["entries"], WINDOW_DTYPE)
        new_duplicates = windows[
            arrays.find_duplicates(windows["hash"])[0] & ~windows["is_settled"]
        ]
        rows = _span_rows(
            *(new_duplicates[name] for name in (*ROW_KEY, "kind", "start", "end"))
        )
        existing_spans = (
            bucket.select(SPANS_SCHEMA.names).drop_null().cast(SPANS_SCHEMA)
        )
        return pa.concat_tables(
            [existing_spans, pa.Table.from_pylist(rows, SPANS_SCHEMA)]
        )

    return chunk_matches.groupBy("bucket").applyInArrow(
        resolve_bucket, from_arrow_schema(SPANS_SCHEMA)
    )


def _merge_adjacent_windows(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the row, start and end of each run of overlapping or adjacent windows."""
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (np.diff(rows) != 0) | (starts[1:] > ends[:-1])
    return np.stack(
        [rows[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]]
    )


def _span_rows(
    row_id: np.ndarray, row_hash: np.ndarray, *spans: np.ndarray
) -> list[dict]:
    """Pack ``(kind, start, end)`` spans into one row per document."""
    table = np.column_stack([row_id, *spans])
    return [
        {
            "row_id": int(doc_spans[0, 0]),
            "row_hash": key,
            "spans": doc_spans[:, 1:].astype("i4").tobytes(),
        }
        for key, doc_spans in arrays.group_by_key(row_hash, table)
    ]


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        columns = (batch[name].to_pylist() for name in ("doc_id", "text", "spans"))
        rows = [
            _remove_spans_from_document(doc_id, text or b"", spans)
            for doc_id, text, spans in zip(*columns)
        ]
        yield pa.RecordBatch.from_pylist(rows, RESULT_SCHEMA)


def _remove_spans_from_document(
    doc_id: int | None, text: bytes, packed_spans: list[bytes] | None
) -> dict:
    spans = repeats = []
    if packed_spans:
        all_spans = np.frombuffer(b"".join(packed_spans), "i4").reshape(-1, 3)
        spans, repeats = _union_spans(
            all_spans[all_spans[:, 0] == BYTES, 1:]
        ), _union_spans(all_spans[:, 1:])
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return dict(
        zip(RESULT_SCHEMA.names, (doc_id, len(text), spans, remaining_text, repeats))
    )


def _union_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    return [tuple(span) for span in arrays.merge_spans(*spans.T).tolist()]
