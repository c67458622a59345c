"""Incremental suffix array index, built in batches using the Bentley-Saxe method (1980).

The arrays are sparse. Each window of ``min_length`` bytes selects one anchor suffix based only on
its content, so identical windows select suffixes with the same prefix and no long match is missed.
If ``min_words`` is set, shorter spans of that many words are also treated as windows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from furlong.llm.arrays import (
    NON_SPACE,
    TextBuffer,
    combine,
    find_duplicates,
    hash_spans,
    hash_windows,
    slice_batches,
)
from furlong.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    reduce_output_partitions,
    row_key,
)
from furlong.operators.skew import prepare_for_skew_join
from furlong.session import shuffle_partitions
from furlong.sources import files
from furlong.sources.scratch import ScratchFolder

# Suffixes are sorted by a prefix of this many bytes. Equal prefixes count as a match.
PREFIX_BYTES = 32

POSITION_COLUMNS = [*ROW_KEY, "offset"]
POSITION_SCHEMA = f"{ROW_KEY_SCHEMA}, offset int"

# Number of windows processed per chunk, sized to keep the working arrays in the CPU cache.
ANCHOR_CHUNK_WINDOWS = 1 << 15

# Window kinds: a fixed number of bytes or a fixed number of words.
KINDS = BYTES, WORDS = range(2)


@dataclass(frozen=True)
class Anchors:
    """Anchor suffixes for a batch of texts, with the spans of the windows that select them.

    ``spans[anchor, kind]`` is a (start, end) pair. Both equal the anchor's position if no window of
    that kind selects it. All positions are relative to the start of the first text.
    """

    rows: np.ndarray
    places: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls, texts: TextBuffer, min_length: int, min_words: int | None = None
    ) -> Anchors:
        """Select each window's minimizer: the leftmost suffix with the smallest prefix hash."""
        word_windows = np.empty((0, 2), np.int64)
        if min_words:
            _, word_windows = find_word_windows(
                texts.token_spans(NON_SPACE), min_length, min_words
            )
        chunk_starts = np.arange(0, len(texts.data) + 1, ANCHOR_CHUNK_WINDOWS)
        chunks = zip(
            chunk_starts,
            np.split(
                word_windows, np.searchsorted(word_windows[:, 0], chunk_starts[1:])
            ),
        )
        results = [
            _select_anchors(texts.data, start, min_length, windows)
            for start, windows in chunks
        ]
        window_starts, byte_anchors, word_anchors = map(np.concatenate, zip(*results))
        anchors_by_kind = {
            BYTES: _byte_window_anchors(texts, window_starts, byte_anchors, min_length),
            WORDS: _word_window_anchors(word_windows, word_anchors),
        }
        positions = np.unique(
            np.hstack([anchors[:, 0] for anchors in anchors_by_kind.values()])
        )
        spans = np.tile(positions[:, None, None], (len(KINDS), 2))
        for kind, anchors in anchors_by_kind.items():
            spans[np.searchsorted(positions, anchors[:, 0]), kind] = anchors[:, 1:]
        return cls(
            np.searchsorted(texts.bounds, positions, "right") - 1, positions, spans
        )


def find_word_windows(
    tokens: tuple[np.ndarray, ...], min_length: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the first word index and byte span of each ``min_words``-word window within a text.

    Only windows under ``min_length`` bytes are returned. If a longer one repeats, so do the byte
    windows that cover it.
    """
    starts, ends, rows, _ = tokens
    starts = starts[: 1 - min_words]
    ends = ends[min_words - 1 :]
    indices = np.flatnonzero(
        (rows[: 1 - min_words] == rows[min_words - 1 :]) & (ends - starts < min_length)
    )
    return indices, np.column_stack([starts[indices], ends[indices]])


def prefixes(texts: TextBuffer, positions: np.ndarray) -> pa.Array:
    """Return the first ``PREFIX_BYTES`` bytes of the suffix at each position."""
    return pa.array(
        [texts.data[pos : pos + PREFIX_BYTES] for pos in positions.tolist()],
        pa.binary(),
    )


def prefix_hashes(
    texts: TextBuffer, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each prefix with its row index, so equal prefixes within a text share a hash."""
    return combine(hash_spans(texts.data, positions, positions + PREFIX_BYTES), rows)


@dataclass(frozen=True)
class Level:
    """Metadata for one suffix array: its folder name and entry count."""

    name: str
    entries: int

    @property
    def size_class(self) -> int:
        """The size tier. Levels in the same tier differ in size by less than a factor of two."""
        return self.entries.bit_length()


class SuffixIndex:
    """Suffix arrays stored in one folder, along with the matches found during indexing.

    Each level is a bucketed table, sorted within buckets, with one entry per distinct prefix.
    All levels share the same bucketing, so comparing or merging two is a shuffle-free sort-merge
    join. An entry stores its position only while it is unmatched, so a passage shared by millions
    of documents takes a single entry.

    An existing index keeps the ``min_length``, ``buckets`` and ``min_words`` it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 400,
        buckets: int | None = None,
        min_words: int | None = None,
    ) -> None:
        if min_length < PREFIX_BYTES:
            raise ValueError(f"a match must be at least {PREFIX_BYTES} bytes long")
        if min_words is not None and min_words <= PREFIX_BYTES // 2:
            raise ValueError(f"a match must be over {PREFIX_BYTES // 2} words long")
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._written: dict[str, files.UniquePath] = {}
        state = {
            "min_length": min_length,
            "min_words": min_words,
            "buckets": buckets or shuffle_partitions(spark),
        }
        commits = [
            name
            for name in files.list_names(spark, self._folder)
            if name.endswith(".json")
        ]
        if commits:
            state = json.loads(files.read_text(spark, f"{self._folder}/{commits[-1]}"))
        self.min_length: int = state["min_length"]
        self.min_words: int | None = state.get("min_words")
        self.buckets: int = state["buckets"]
        self.levels = [Level(**level) for level in state.get("levels", [])]
        self._matches: dict[str, str] = state.get("matches", {})

    def add(self, batch_df: DataFrame, name: str) -> None:
        """Index a batch of documents and record matches within it and against existing levels.

        The new level is then compacted with older levels of the same or a smaller size class, which
        keeps both the level count and write amplification logarithmic. The commit is atomic and
        previously added batch names are skipped, so an interrupted load can be safely rerun.
        """
        if name in self._matches:
            return
        with ScratchFolder(self._spark, "suffixes") as scratch:
            suffixes_df = scratch.stage(
                _extract_anchor_suffixes(batch_df, self.min_length, self.min_words)
            )
            level = self._store(self._sort(suffixes_df))
            level_df = self._open(level)
            duplicates_df = prepare_for_skew_join(
                level_df.filter(col("offset").isNull()).select("prefix")
            )
            match_dfs = [
                suffixes_df.join(duplicates_df, "prefix", "left_semi").select(
                    POSITION_COLUMNS
                )
            ]
            match_dfs += [
                _find_common_entries(self._open(old_level), level_df)
                for old_level in self.levels
            ]
            matches_dir = files.UniquePath(self._spark, self._folder, "matches")
            reduce_output_partitions(reduce(DataFrame.union, match_dfs)).write.parquet(
                matches_dir.path
            )

        levels, compacted_levels = list(self.levels), []
        while levels and levels[-1].size_class <= level.size_class:
            compacted_levels += [levels.pop(), level]
            level = self._store(
                _merge_suffix_arrays(*map(self._open, compacted_levels[-2:]))
            )
        self._commit([*levels, level], self._matches | {name: matches_dir.name})
        for old_level in compacted_levels:
            if old_level.name in self._written:
                self._written.pop(old_level.name).remove()

    def matches(self) -> DataFrame:
        """Return the row key and offset of each matched prefix's first occurrence in each text."""
        folders = (f"{self._folder}/{name}" for name in self._matches.values())
        return self._spark.read.schema(POSITION_SCHEMA).parquet(*folders)

    def _sort(self, suffixes_df: DataFrame) -> DataFrame:
        is_unique = F.sum("occurrences") == 1
        entries_df = suffixes_df.groupBy("prefix").agg(
            *(when(is_unique, F.min(name)).alias(name) for name in POSITION_COLUMNS)
        )
        is_bucketed = self.buckets == shuffle_partitions(self._spark)
        return (
            entries_df
            if is_bucketed
            else entries_df.repartition(self.buckets, "prefix")
        )

    def _store(self, entries_df: DataFrame) -> Level:
        folder = files.UniquePath(self._spark, self._folder, "level")
        self._written[folder.name] = folder
        with self._passing_table() as table:
            writer = entries_df.write.bucketBy(self.buckets, "prefix").sortBy("prefix")
            writer.saveAsTable(table, "parquet", path=folder.path)
            return Level(folder.name, self._spark.table(table).count())

    def _open(self, level: Level) -> DataFrame:
        location = f"{self._folder}/{level.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (prefix binary, {POSITION_SCHEMA}) USING parquet "
                f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary external table name. Spark only tracks bucketing in its catalog."""
        table = f"furlong_suffixes_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, levels: list[Level], matches: dict[str, str]) -> None:
        state = {
            "min_length": self.min_length,
            "min_words": self.min_words,
            "buckets": self.buckets,
            "levels": [asdict(level) for level in levels],
            "matches": matches,
        }
        files.publish_text(
            self._spark, self._folder, f"{len(matches):09d}.json", json.dumps(state)
        )
        self.levels, self._matches = levels, matches


def _byte_window_anchors(
    texts: TextBuffer, window_starts: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a (position, span start, span end) row for each anchor selected by byte windows."""
    is_new = np.diff(positions, prepend=-1) > 0
    window_starts = window_starts[is_new]
    positions = positions[is_new]
    rows = np.searchsorted(texts.bounds, positions, "right") - 1
    starts = np.maximum(window_starts, texts.bounds[rows])
    window_ends = np.append(window_starts + min_length - 1, len(texts.data))[1:]
    ends = np.minimum(window_ends, texts.bounds[rows + 1])
    return np.column_stack([positions, starts, ends])[ends - starts >= min_length]


def _word_window_anchors(word_windows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a (position, span start, span end) row for each anchor selected by word windows."""
    is_first = np.diff(positions, prepend=-1) != 0
    is_last = np.diff(positions, append=-1) != 0
    return np.column_stack(
        [positions[is_first], word_windows[is_first, 0], word_windows[is_last, 1]]
    )


def _select_anchors(
    data: bytes, chunk_start: int, min_length: int, word_windows: np.ndarray
) -> list[np.ndarray]:
    """Select the anchors for one chunk using a sliding-window minimum.

    Returns the starts of the byte windows where the anchor changes, those anchors' positions, and
    each word window's anchor position. A word window is shorter than a byte window, so two of the
    intermediate range minima cover it.
    """
    hashes = hash_windows(
        data[chunk_start : chunk_start + ANCHOR_CHUNK_WINDOWS + min_length - 1],
        PREFIX_BYTES,
    )
    minima = (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    word_widths = word_windows[:, 1] - word_windows[:, 0] - PREFIX_BYTES + 1
    word_minima = np.empty(len(word_windows), np.uint64)
    width = 1
    target_width = min_length - PREFIX_BYTES + 1
    min_width = word_widths.min(initial=target_width)
    while width < target_width:
        step = min(width, target_width - width)
        if min_width < width + step:
            indices = np.flatnonzero(
                (width <= word_widths) & (word_widths < width + step)
            )
            left = word_windows[indices, 0] - chunk_start
            word_minima[indices] = np.minimum(
                minima[left], minima[left + word_widths[indices] - width]
            )
        minima, width = np.minimum(minima[:-step], minima[step:]), width + step
    window_starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)[
        : len(minima)
    ]
    positions = [
        packed.astype(np.uint32).astype(np.int64)
        for packed in (minima[window_starts], word_minima)
    ]
    return [offsets + chunk_start for offsets in (window_starts, *positions)]


def _extract_anchor_suffixes(
    batch_df: DataFrame, min_length: int, min_words: int | None
) -> DataFrame:
    """Extract anchor suffixes, deduplicated by prefix per text. Repeats get ``occurrences`` = 2."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = TextBuffer.of(batch["text"])
            anchors = Anchors.of(texts, min_length, min_words)
            is_repeated, is_first = find_duplicates(
                prefix_hashes(texts, anchors.rows, anchors.places)
            )
            rows, positions = anchors.rows[is_first], anchors.places[is_first]
            yield pa.record_batch(
                {
                    "prefix": prefixes(texts, positions),
                    **{name: batch[name].take(rows) for name in ROW_KEY},
                    "offset": (positions - texts.bounds[rows]).astype(np.int32),
                    "occurrences": 1 + is_repeated[is_first].astype(np.int32),
                }
            )

    schema = f"prefix binary, {POSITION_SCHEMA}, occurrences int"
    return batch_df.select(*row_key(), col("text").cast("binary")).mapInArrow(
        extract_anchors, schema
    )


def _join_on_prefix(old_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
    old_df = old_df.select("prefix", struct(*POSITION_COLUMNS).alias("old"))
    new_df = new_df.select("prefix", struct(*POSITION_COLUMNS).alias("new"))
    return old_df.hint("merge").join(new_df, "prefix", how)


def _find_common_entries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the non-null positions from both suffix arrays for the prefixes they share."""
    positions_df = _join_on_prefix(old_df, new_df, "inner").select(
        inline(array("old", "new"))
    )
    return positions_df.filter(col("offset").isNotNull())


def _merge_suffix_arrays(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge two suffix arrays, setting the position to null for prefixes present in both."""
    unique_position = when(col("old").isNull(), col("new")).when(
        col("new").isNull(), col("old")
    )
    position_cols = (unique_position[name].alias(name) for name in POSITION_COLUMNS)
    return _join_on_prefix(old_df, new_df, "full").select("prefix", *position_cols)
