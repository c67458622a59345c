"""Detect benchmark items in training text, including edited or reworded copies."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    count,
    expr,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from furlong.llm.arrays import (
    combine,
    find_duplicates,
    group_by_key,
    merge_spans,
    tokenize_normalized,
    slice_batches,
)
from furlong.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    hint_shuffle_hash,
    clean_text,
    row_key,
    salted_join,
    stage_narrow,
    exclude_rows,
)
from furlong.operators.skew import prepare_for_skew_join
from furlong.sources.scratch import ScratchFolder

# Per-word alignment scoring: match reward, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Both broadcast tables have a fixed size: 0.5 MB for word surprisals, 8 MB for the seed filter.
WORD_HASH_BUCKETS = 1 << 16
FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for classifying a passage as a copy of a benchmark item.

    A seed is an n-gram of ``seed_words`` words whose probability under the corpus's unigram
    frequencies is below ``2 ** -seed_bits``, or that is in the rarer half of its item. Using
    unigram rather than n-gram frequencies keeps an item's seeds rare however often it has leaked.
    An alignment qualifies if it reaches ``min_similarity`` of the item's maximum score, or the
    score of ``passage_words`` matching words.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_similarity: float = 0.5
    passage_words: int = 13

    def is_copy(self, score: int, item_length: int) -> bool:
        """Return whether a score qualifies as a copy of an item of ``item_length`` words."""
        similarity = score / (MATCH * item_length)
        return similarity >= self.min_similarity or score >= MATCH * self.passage_words


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    Documents are joined to items on shared rare n-grams, and the surrounding passages are aligned
    with the item using Smith-Waterman, ignoring case and punctuation. The best alignment gives
    ``score``, ``similarity`` (1 for a full copy), ``start_word`` and ``end_word``. Text shared by
    several items counts towards each of them.

    Texts that are null or shorter than a seed never match. Items with identical text are reported
    under their minimum id, and duplicate documents are reported once. Other columns are ignored.
    """
    scratch = ScratchFolder(docs.sparkSession, "leaks")
    texts = docs.select(col("doc_id").cast("long"), *row_key(), clean_text())
    items = stage_narrow(
        scratch,
        benchmark.groupBy(clean_text())
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("text")),
    )
    seeds = stage_narrow(scratch, _rare_seeds(items, _word_surprisals(texts), criteria))
    hits = _prefilter_ngrams(texts, _build_seed_filter(seeds), criteria.seed_words)
    candidates = _find_candidate_pairs(hits, seeds, scratch)
    scratch.release(seeds)

    item_texts = items.select("item", col("text").alias("item_text"))
    pairs = texts.join(hint_shuffle_hash(candidates.join(item_texts, "item")), ROW_KEY)
    matches = _verify_candidates(pairs.distinct(), criteria).join(
        items.select("item", "item_id"), "item"
    )
    leaks = stage_narrow(scratch, matches.drop("item"))
    scratch.release(candidates)
    return leaks


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    Similarity ties are broken by minimum item id. Uncontaminated documents have similarity 0.
    """
    details = struct("item_id", "similarity", "start_word", "end_word")
    sort_key = struct(-col("similarity"), "item_id", "start_word")
    leaks_by_doc = (
        find_leaks(docs, benchmark, criteria)
        .groupBy(ROW_KEY)
        .agg(count("*").alias("n_items"), min_by(details, sort_key).alias("closest"))
    )
    joined = docs.select("doc_id", *row_key()).join(
        prepare_for_skew_join(leaks_by_doc), ROW_KEY, "left"
    )
    flagged = joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "closest.*",
    )
    return flagged.fillna({"n_items": 0, "similarity": 0.0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns."""
    return exclude_rows(docs, find_leaks(docs, benchmark, criteria))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and end in the passage.

    Only one row of the scoring matrix is kept. Each cell packs its score into the high 32 bits and
    its alignment start into the low 32 bits, so no traceback is needed.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * scale
    row = best = initial_row
    for word in item:
        cells = np.maximum(initial_row, row - GAP * scale)
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * scale, -MISMATCH * scale
        )
        np.maximum(cells[1:], diagonal, out=cells[1:])
        row = np.maximum.accumulate(cells + gap_penalties) - gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


def _hash_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_buckets - 1)


def _word_surprisals(texts: DataFrame) -> np.ndarray:
    """Estimate word surprisals in bits from hash-bucketed counts over the whole corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_HASH_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            buckets = _hash_buckets(
                tokenize_normalized(batch["text"]).hashes, WORD_HASH_BUCKETS
            )
            counts += np.bincount(buckets, minlength=WORD_HASH_BUCKETS)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonempty_buckets, "words": counts[nonempty_buckets]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "cell long, words long"
    )
    buckets, totals = partial_counts.groupBy("cell").sum("words").toArrow().columns
    counts = np.ones(WORD_HASH_BUCKETS)
    counts[buckets.to_numpy()] += totals.to_numpy()
    return np.log2(counts.sum() / counts)


def _rare_seeds(
    items: DataFrame, surprisals: np.ndarray, criteria: ContaminationCriteria
) -> DataFrame:
    """Return distinct ``(item, gram)`` pairs for rare n-grams, with each n-gram's ``group``.

    A group is a hash of the set of items containing the n-gram, so it spans a passage they share.
    """
    surprisals_bc = items.sparkSession.sparkContext.broadcast(surprisals)

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize_normalized(batch["text"])
            ngrams, starts = words.ngrams(criteria.seed_words)
            rows = words.rows[starts]
            word_bits = surprisals_bc.value[
                _hash_buckets(words.hashes, WORD_HASH_BUCKETS)
            ]
            ngram_bits = word_bits[
                starts[:, None] + np.arange(criteria.seed_words)
            ].sum(axis=1)
            thresholds = np.zeros(len(batch))
            for row, item_bits in group_by_key(rows, ngram_bits):
                thresholds[row] = min(np.median(item_bits), criteria.seed_bits)
            is_seed = (ngram_bits >= thresholds[rows]) & find_duplicates(
                combine(ngrams, rows)
            )[1]
            yield pa.record_batch(
                {
                    "item": batch["item"].take(rows[is_seed]),
                    "gram": ngrams[is_seed].view(np.int64),
                }
            )

    seeds = items.select("item", "text").mapInArrow(
        select_seeds, "item long, gram long"
    )
    groups = seeds.groupBy("gram").agg(bit_xor("item").alias("group"))
    return seeds.join(prepare_for_skew_join(groups), "gram")


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds.

    A very large benchmark saturates it, which only lets more false positives reach the join.
    """
    bit = col("gram").bitwiseAND(FILTER_BITS - 1)
    mask = expr("shiftleft(1L, int(gram & 63))")
    indices, masks = (
        seeds.groupBy(shiftright(bit, 6)).agg(bit_or(mask)).toArrow().columns
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return bitmap


def _prefilter_ngrams(
    texts: DataFrame, seed_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Return each document's distinct n-grams that pass the seed filter."""
    filter_bc = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize_normalized(batch["text"])
            ngrams, starts = words.ngrams(seed_words)
            bits = _hash_buckets(ngrams, FILTER_BITS)
            hits = np.flatnonzero((filter_bc.value[bits >> 6] >> (bits & 63)) & 1)
            ngrams = ngrams[hits]
            rows = words.rows[starts[hits]]
            _, is_first = find_duplicates(combine(ngrams, rows))
            keys = batch.select(ROW_KEY).take(rows[is_first])
            yield keys.append_column("gram", pa.array(ngrams[is_first].view(np.int64)))

    return texts.select(*ROW_KEY, "text").mapInArrow(
        probe_filter, f"{ROW_KEY_SCHEMA}, gram long"
    )


def _find_candidate_pairs(
    hits: DataFrame, seeds: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the document-item pairs that share a seed.

    A document is joined to a group's items once, however many of the group's seeds it contains.
    That join is salted to avoid skew when many documents contain the same passage.
    """
    groups = prepare_for_skew_join(seeds.select("gram", "group").distinct())
    doc_groups = stage_narrow(
        scratch, hits.join(groups, "gram").select(*ROW_KEY, "group").distinct()
    )
    group_items = seeds.select("group", "item").distinct()
    joined = salted_join(doc_groups, group_items, "group", "row_hash")
    candidates = stage_narrow(scratch, joined.select(*ROW_KEY, "item").distinct())
    scratch.release(doc_groups)
    return candidates


def _verify_candidates(pairs: DataFrame, criteria: ContaminationCriteria) -> DataFrame:
    """Return the pairs whose best alignment meets the criteria, with its score and span."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            docs = _tokenize_with_ngrams(batch["text"], criteria.seed_words)
            items = _tokenize_with_ngrams(batch["item_text"], criteria.seed_words)
            item_lengths = np.array([len(words) for words, _ in items])
            alignments = np.zeros((len(batch), 3), np.int64)
            is_copy = np.zeros(len(batch), bool)
            for row, (doc, item) in enumerate(zip(docs, items)):
                if criteria.is_copy(
                    _score_upper_bound(doc[0], item[0]), item_lengths[row]
                ):
                    alignments[row] = _find_best_alignment(doc, item)
                    is_copy[row] = criteria.is_copy(
                        alignments[row, 0], item_lengths[row]
                    )
            score, start, end = alignments.T
            result_cols = {
                "score": score,
                "similarity": score / (MATCH * item_lengths),
                "start_word": start,
                "end_word": end,
            }
            keys = {name: batch[name] for name in ("doc_id", *ROW_KEY, "item")}
            yield pa.record_batch(keys | result_cols).filter(is_copy)

    result_cols = "score long, similarity double, start_word long, end_word long"
    return pairs.mapInArrow(
        align_pairs, f"doc_id long, {ROW_KEY_SCHEMA}, item long, {result_cols}"
    )


def _tokenize_with_ngrams(
    column: pa.Array, seed_words: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's word and n-gram hashes. Duplicate texts are tokenized only once."""
    encoded = column.dictionary_encode()
    words = tokenize_normalized(encoded.dictionary)
    ngrams, starts = words.ngrams(seed_words)
    bounds = np.cumsum(words.counts)[:-1]
    tokenized = list(
        zip(
            np.split(words.hashes, bounds),
            np.split(ngrams, starts.searchsorted(bounds)),
        )
    )
    return [tokenized[index] for index in encoded.indices.to_pylist()]


def _score_upper_bound(doc_words: np.ndarray, item_words: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best passage score ignoring word order."""
    word_scores = np.where(np.isin(doc_words, item_words), MATCH, -min(MISMATCH, GAP))
    prefix_sums = np.append(0, np.cumsum(word_scores))
    return int(np.max(prefix_sums - np.minimum.accumulate(prefix_sums)))


def _find_best_alignment(
    doc: tuple[np.ndarray, np.ndarray], item: tuple[np.ndarray, np.ndarray]
) -> tuple[int, int, int]:
    """Return the item's best alignment within the windows around shared n-grams.

    Each window extends as far as an alignment with a positive score can reach.
    """
    (doc_words, doc_ngrams), (item_words, item_ngrams) = doc, item
    hits = np.flatnonzero(np.isin(doc_ngrams, item_ngrams))
    radius = len(item_words) * (1 + MATCH // GAP)
    best = (0, 0, 0)
    for window_start, window_end in merge_spans(
        np.maximum(hits - radius, 0), hits + radius
    ):
        score, start, end = smith_waterman(
            item_words, doc_words[window_start:window_end]
        )
        if score > best[0]:
            best = (score, window_start + start, window_start + end)
    return best
