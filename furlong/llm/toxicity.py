"""Toxicity scoring with weak supervision.

Noisy labeling functions vote on every document. A generative label model estimates their accuracy
from their agreement and assigns probabilistic labels. A linear classifier is then trained on those
labels, which lets it generalise to words that no labeling function covers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, struct, xxhash64

from furlong.llm.arrays import (
    SLICE_BYTES,
    Tokens,
    combine,
    find_duplicates,
    tokenize_normalized,
    slice_batches,
)
from furlong.llm.frames import clean_text
from furlong.llm.label_model import LabelModel
from furlong.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from furlong.llm.voters import LabelingFunctions, find_terms
from furlong.sources.scratch import ScratchFolder

INDUCED_LEXICONS = 8

# Bounds the number of vote patterns, which are counted on the cluster and collected to the driver.
MAX_VOTERS = 22

# A word is considered toxic if at least this fraction of the documents containing it are toxic,
# and that many toxic documents are unlikely to share it by chance.
MIN_PRECISION = 0.9
MAX_P_VALUE = 0.002

# Ridge penalties. Lexicon terms mostly share one weight, so rare terms are not underweighted.
OWN_PENALTY, SHARED_PENALTY = 3.0, 0.01

# Smoothing added to each text's word count, so a single word cannot dominate a very short text.
PADDING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over lexicon terms and regex votes, and the label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    word_lists: list[np.ndarray]
    weights: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of toxicity) for each input row.

        The score depends only on the text, which is not truncated. Null or empty text scores the
        same as text with no lexicon terms or regex matches.
        """
        voters = self.voters
        word_lists = self.word_lists
        weights = self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                scores = sigmoid(
                    _build_features(batch["text"], word_lists, voters).times(weights)
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        texts_df = docs_df.select(col("doc_id").cast("long"), clean_text())
        return texts_df.mapInArrow(score_batches, "doc_id long, score double")


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    *,
    voters: LabelingFunctions | None = None,
    max_labelled: int = 20_000,
    max_training_rows: int = 40_000,
) -> ToxicityModel:
    """Fit the label model on votes for all documents, then train the classifier on its posteriors.

    ``labels_df`` (``doc_id``, ``toxic``) is optional and never passed to the classifier. Up to
    ``max_labelled`` labels are used to initialise the label model and to induce extra lexicons for
    languages that ``voters`` does not cover. The classifier is trained on up to
    ``max_training_rows`` documents. Both samples are hash-based. Exact and near duplicates are
    counted once throughout, to avoid overfitting to their incidental words.

    Null text is treated as empty. Null labels and labels with no matching document are ignored, and
    conflicting labels resolve to toxic. A model trained on no documents always scores 0.5.
    """
    voters = voters or LabelingFunctions.of()
    if not 0 < len(voters.names) <= MAX_VOTERS - INDUCED_LEXICONS:
        raise ValueError(f"there must be 1 to {MAX_VOTERS - INDUCED_LEXICONS} voters")
    texts_df = docs_df.select("doc_id", clean_text())
    unlabelled_df = texts_df.select("text", lit(None).cast("double").alias("label"))
    with ScratchFolder(docs_df.sparkSession, "toxicity") as scratch:
        vote_input_df = unlabelled_df
        if labels_df is not None:
            labelled_df = _sample_one_per_family(
                _sample_labelled(texts_df, labels_df, max_labelled),
                max_labelled,
                scratch,
            )
            induced_terms = _find_toxic_words(labelled_df)
            lexicons = {
                f"induced_{i}": np.sort(induced_terms[i::INDUCED_LEXICONS])
                for i in range(min(INDUCED_LEXICONS, len(induced_terms)))
            }
            voters = LabelingFunctions({**voters.lexicons, **lexicons}, voters.patterns)
            vote_input_df = unlabelled_df.unionByName(labelled_df.drop("family"))
        label_model = LabelModel.fit(*_vote_patterns(vote_input_df, voters))

        sample_df = texts_df.filter(
            _is_sampled(col("text"), max_training_rows, docs_df.count())
        )
        training_df = _sample_one_per_family(
            _with_posterior(sample_df, voters, label_model), max_training_rows, scratch
        )
        word_lists = [
            *voters.lexicons.values(),
            np.sort(_find_toxic_words(training_df)),
        ]
        return ToxicityModel(
            voters,
            label_model,
            word_lists,
            _fit_classifier(training_df, word_lists, voters),
        )


def _is_sampled(key: Column, sample_size: int, total_rows: int) -> Column:
    return pmod(xxhash64(key), lit(max(total_rows, 1))) < sample_size


def _sample_labelled(
    texts_df: DataFrame, labels_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample approximately ``sample_size`` texts with their labels.

    Both sides of the join use the same hash filter, so only sampled rows are shuffled.
    """
    valid_labels_df = labels_df.filter(col("toxic").isNotNull())
    in_sample = _is_sampled(
        col("doc_id").cast("long"), sample_size, valid_labels_df.count()
    )
    label = F.max(col("toxic").cast("double")).alias("label")
    sampled_labels_df = valid_labels_df.filter(in_sample).groupBy("doc_id").agg(label)
    return (
        texts_df.filter(in_sample)
        .join(sampled_labels_df, "doc_id")
        .select("text", "label")
    )


def _family_hashes(tokens: Tokens) -> np.ndarray:
    """Return each text's MinHash over word trigrams, which near duplicates usually share."""
    shingles, start_indices = tokens.ngrams(3)
    min_hashes = np.full(len(tokens.counts), np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, tokens.rows[start_indices], shingles)
    in_short_text = tokens.counts[tokens.rows] < 3
    np.add.at(min_hashes, tokens.rows[in_short_text], tokens.hashes[in_short_text])
    return min_hashes.view(np.int64)


def _sample_one_per_family(
    df: DataFrame, max_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Deduplicate by MinHash (the ``family`` column) and sample at most ``max_rows`` rows."""

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.append_column(
                "family", pa.array(_family_hashes(tokenize_normalized(batch["text"])))
            )

    hashed_df = df.mapInArrow(add_min_hash, "text string, label double, family long")
    representative = F.max(struct("label", "text")).alias("row")
    deduped_df = scratch.stage(
        hashed_df.groupBy("family").agg(representative).select("family", "row.*")
    )
    sort_key = xxhash64("family")
    sampled_keys_df = (
        deduped_df.select(sort_key.alias("order")).orderBy("order").limit(max_rows)
    )
    cutoff = sampled_keys_df.agg(F.max("order")).first()[0]
    return deduped_df.filter(sort_key <= lit(cutoff))


def _find_toxic_words(sample_df: DataFrame) -> np.ndarray:
    """Return hashes of words found almost exclusively in toxic documents, most frequent first."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=4 * SLICE_BYTES):
            tokens = tokenize_normalized(batch["text"])
            _, is_first = find_duplicates(combine(tokens.hashes, tokens.rows))
            terms, term_indices = np.unique(
                tokens.hashes[is_first], return_inverse=True
            )
            labels = batch["label"].to_numpy()[tokens.rows[is_first]]
            yield pa.record_batch(
                {
                    "word": terms.view(np.int64),
                    "docs": np.bincount(term_indices),
                    "toxic": np.bincount(term_indices, labels).astype(float),
                }
            )

    total_count, toxic_count = sample_df.agg(count("*"), F.sum("label")).first()
    if not toxic_count or toxic_count >= total_count:
        return np.empty(0, np.uint64)
    min_support = math.log(MAX_P_VALUE) / math.log(toxic_count / total_count)
    toxic_words_df = (
        sample_df.mapInArrow(
            count_doc_frequencies, "word long, docs long, toxic double"
        )
        .groupBy("word")
        .agg(F.sum("docs").alias("docs"), F.round(F.sum("toxic"), 6).alias("toxic"))
        .filter(
            (col("toxic") >= min_support)
            & (col("toxic") >= MIN_PRECISION * col("docs"))
        )
        .orderBy(desc("toxic"), "word")
    )
    return np.array([row.word for row in toxic_words_df.collect()], np.int64).view(
        np.uint64
    )


def _vote_patterns(
    df: DataFrame, voters: LabelingFunctions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct vote patterns, their MinHash-deduplicated counts and labels (NaN if none)."""
    bit_masks = 1 << np.arange(len(voters.names))

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize_normalized(batch["text"])
            patterns = voters.vote(batch["text"], tokens) @ bit_masks
            yield pa.record_batch(
                {
                    "pattern": patterns,
                    "label": batch["label"],
                    "family": _family_hashes(tokens),
                }
            )

    votes_df = df.mapInArrow(compute_votes, "pattern long, label double, family long")
    counts_df = votes_df.distinct().groupBy("pattern", "label").count()
    table = counts_df.toArrow().sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in table.columns)
    return patterns[:, None] & bit_masks > 0, counts, labels


def _with_posterior(
    texts_df: DataFrame, voters: LabelingFunctions, model: LabelModel
) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            posterior = model.posterior(
                voters.vote(batch["text"], tokenize_normalized(batch["text"]))
            )
            yield pa.record_batch({"text": batch["text"], "label": posterior})

    return texts_df.select("text").mapInArrow(
        label_batches, "text string, label double"
    )


def _build_features(
    texts: pa.Array, word_lists: list[np.ndarray], voters: LabelingFunctions
) -> SparseMatrix:
    """Build sparse features: term densities, per-lexicon sums, regex votes, a total and an intercept.

    Density is log-scaled term frequency divided by the square root of the smoothed text length, so
    one repeated term weighs less than several distinct terms. In the total, a regex match counts
    the same as a single occurrence of a term.
    """
    tokens = tokenize_normalized(texts)
    terms = np.unique(np.concatenate(word_lists))
    rows, term_indices = find_terms(tokens, terms)
    pattern_offset = len(terms) + len(word_lists)
    total_column = pattern_offset + len(voters.patterns)
    n_features = total_column + 2
    term_cells, counts = np.unique(rows * n_features + term_indices, return_counts=True)
    rows, term_indices = np.divmod(term_cells, n_features)
    length_norm = np.sqrt(1 + tokens.counts / PADDING_WORDS)
    density = (1 + np.log(counts)) / length_norm[rows]

    cells = [
        term_cells,
        rows * n_features + total_column,
        np.arange(len(texts)) * n_features + n_features - 1,
    ]
    values = [density, density, np.ones(len(texts))]
    for column, lexicon in enumerate(word_lists, len(terms)):
        in_lexicon = np.isin(terms, lexicon)[term_indices]
        cells.append(rows[in_lexicon] * n_features + column)
        values.append(density[in_lexicon])
    for column, votes in enumerate(voters.pattern_votes(texts), pattern_offset):
        matched_rows = np.flatnonzero(votes)
        cells += [
            matched_rows * n_features + column,
            matched_rows * n_features + total_column,
        ]
        values += [np.ones(len(matched_rows)), 1 / length_norm[matched_rows]]
    cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
    sums = np.bincount(inverse, np.concatenate(values))
    return SparseMatrix(*np.divmod(cells, n_features), sums, (len(texts), n_features))


def _fit_classifier(
    training_df: DataFrame, word_lists: list[np.ndarray], voters: LabelingFunctions
) -> np.ndarray:
    """Collect the bounded sample's sparse features to the driver and fit a logistic regression."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = _build_features(batch["text"], word_lists, voters)
            row_offsets = features.rows.searchsorted(np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "family": batch["family"],
                    "label": batch["label"],
                    "columns": pa.ListArray.from_arrays(row_offsets, features.columns),
                    "values": pa.ListArray.from_arrays(row_offsets, features.values),
                }
            )

    schema = "family long, label double, columns array<long>, values array<double>"
    table = training_df.mapInArrow(extract_features, schema).toArrow().sort_by("family")
    _, labels, columns, values = (column.combine_chunks() for column in table.columns)
    n_individual_features = (
        len(np.unique(np.concatenate(word_lists)))
        + len(word_lists)
        + len(voters.patterns)
    )
    penalties = np.repeat([OWN_PENALTY, SHARED_PENALTY], [n_individual_features, 2])
    features = SparseMatrix(
        np.repeat(np.arange(len(table)), columns.value_lengths()),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), len(penalties)),
    )
    return fit_logistic(features, labels.to_numpy(), penalties)
