"""Rule-based quality filtering for documents and their source hosts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
)

from furlong.llm.arrays import (
    NON_NEWLINE,
    NON_SPACE,
    TextBuffer,
    Tokens,
    combine,
    find_duplicates,
    slice_batches,
)
from furlong.llm.frames import (
    ROW_KEY_SCHEMA,
    row_key,
    salted_join,
    stage_narrow,
    exclude_rows,
)
from furlong.sources.scratch import ScratchFolder

SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
CONTINUATION_BYTES = bytes(0x80 <= byte < 0xC0 for byte in range(256))

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

MIN_WORDS = 50
REPEAT_WINDOW = 3

# Lower and upper bounds on the fitted prior's effective sample size, in documents.
PRIOR_STRENGTH = (4.0, 1000.0)


def evaluate_quality(
    docs: DataFrame, *, host: Column | None = None, max_host_rate: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, quality metrics, host-level results and ``kept`` for each input row.

    Text is split on ASCII whitespace. A document is ``base_failed`` if it has under 50 words, or if
    over half of them are in repeated trigrams. It is ``rule_failed`` if it fails a base rule or a
    soft rule on symbols, duplicate lines or word length. Soft failures count only against the host,
    which defaults to the domain of ``source`` and can be overridden with ``host``.

    ``host_rate`` is the host's failure rate, shrunk towards the corpus rate by a beta prior fitted
    to all hosts, so that one or two bad pages do not get a small host rejected. A document is
    ``kept`` unless it is ``base_failed`` or that rate exceeds ``max_host_rate``.

    A null text has no words and fails. If the host is null, the rate is null and only the base rules
    apply. Duplicate rows are each counted, ids may be null, and other columns are ignored.
    """
    host = _host_or_default(host)
    keyed = docs.select(
        col("doc_id").cast("long"), *row_key(host), host.alias("host"), "text"
    )
    schema = ", ".join(
        [
            "doc_id long",
            ROW_KEY_SCHEMA,
            "host string",
            *(f"{name} long" for name in METRIC_COLUMNS),
        ]
    )
    scratch = ScratchFolder(docs.sparkSession, "quality")
    doc_metrics = scratch.stage(
        keyed.mapInArrow(_compute_metrics, schema).withColumns(_failure_conditions())
    )
    host_stats = stage_narrow(
        scratch,
        doc_metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("host_docs"),
            count_if("rule_failed").alias("host_failures"),
        ),
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (col("host_failures") + alpha) / (col("host_docs") + alpha + beta)
    evaluated = salted_join(
        doc_metrics,
        host_stats.withColumn("host_rate", smoothed_rate),
        "host",
        "row_hash",
    )
    host_rejected = coalesce(col("host_rate") > max_host_rate, lit(False))
    return evaluated.withColumns(
        {"host_rejected": host_rejected, "kept": ~col("base_failed") & ~host_rejected}
    )


def drop_low_quality(
    docs: DataFrame, *, host: Column | None = None, max_host_rate: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks ``kept``, with all their columns."""
    host = _host_or_default(host)
    evaluated = evaluate_quality(docs, host=host, max_host_rate=max_host_rate)
    return exclude_rows(docs, evaluated.filter(~col("kept")), host)


def domain(url: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(trim(regexp_extract(lower(url), pattern, 1)), lit(""))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    ``host_stats`` must have ``host_docs`` and ``host_failures``. Variance beyond sampling noise is
    attributed to real differences between hosts: the more overdispersion, the weaker the prior.
    """
    doc_count = col("host_docs").cast("double")
    failures = col("host_failures").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_counts, weighted_sq_rates = (
        host_stats.agg(
            count("*"),
            F.sum(doc_count),
            F.sum(failures),
            F.sum(doc_count**2),
            F.sum(failures**2 / doc_count),
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH
    mean = total_failures / total_docs if num_hosts else 0.0
    strength = min_strength
    if 1 < num_hosts < total_docs and 0 < mean < 1:
        excess_dispersion = (weighted_sq_rates - total_docs * mean**2) / (
            mean * (1 - mean)
        ) - (num_hosts - 1)
        correlation = excess_dispersion / (
            total_docs - sum_sq_counts / total_docs - (num_hosts - 1)
        )
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def _host_or_default(host: Column | None) -> Column:
    return domain(col("source")) if host is None else host.cast("string")


def _failure_conditions() -> dict[str, Column]:
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (2 * col("n_repeat_words") > word_count)
    soft_failed = (
        (10 * col("n_symbols") > word_count)
        | (10 * col("n_dup_lines") > 3 * col("n_lines"))
        | ~col("word_chars").between(3 * word_count, 10 * word_count)
    )
    return {"base_failed": base_failed, "rule_failed": base_failed | soft_failed}


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = TextBuffer.of(batch["text"])
        words = texts.tokens(NON_SPACE)
        lines = texts.tokens(NON_NEWLINE)
        has_word = np.less(*np.searchsorted(words.starts, [lines.starts, lines.ends]))
        _, is_first_occurrence = find_duplicates(combine(lines.hashes, lines.rows))
        word_bytes = words.per_text(words.ends - words.starts)
        metrics = {
            "n_words": words.counts,
            "word_chars": word_bytes - texts.count(CONTINUATION_BYTES),
            "n_symbols": texts.count(SYMBOLS),
            "n_lines": lines.per_text(has_word),
            "n_dup_lines": lines.per_text(has_word & ~is_first_occurrence),
            "n_repeat_words": words.per_text(_in_repeated_window(words)),
        }
        passthrough_columns = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(passthrough_columns | metrics)


def _in_repeated_window(words: Tokens) -> np.ndarray:
    ngram_hashes, starts = words.ngrams(REPEAT_WINDOW)
    is_repeated, _ = find_duplicates(combine(ngram_hashes, words.rows[starts]))
    covered = np.zeros(len(words.hashes), bool)
    covered[starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
