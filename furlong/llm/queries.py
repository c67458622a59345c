"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from furlong.llm.decontamination import flag_contaminated
from furlong.llm.frames import read_table
from furlong.llm.licenses import scan_licenses
from furlong.llm.minhash import SimilarityConfig
from furlong.llm.mixing import mix_sources
from furlong.llm.near_duplicates import group_near_duplicates
from furlong.llm.quality import evaluate_quality
from furlong.llm.repeated_spans import deduplicate_passages
from furlong.llm.sharding import assign_shards
from furlong.llm.token_counts import count_tokens
from furlong.llm.toxicity import train_toxicity
from furlong.llm.warc import read_warc, write_warc
from furlong.sources.scratch import ScratchFolder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SHARDS = 8
FOLDS = 5
PASSAGE_WORDS = 51


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window.

    The tokenizer is read from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    cache_dir = ScratchFolder(spark, "token-cache").path
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path, cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, and read the records back."""
    archive_dir = ScratchFolder(spark, "archive").path
    write_warc(read_table(spark, sf_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's failure rate, and whether it is kept."""
    return evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_rate",
        "host_rejected",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates with a Jaccard similarity of at least 0.85 on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_table(spark, sf_dir, "documents"), config)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of labels for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license family match positions and all detected licenses."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("base_matches").cast("long").alias("n_base"),
        array_min("base_matches.start").alias("first_word"),
        array_max("base_matches.start").alias("last_word"),
        format_labels(col("base_matches.label")).alias("base_labels"),
        format_labels(concat("base_matches.label", "detections.label")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item and its position."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, sf_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining text.

    ``n_repeated`` counts the removed bytes together with those of repeated passages of over 50
    words. Such a passage is not removed if it is shorter than 400 bytes.
    """
    docs = read_table(spark, sf_dir, "documents")
    repeated_bytes = aggregate(
        "repeats", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicate_passages(docs, min_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        repeated_bytes.alias("n_repeated"),
    )
