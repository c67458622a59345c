"""Cached token counting, so each distinct text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, sha2, unhex, xxhash64

from furlong.llm.arrays import TextBuffer, slice_batches
from furlong.llm.frames import clean_text, salted_join
from furlong.sources import files
from furlong.sources.scratch import ScratchFolder

CACHE_SCHEMA = "digest binary, n_tokens long"

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Batch sizes for word deduplication and for each call to the tokenizer library, respectively.
DEDUP_BATCH_BYTES = 16 << 20
ENCODE_BATCH_BYTES = 64 << 10


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str | Path,
    cache_folder: str,
    *,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (original UTF-8 size) and ``n_tokens`` for each input row.

    The cache maps the SHA-256 of each normalised text to its token count, with one subfolder per
    tokenizer version. Cache misses are deduplicated, encoded and appended to the cache. Interrupted
    or concurrent runs may write duplicate entries, which are harmless.

    Counts cover the full text, without BOS/EOS tokens, truncation or padding. Normalisation converts
    null text to an empty string, replaces invalid UTF-8 and then applies ``normalise``, if given.
    Null and duplicate ids are allowed, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    tokenizer_file = Path(tokenizer_file)
    if tokenizer_file.suffix not in LIBRARIES:
        raise ValueError(f"a tokenizer file ends in one of {', '.join(LIBRARIES)}")
    library = LIBRARIES[tokenizer_file.suffix]
    model = tokenizer_file.read_bytes()
    tokenizer_hash = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model
    ).hexdigest()
    cache_path = f"{cache_folder}/tokenizer={tokenizer_hash}"

    normalised_text = normalise(clean_text()) if normalise else clean_text()
    texts_df = docs_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        xxhash64("doc_id").alias("holder"),
        normalised_text.alias("text"),
    ).withColumn("digest", unhex(sha2("text", 256)))

    scratch = ScratchFolder(spark, "tokens")
    digests_df = scratch.stage(texts_df.drop("text"))
    distinct_df = digests_df.groupBy("digest").agg(F.min("holder").alias("holder"))
    misses_df = scratch.stage(
        distinct_df.join(_read_cached_counts(spark, cache_path), "digest", "left_anti")
    )
    if not misses_df.isEmpty():
        # Joining on the doc_id hash too avoids skew by spreading a common text's copies across tasks.
        join_keys = ["holder", "digest"]
        uncached_df = (
            texts_df.join(misses_df, join_keys, "left_semi")
            .select(*join_keys, "text")
            .dropDuplicates(join_keys)
        )
        _encode(uncached_df, library, model).write.mode("append").parquet(cache_path)
    scratch.release(misses_df)

    counts_df = salted_join(
        digests_df, _read_cached_counts(spark, cache_path), "digest", "holder"
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if files.exists(spark, cache_path) else []
    cache_df = spark.read.schema(CACHE_SCHEMA).parquet(*paths)
    return cache_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode(texts_df: DataFrame, library: str, model: bytes) -> DataFrame:
    broadcast_state = texts_df.sparkSession.sparkContext.broadcast({"model": model})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The library never frees its per-thread, per-tokenizer cache. To avoid leaking memory, each
        # worker uses one thread and one tokenizer, cached on the broadcast value between tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_state = broadcast_state.value
        for batch in slice_batches(batches, size=DEDUP_BATCH_BYTES):
            if "count" not in worker_state:
                worker_state["count"] = _make_token_counter(
                    library, worker_state["model"]
                )
            counts = worker_state["count"](batch["text"])
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return texts_df.select("digest", "text").mapInArrow(encode_batches, CACHE_SCHEMA)


def _make_token_counter(library: str, model: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that returns the token count of each text in an array."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: _encoded_lengths(
            lambda batch: processor.encode(batch, num_threads=1), texts
        )

    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        encode_fn = tokenizer.encode_batch_fast
        return _encoded_lengths(
            lambda batch: encode_fn(batch, add_special_tokens=False), texts
        )

    if _encodes_words_independently(json.loads(model)):
        return lambda texts: _count_tokens_by_word(count_batch_tokens, texts)
    return count_batch_tokens


def _encoded_lengths(
    encode_fn: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"text": texts})], size=ENCODE_BATCH_BYTES)
    lengths = (
        len(tokens)
        for batch in batches
        for tokens in encode_fn(batch["text"].to_pylist())
    )
    return np.fromiter(lengths, np.int64, len(texts))


def _encodes_words_independently(config: dict) -> bool:
    """Return True if no token can span a visible character and the space that follows it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _count_tokens_by_word(
    count_fn: Callable[[pa.Array], np.ndarray], column: pa.Array
) -> np.ndarray:
    """Count tokens per text, encoding each distinct word only once.

    Texts are split into words wherever a visible ASCII character is followed by a space.
    """
    texts = TextBuffer.of(column)
    data = np.frombuffer(texts.data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] > 32) & (data[:-1] < 127) & (data[1:] == 32)
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(texts.data)
    ).dictionary_encode()
    cumulative_counts = np.append(
        0, np.cumsum(count_fn(words.dictionary)[words.indices.to_numpy()])
    )
    return np.diff(cumulative_counts[np.searchsorted(offsets, texts.bounds)])
