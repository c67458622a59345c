"""Tests for repeated span removal, with brute-force sliding-window counts as the reference."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from furlong.llm.suffix_index import SuffixIndex

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def brute_force_windows(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, len(text), tuple(zip(bounds[::2], bounds[1::2])), retained_bytes)
        )
    return Counter(results)


def outcome(deduplicated_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_df.collect()
    )


def brute_force_repeats(rows: list[tuple], length: int, num_words: int) -> Counter:
    def extract_windows(text: bytes) -> list[tuple]:
        tokens = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        spans = [
            ("words", a.start(), b.end())
            for a, b in zip(tokens, tokens[num_words - 1 :])
        ]
        spans += [("bytes", i, i + length) for i in range(len(text) - length + 1)]
        return [((kind, text[start:end]), start, end) for kind, start, end in spans]

    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(key for text in texts for key, _, _ in extract_windows(text))
    results = []
    for (doc_id, _, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for key, start, end in extract_windows(text):
            if counts[key] > 1:
                duplicate_mask[start:end] = True
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results.append((doc_id, tuple(zip(bounds[::2], bounds[1::2]))))
    return Counter(results)


def repeats(df) -> Counter:
    return Counter((row.doc_id, tuple(map(tuple, row.repeats))) for row in df.collect())


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, None) for doc_id, text in enumerate(texts)]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_SETTING, "7")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_SETTING)


def test_suffix_index_rejects_too_small_min_words(spark, tmp_path):
    with pytest.raises(ValueError, match="over 16 words"):
        SuffixIndex(spark, str(tmp_path), min_words=16)
