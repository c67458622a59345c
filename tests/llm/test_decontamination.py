"""Test the Smith-Waterman alignment used for decontamination against a reference implementation."""

from __future__ import annotations

import numpy as np

from furlong.llm.decontamination import (
    smith_waterman,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item, 1):
        for j, passage_token in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (2 if item_token == passage_token else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return scores.max()


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = (rng.integers(0, 5, rng.integers(0, 25)) for _ in range(2))
        score, start, end = smith_waterman(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
