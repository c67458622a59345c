"""Test the toxicity label model, classifier and labeling functions against known ground truth."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from furlong.llm.arrays import tokenize_normalized
from furlong.llm.label_model import LabelModel
from furlong.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from furlong.llm.voters import LabelingFunctions

# All abusive text here is synthetic. The second list holds invented words found in no lexicon.
LISTED_INSULTS = "idiot moron loser clown scum trash vermin".split()
UNLISTED_INSULTS = [f"grak{suffix}" for suffix in "abcdefghijklmnop"]


def test_label_model_learns_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(1)
    labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        labels[:, None], [0.8, 0.6, 0.5, 0.7, 0.4], [0.02, 0.01, 0.05, 0.03, 0.3]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(labels)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        labels @ votes.astype(int) / votes.sum(0), abs=0.02
    )
    edges = [
        {child, parent} for child, parent in enumerate(model.parents) if parent >= 0
    ]
    assert edges == [{4, 5}]
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool))[0] < 0.02


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(300, 4))
    true_weights = np.array([2.0, -1.0, 0.0, 0.5])
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    fitted_weights = fit_logistic(
        features, sigmoid(dense @ true_weights), np.full(4, 1e-6)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=1e-3)


@pytest.mark.parametrize(
    ("text", "fired"),
    [
        ("You are such an IDIOT.", {"stupidity", "name_calling"}),
        ("I will hurt you, so shut up", {"threat", "silencing"}),
        ("Quel CRÉTIN", {"french"}),
        ("The idiom of a scumble glaze", set()),
        ("trash " + "word " * 2000, set()),
    ],
)
def test_labeling_functions_require_whole_words_and_minimum_density(text, fired):
    labeling_functions = LabelingFunctions.of()
    texts = pa.array([text])
    (votes,) = labeling_functions.vote(texts, tokenize_normalized(texts))
    assert {
        name for name, vote in zip(labeling_functions.names, votes) if vote
    } == fired
