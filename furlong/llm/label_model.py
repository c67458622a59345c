"""A generative model that turns votes from noisy labeling functions (LFs) into probabilistic labels.

Given the latent label, the votes form a tree: each LF depends on at most one other (Chow and
Liu, 1968). Correlated LFs therefore do not count as independent evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Additive smoothing pseudocount for each outcome of each LF.
SMOOTHING = 0.5

# Two LFs are dependent if one explains at least this fraction of the other's entropy.
MIN_DEPENDENCE = 0.05

# Convergence threshold on the improvement in log-likelihood per document.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """A binary label model with tree-structured dependencies between LFs.

    ``firing[label, vote, j]`` is the probability that LF ``j`` fires given the label and its
    parent's vote. ``parents`` holds -1 for an LF with no parent, ``prior`` is the fraction of
    positive documents, and ``accuracies`` holds each LF's precision, P(positive | LF fires).
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote pattern counts using expectation-maximisation.

        ``labels`` holds each pattern's label, or NaN if unknown. Labels are optional, but they
        initialise the model if both classes occur. Otherwise, initialisation treats patterns with
        at least two votes as positive.
        """
        has_label = ~np.isnan(labels)
        probs = np.where(has_label, labels, np.minimum(votes.sum(axis=1) / 2, 1))
        has_both_classes = len(set(labels[has_label])) == 2
        model = cls._estimate(
            votes, counts * has_label if has_both_classes else counts, probs
        )
        # Changing the tree may lower the likelihood, so convergence is tracked per tree.
        best_by_tree: dict[bytes, float] = {}
        while True:
            log_joint = model._log_joint(votes)
            label_log_joint = np.where(labels == 1, log_joint[1], log_joint[0])
            log_lik = counts @ np.where(
                has_label, label_log_joint, np.logaddexp(*log_joint)
            )
            tree = model.parents.tobytes()
            if log_lik - best_by_tree.get(tree, -np.inf) <= TOLERANCE * counts.sum():
                return model
            best_by_tree[tree], probs = log_lik, np.where(
                has_label, labels, model.posterior(votes)
            )
            model = cls._estimate(votes, counts, probs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        fire_probs = self.firing[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        log_lik = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2)
        return log_lik + np.log([[1 - self.prior], [self.prior]])

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        weights = np.stack([1 - probs, probs]) * counts
        parents = _fit_dependency_forest(votes, weights)
        parent_masks = np.stack(
            [_parent_votes(votes, parents) == vote for vote in (0, 1)]
        )
        total_counts = np.einsum("lp,vpj->lvj", weights, parent_masks)
        fire_counts = np.einsum("lp,vpj->lvj", weights, parent_masks & votes)
        return cls(
            prior=_smoothed_ratio(weights[1].sum(), counts.sum()),
            parents=parents,
            firing=_smoothed_ratio(fire_counts, total_counts),
            accuracies=_smoothed_ratio(weights[1] @ votes, counts @ votes),
        )


def _smoothed_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (count + SMOOTHING) / (total + 2 * SMOOTHING)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)


def _fit_dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a maximum spanning forest over the LFs, weighted by mutual information given the label.

    An edge's log-likelihood gain must exceed its Bayesian information criterion (BIC) penalty.
    """
    num_lfs = votes.shape[1]
    outcomes = np.hstack([votes, ~votes]).astype(float)
    gain = np.zeros((num_lfs, num_lfs))
    for weight in weights:
        joint = (outcomes.T * weight) @ outcomes
        marginal_product = np.outer(joint.diagonal(), joint.diagonal())
        lift = np.ones_like(joint)
        np.divide(
            joint * weight.sum(), marginal_product, out=lift, where=joint > TOLERANCE
        )
        gain += (joint * np.log(lift)).reshape(2, num_lfs, 2, num_lfs).sum(axis=(0, 2))
    gain[gain < MIN_DEPENDENCE * np.minimum.outer(gain.diagonal(), gain.diagonal())] = 0

    parents = np.full(num_lfs, -1)
    best_gain = np.full(num_lfs, np.log(weights.sum() + 1))
    unvisited = np.ones(num_lfs, bool)
    for _ in range(num_lfs):
        node = np.argmax(np.where(unvisited, best_gain, -np.inf))
        unvisited[node] = False
        improves_gain = unvisited & (gain[node] > best_gain)
        parents[improves_gain], best_gain[improves_gain] = (
            node,
            gain[node, improves_gain],
        )
    return parents
