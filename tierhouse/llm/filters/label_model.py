"""A generative label model that infers a latent binary label from noisy, correlated voters.

Conditioned on the label, the votes form a dependency tree: each voter depends on the label and on
one other voter, so redundant voters are not double-counted. Expectation maximisation (EM)
alternates between estimating the labels and fitting the Chow-Liu tree and its probabilities. It
runs on the distinct vote patterns and their counts, so its cost does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 500
# EM stops when the mean absolute change in the posterior falls below this value.
_CONVERGENCE_TOLERANCE = 1e-6
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The fitted joint distribution of labels and votes.

    Attributes:
        prior: Prior probabilities of label 0 and label 1.
        parents: Each voter's parent in the dependency tree. The root is its own parent.
        joint: The probability that voters i and j vote a and b, indexed ``[label, a, b, i, j]``.
    """

    prior: np.ndarray
    parents: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        initial_probs: np.ndarray,
        is_known: np.ndarray,
    ) -> LabelModel:
        """Fit the model to ``votes``, indexed ``[pattern, voter]`` and weighted by ``counts``.

        Args:
            initial_probs: Initial probability of label 1 for each pattern.
            is_known: True where the initial probability is a known label and is held fixed.
        """
        probs = initial_probs
        for _ in range(_MAX_STEPS):
            model = cls._estimate(
                votes, np.stack([counts * (1 - probs), counts * probs])
            )
            probs, prev_probs = (
                np.where(is_known, initial_probs, model.posterior(votes)),
                probs,
            )
            if (
                np.average(np.abs(probs - prev_probs), weights=counts)
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        vote_idx = votes.astype(np.intp)
        parent_votes = vote_idx[:, self.parents]
        marginals = _marginals(self.joint)
        pair_probs = self.joint[:, vote_idx, parent_votes, voters, self.parents]
        conditionals = pair_probs / marginals[:, parent_votes, self.parents]
        likelihoods = np.where(
            self.parents == voters, marginals[:, vote_idx, voters], conditionals
        )
        log_negative, log_positive = (
            np.log(likelihoods).sum(axis=2) + np.log(self.prior)[:, None]
        )
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision: the probability of label 1 given a positive vote."""
        vote_probs = self.prior[:, None] * _marginals(self.joint)[:, 1]
        return vote_probs[1] / vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, controlling for the label."""
        rates = _marginals(self.joint)[:, 1]
        covariances = self.joint[:, 1, 1] - rates[:, :, None] * rates[:, None, :]
        covariance = np.tensordot(self.prior, covariances, axes=1)
        stddev = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        one_hot = np.stack([~votes, votes]).astype(float)
        pair_counts = np.einsum(
            "yp,api,bpj->yabij", weights, one_hot, one_hot, optimize=True
        )
        # Smooth towards a model of independent voters with their overall vote rates.
        counts = weights.sum(axis=0)
        base_rates = (counts @ one_hot + _PSEUDO_COUNT) / (
            counts.sum() + 2 * _PSEUDO_COUNT
        )
        class_sizes = weights.sum(axis=1) + _PSEUDO_COUNT
        smoothed = pair_counts + _PSEUDO_COUNT * np.einsum(
            "ai,bj->abij", base_rates, base_rates
        )
        joint = smoothed / class_sizes.reshape(2, 1, 1, 1, 1)
        prior = class_sizes / class_sizes.sum()

        independent = np.einsum("yai,ybj->yabij", _marginals(joint), _marginals(joint))
        mutual_information = np.einsum(
            "y,yabij->ij", prior, joint * np.log(joint / independent)
        )
        return cls(prior, _maximum_spanning_tree(mutual_information), joint)


def _marginals(joint: np.ndarray) -> np.ndarray:
    """Return the marginal probability of each vote, indexed ``[label, vote, voter]``."""
    return joint[..., 0].sum(axis=2)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
