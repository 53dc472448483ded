"""Split a k-NN graph into balanced partitions and train a classifier to predict them."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tierhouse.llm.common.arrays import lengths_to_offsets
from tierhouse.llm.common.descent import minimize_adam

_SPECTRAL_STEPS, _SWAP_STEPS = 30, 15
_FIT_STEPS = 300
_FIT_ROWS = 1_024
_FIT_RATE = 0.1
_RIDGE = 1e-4
# Standardised features are clipped to this magnitude so that outliers do not dominate training.
_MAX_DEVIATION = 20


def partition_graph(edges: np.ndarray, num_nodes: int, halvings: int) -> np.ndarray:
    """Label each node with one of ``2 ** halvings`` balanced partitions, with a small edge cut.

    Uses recursive spectral bisection: each partition is split at the median of its second
    eigenvector, found by power iteration. Nodes are then swapped toward the side with most of their
    neighbours, which keeps the halves balanced.

    Args:
        edges: Node indices of the edge endpoints, with shape ``(2, num_edges)``.
    """
    rng = np.random.default_rng(0)
    labels = np.zeros(num_nodes, np.int64)
    src, dst = np.hstack([edges, edges[::-1], np.tile(np.arange(num_nodes), (2, 1))])
    for _ in range(halvings):
        is_internal = labels[src] == labels[dst]
        src, dst = src[is_internal], dst[is_internal]
        degree = np.bincount(src)
        sizes = np.maximum(np.bincount(labels), 1)
        eigenvector = rng.normal(size=num_nodes)
        for _ in range(_SPECTRAL_STEPS):
            eigenvector = np.bincount(src, eigenvector[dst]) / degree
            eigenvector -= (np.bincount(labels, eigenvector) / sizes)[labels]
        is_upper = _is_upper_half(labels, eigenvector)
        affinity = 0.0
        for _ in range(_SWAP_STEPS):
            affinity = affinity / 2 + np.bincount(src, is_upper[dst] - 0.5)
            is_upper = _is_upper_half(labels, affinity)
        labels = 2 * labels + is_upper
    return labels


def _is_upper_half(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(np.bincount(labels))
    rank = np.empty_like(labels)
    rank[np.lexsort((scores, labels))] = np.arange(len(labels))
    return 2 * rank >= offsets[labels] + offsets[labels + 1]


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps standardised vectors to partitions."""

    centre: np.ndarray
    spread: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        edges: np.ndarray,
        labels: np.ndarray,
        num_partitions: int,
    ) -> Router:
        """Train on soft labels: the partition distribution of each vector and its neighbours."""
        centre = np.median(vectors, axis=0)
        spread = float(np.median(np.abs(vectors - centre).mean(axis=1))) or 1.0
        router = cls(
            centre, spread, np.zeros((len(centre) + 1, num_partitions), np.float32)
        )
        features = router._features(vectors).astype(np.float32)
        targets = np.zeros((len(vectors), num_partitions), np.float32)
        targets[np.arange(len(vectors)), labels] = 1
        np.add.at(targets, (edges[0], labels[edges[1]]), 1)
        targets /= targets.sum(axis=1, keepdims=True)
        rng = np.random.default_rng(0)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            batch_indices = rng.integers(len(features), size=_FIT_ROWS)
            logits = features[batch_indices] @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors = (
                exp_logits / exp_logits.sum(axis=1, keepdims=True)
                - targets[batch_indices]
            )
            return features[batch_indices].T @ errors / _FIT_ROWS + _RIDGE * weights

        return replace(
            router,
            weights=minimize_adam(
                compute_gradient, router.weights, _FIT_STEPS, _FIT_RATE
            ),
        )

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return unnormalised log-probabilities with shape ``(num_vectors, num_partitions)``."""
        return self._features(vectors) @ self.weights

    def _features(self, vectors: np.ndarray) -> np.ndarray:
        scaled = np.clip(
            (vectors - self.centre) / self.spread, -_MAX_DEVIATION, _MAX_DEVIATION
        )
        return np.pad(scaled, ((0, 0), (0, 1)), constant_values=1)
