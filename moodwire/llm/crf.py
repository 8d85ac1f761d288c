"""Conditional random field (CRF) with multiple edge types, using loopy belief propagation for inference.

With chain edges between adjacent tokens and skip edges between distant mentions of a word, this is the skip-chain
CRF of Sutton and McCallum (2004). A graph can hold any number of documents, which are processed as one batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_INFERENCE_ITERATIONS = 6
_MIN_FEATURE_COUNT = 3


class Graph(NamedTuple):
    """Feature hashes of shape ``(n_templates, n_nodes)``, and node indices of shape ``(2, n_edges)`` per edge type."""

    features: np.ndarray
    edges: Sequence[np.ndarray]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by(values: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, row, n_groups) for row in values], np.float32
    )


@dataclass(frozen=True)
class Crf:
    """CRF log potentials: ``unary`` is indexed by label and feature, ``pairwise`` by edge type and endpoint labels.

    ``vocabulary`` holds the sorted hashes of the known features. Out-of-vocabulary features map to the last column of
    ``unary``, which is zero.
    """

    vocabulary: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal label probabilities, with shape ``(n_labels, n_nodes)``."""
        return self._propagate(self._columns(graph.features), graph.edges)[0]

    def _columns(self, features: np.ndarray) -> np.ndarray:
        feature_ids = np.searchsorted(self.vocabulary, features)
        return np.where(
            np.append(self.vocabulary, np.uint64(0))[feature_ids] == features,
            feature_ids,
            len(self.vocabulary),
        )

    def _propagate(
        self, feature_ids: np.ndarray, edges: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list]:
        """Run belief propagation and return the node marginals and the cavity beliefs for each edge type.

        A cavity belief is an endpoint's belief excluding the message it receives along that edge.
        """
        unary = beliefs = sum(
            self.unary.take(template, axis=1) for template in feature_ids
        )
        potentials = np.exp(self.pairwise)
        incoming = [
            np.zeros((2, len(unary), endpoints.shape[1]), np.float32)
            for endpoints in edges
        ]

        def compute_cavity_beliefs(edge_type: int) -> list[np.ndarray]:
            return [
                _softmax(beliefs.take(nodes, axis=1) - message)
                for nodes, message in zip(edges[edge_type], incoming[edge_type])
            ]

        receivers = np.concatenate([endpoints.ravel() for endpoints in edges])
        for _ in range(_INFERENCE_ITERATIONS):
            for edge_type, potential in enumerate(potentials):
                left_belief, right_belief = compute_cavity_beliefs(edge_type)
                incoming[edge_type] = np.log(
                    [potential @ right_belief, potential.T @ left_belief]
                )
            messages = np.hstack(
                [message for message_pair in incoming for message in message_pair]
            )
            beliefs = unary + _sum_by(messages, receivers, unary.shape[1])
        return _softmax(beliefs), [
            compute_cavity_beliefs(edge_type) for edge_type in range(len(edges))
        ]

    def _gradients(
        self, feature_ids: np.ndarray, edges: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the unary and pairwise log-likelihood gradients: observed minus expected feature counts."""
        marginals, cavity_beliefs = self._propagate(feature_ids, edges)
        observed = np.eye(len(self.unary), dtype=np.float32)[:, labels]
        unary_grad = _sum_by(
            np.tile(observed - marginals, len(feature_ids)),
            feature_ids.ravel(),
            self.unary.shape[1],
        )
        unary_grad[:, -1] = 0
        pairwise_grads = []
        for (left, right), (left_belief, right_belief), potential in zip(
            edges, cavity_beliefs, np.exp(self.pairwise)
        ):
            expected = potential * (
                left_belief
                / (left_belief * (potential @ right_belief)).sum(axis=0)
                @ right_belief.T
            )
            pairwise_grads.append(observed[:, left] @ observed[:, right].T - expected)
        return [unary_grad, np.array(pairwise_grads)]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        n_labels: int,
        epochs: int = 6,
        learning_rate: float = 0.3,
        l2: float = 0.01,
    ) -> "Crf":
        """Maximize the likelihood of each graph's labels with AdaGrad, using expectations from belief propagation."""
        hashes, counts = np.unique(
            np.hstack([graph.features for graph, _ in batches]), return_counts=True
        )
        vocabulary = hashes[counts >= _MIN_FEATURE_COUNT]
        n_edge_types = len(batches[0][0].edges)
        shapes = [(n_labels, len(vocabulary) + 1), (n_edge_types, n_labels, n_labels)]
        model = cls(vocabulary, *[np.zeros(shape, np.float32) for shape in shapes])
        accumulators = [np.ones(shape, np.float32) for shape in shapes]
        indexed_batches = [
            (model._columns(graph.features), graph.edges, labels)
            for graph, labels in batches
        ]
        for batch in indexed_batches * epochs:
            for weights, gradient, accumulator in zip(
                (model.unary, model.pairwise), model._gradients(*batch), accumulators
            ):
                gradient -= l2 * weights
                accumulator += gradient**2
                weights += learning_rate * gradient / np.sqrt(accumulator)
        return model
