"""Pairwise conditional random field (CRF) using sum-product loopy belief propagation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reeltrail.llm.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_DISALLOWED_SCORE = -1e3
_MESSAGE_PASSING_ITERATIONS = 4


@dataclass(frozen=True)
class Graph:
    """Per-node ``features`` and ``allowed`` label masks, with ``edges`` as (src, dst, type)."""

    features: np.ndarray
    allowed: np.ndarray
    edges: np.ndarray

    @classmethod
    def union(cls, graphs: Sequence[Graph]) -> Graph:
        """Return the disjoint union of ``graphs``, so they can be processed as one batch."""
        offsets = np.cumsum([0, *(len(graph.features) for graph in graphs)])
        return cls(
            np.concatenate([graph.features for graph in graphs]),
            np.concatenate([graph.allowed for graph in graphs]),
            np.concatenate(
                [
                    graph.edges + (offset, offset, 0)
                    for graph, offset in zip(graphs, offsets)
                ]
            ),
        )


@dataclass(frozen=True)
class ConditionalRandomField:
    """CRF log-potentials: ``unary[feature, label]`` and ``pairwise[edge_type, label, label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(
        self, graph: Graph, sweeps: int = _MESSAGE_PASSING_ITERATIONS
    ) -> np.ndarray:
        """Return per-node label probabilities after ``sweeps`` belief propagation iterations."""
        return _softmax(self._propagate(graph, sweeps)[0])

    def _propagate(self, graph: Graph, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the node log-beliefs and the log-messages sent to both endpoints of each edge."""
        scores = sum(self.unary[feature] for feature in graph.features.T)
        unary_scores = np.where(graph.allowed, scores, _DISALLOWED_SCORE)
        endpoints = graph.edges.T[:2]
        edges_by_type = [
            np.flatnonzero(graph.edges[:, 2] == edge_type)
            for edge_type in range(len(self.pairwise))
        ]
        beliefs = unary_scores
        messages = np.zeros((2, len(graph.edges), unary_scores.shape[1]))
        for _ in range(sweeps):
            cavities = _softmax(beliefs[endpoints] - messages)
            for edges, potential in zip(edges_by_type, np.exp(self.pairwise)):
                messages[0, edges] = np.log(cavities[1, edges] @ potential.T)
                messages[1, edges] = np.log(cavities[0, edges] @ potential)
            beliefs = unary_scores + _scatter_add(
                endpoints, messages, len(unary_scores)
            )
        return beliefs, messages


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    num_features: int,
    num_edge_types: int,
    num_steps: int = 50,
    l2_penalty: float = 0.1,
) -> ConditionalRandomField:
    """Fit a CRF by maximising the L2-regularised likelihood of ``labels`` with AdaGrad.

    The gradient is observed minus expected counts, with the latter estimated by message passing.
    The last label is the background class, and pairwise scores are capped at the
    background-background score. Edges therefore only propagate evidence: densely connected nodes
    with no evidence of their own cannot reinforce each other.
    """
    num_labels = graph.allowed.shape[1]
    crf = ConditionalRandomField(
        np.zeros((num_features, num_labels)),
        np.zeros((num_edge_types, num_labels, num_labels)),
    )
    one_hot = np.eye(num_labels)[labels]
    endpoints = graph.edges.T[:2]
    edge_types = graph.edges[:, 2]
    observed = np.zeros_like(crf.pairwise)
    np.add.at(observed, (edge_types, *labels[endpoints]), 1)
    grad_sq_sums = [np.full_like(crf.unary, 1e-6), np.full_like(crf.pairwise, 1e-6)]
    for _ in range(num_steps):
        # Reset messages each step to match inference. Warm-starting would hide errors in cycles.
        beliefs, messages = crf._propagate(graph, _MESSAGE_PASSING_ITERATIONS)
        errors = one_hot - _softmax(beliefs)
        feature_errors = np.broadcast_to(
            errors, (graph.features.shape[1], *errors.shape)
        )
        cavities = _softmax(beliefs[endpoints] - messages)
        expected = np.zeros_like(observed)
        for edge_type, potential in enumerate(np.exp(crf.pairwise)):
            src_probs, dst_probs = cavities[:, edge_types == edge_type]
            normalizers = ((src_probs @ potential) * dst_probs).sum(
                axis=1, keepdims=True
            )
            expected[edge_type] = potential * ((src_probs / normalizers).T @ dst_probs)
        gradients = (
            _scatter_add(graph.features.T, feature_errors, num_features),
            observed - expected,
        )
        for weights, gradient, grad_sq_sum in zip(
            (crf.unary, crf.pairwise), gradients, grad_sq_sums
        ):
            gradient -= l2_penalty * weights
            grad_sq_sum += gradient**2
            weights += 0.8 * gradient / np.sqrt(grad_sq_sum)
        np.minimum(crf.pairwise, crf.pairwise[:, -1:, -1:], out=crf.pairwise)
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` by their ``indices`` into an array with ``size`` rows."""
    columns = (values[..., label].ravel() for label in range(values.shape[-1]))
    return np.stack(
        [np.bincount(indices.ravel(), col, size) for col in columns], axis=1
    )
