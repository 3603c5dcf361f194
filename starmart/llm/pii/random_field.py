"""A conditional random field (CRF) on an arbitrary graph, using loopy belief propagation.

A labelling's score is the sum of each node's feature weights for its label, minus the weight of
each edge whose endpoints disagree. Edges of one type share a potential regardless of distance
(Sutton and McCallum, "Collective segmentation and labeling of distant entities", 2004).
"""

from typing import NamedTuple

import numpy as np

SWEEPS = 32

# Fraction of the previous message retained per update. Prevents beliefs from oscillating on cycles.
_DAMPING = 0.5

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.8
_L2_PENALTY = 0.002


class Graph(NamedTuple):
    """``features[template, node]`` holds feature indices; edge ``e`` connects ``ends[:, e]``."""

    features: np.ndarray
    ends: np.ndarray
    edge_types: np.ndarray

    def among(self, node_mask: np.ndarray) -> "Graph":
        """Return the subgraph induced by ``node_mask``, with its nodes reindexed."""
        edge_mask = node_mask[self.ends].all(axis=0)
        endpoints = (np.cumsum(node_mask) - 1)[self.ends[:, edge_mask]]
        return Graph(self.features[:, node_mask], endpoints, self.edge_types[edge_mask])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` by index, separately for each label."""
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)


class RandomField(NamedTuple):
    """A CRF with ``node_weights[label, feature]`` and disagreement costs ``edge_weights[type]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def _own_scores(self, graph: Graph) -> np.ndarray:
        return (
            self.node_weights.astype(np.float32)
            .take(graph.features, axis=1)
            .sum(axis=1)
        )

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's label marginals and the probability that each edge's endpoints agree.

        In each iteration, a node sends each neighbour its belief, excluding that neighbour's
        incoming message. Messages are in log space, indexed by label, direction and edge.
        """
        num_labels = len(self.node_weights)
        num_nodes = graph.features.shape[1]
        unary = self._own_scores(graph)
        potential = np.exp(-self.edge_weights).astype(np.float32)[graph.edge_types]
        receivers = graph.ends[::-1].ravel()
        beliefs = unary
        messages = np.zeros((num_labels, *graph.ends.shape), np.float32)
        for _ in range(SWEEPS):
            outgoing = _softmax(beliefs.take(graph.ends, axis=1) - messages[:, ::-1])
            messages = _DAMPING * messages + (1 - _DAMPING) * np.log(
                potential + (1 - potential) * outgoing
            )
            beliefs = unary + _scatter_add(
                receivers, messages.reshape(num_labels, -1), num_nodes
            )
        agreement = (outgoing[:, 0] * outgoing[:, 1]).sum(axis=0)
        return _softmax(beliefs), agreement / (agreement + (1 - agreement) * potential)

    def likeliest_labels(self, graph: Graph, group_ids: np.ndarray) -> np.ndarray:
        """Return each node's highest-marginal label. Edges must not cross ``group_ids``.

        Edges only favour agreement, so if every node in a group prefers label zero, every message
        would too. Message passing is skipped for those groups.
        """
        labels = self._own_scores(graph).argmax(axis=0)
        needs_inference = np.isin(group_ids, group_ids[labels != 0])
        labels[needs_inference] = self.marginals(graph.among(needs_inference))[
            0
        ].argmax(axis=0)
        return labels

    def gradient(self, graph: Graph, labels: np.ndarray) -> "RandomField":
        """Return the log-likelihood gradient for ``labels``: observed minus expected counts."""
        node_marginals, agreement_probs = self.marginals(graph)
        num_labels, num_features = self.node_weights.shape
        residuals = (labels == np.arange(num_labels)[:, None]) - node_marginals
        labels_agree = labels[graph.ends[0]] == labels[graph.ends[1]]
        return RandomField(
            sum(
                _scatter_add(features, residuals, num_features)
                for features in graph.features
            ),
            np.bincount(
                graph.edge_types, labels_agree - agreement_probs, len(self.edge_weights)
            ),
        )


def fit_random_field(
    graph: Graph,
    labels: np.ndarray,
    prior: RandomField,
    low: RandomField,
    high: RandomField,
) -> RandomField:
    """Fit by gradient ascent from ``prior``, L2-regularised towards it, within ``[low, high]``.

    RMSProp scales each weight's step by its recent gradients, so rare features learn equally fast.
    """
    model = RandomField(*(weights.copy() for weights in prior))
    moments = RandomField(*(np.zeros_like(weights) for weights in prior))
    for step in range(_TRAINING_STEPS):
        lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        params = zip(
            model, model.gradient(graph, labels), moments, prior, low, high, strict=True
        )
        for weights, grad, mean_sq, prior_weights, lower, upper in params:
            reg_grad = grad - _L2_PENALTY * (weights - prior_weights)
            mean_sq += 0.3 * (reg_grad**2 - mean_sq)
            np.clip(
                weights + lr * reg_grad / np.sqrt(mean_sq + 1e-3),
                lower,
                upper,
                out=weights,
            )
    return model
