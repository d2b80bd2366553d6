"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node has a log potential per state, equal to the sum of its feature weights. Each edge has a
log potential per pair of parent and child states. Trees are processed in batches, one level at a
time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallybook.llm.rows import find_run_starts


class Forest(NamedTuple):
    """A batch of trees stored as flat node arrays. A root is its own parent."""

    parent: np.ndarray
    levels: list[np.ndarray]  # node indices at each depth, excluding the roots

    @classmethod
    def of(cls, parent: np.ndarray, depth: np.ndarray) -> Forest:
        order = np.argsort(depth, kind="stable")
        return cls(parent, np.split(order, find_run_starts(depth[order]))[2:])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parent[nodes]]
        return flags


class ForestFeatures(NamedTuple):
    """Model inputs: a forest with its node features and edge types."""

    forest: Forest
    features: np.ndarray  # feature ids, with shape (feature slots, nodes)
    edge_kind: np.ndarray  # type of the edge from each node to its parent


class TreeModel(NamedTuple):
    """Log potentials indexed by (feature, state) and by (edge type, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, inputs: ForestFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its pairwise marginals with its parent."""
        parent, levels = inputs.forest
        edge_factors = np.exp(self.edge_weights)[inputs.edge_kind]
        log_beliefs = sum(
            self.node_weights[feature_ids] for feature_ids in inputs.features
        )
        # Upward pass: each node sends the likelihood of its subtree for each parent state.
        # Edge factors are overwritten with P(child state | parent state).
        for nodes in reversed(levels):
            joint = edge_factors[nodes] * _softmax(log_beliefs[nodes])[:, None, :]
            message = joint.sum(axis=2)
            edge_factors[nodes] = joint / message[:, :, None]
            np.add.at(log_beliefs, parent[nodes], np.log(message))
        # Downward pass: root beliefs now include all evidence, so propagate them to the leaves.
        node_probs = _softmax(log_beliefs)
        edge_probs = np.zeros_like(edge_factors)
        for nodes in levels:
            edge_probs[nodes] = (
                node_probs[parent[nodes]][:, :, None] * edge_factors[nodes]
            )
            node_probs[nodes] = edge_probs[nodes].sum(axis=1)
        return node_probs, edge_probs

    def fitted(
        self,
        inputs: ForestFeatures,
        labels: np.ndarray,
        num_steps: int,
        regularisation: float,
    ) -> TreeModel:
        """Return a copy trained with Adam to maximize the conditional likelihood of ``labels``."""
        model = TreeModel(*(weights.copy() for weights in self))
        is_child = inputs.forest.parent != np.arange(len(labels))
        node_targets = np.eye(self.node_weights.shape[1])[labels]
        edge_targets = np.einsum(
            "np,nc,n->npc", node_targets[inputs.forest.parent], node_targets, is_child
        )
        observed_counts = model._counts(inputs, node_targets, edge_targets)
        moments = [np.zeros((2, *weights.shape)) for weights in model]
        for learning_rate in np.linspace(0.7, 0, num_steps, endpoint=False):
            expected_counts = model._counts(inputs, *model.marginals(inputs))
            for weights, (mean, mean_sq), observed, expected in zip(
                model, moments, observed_counts, expected_counts
            ):
                gradient = observed - expected - regularisation * weights
                mean += 0.2 * (gradient - mean)
                mean_sq += 0.2 * (gradient**2 - mean_sq)
                weights += learning_rate * mean / np.sqrt(1 + mean_sq)
        return model

    def _counts(
        self, inputs: ForestFeatures, node_probs: np.ndarray, edge_probs: np.ndarray
    ) -> list:
        """Return the expected feature counts under the given node and edge distributions."""
        feature_ids = inputs.features.ravel()
        num_features = len(self.node_weights)
        num_slots = len(inputs.features)
        node_counts = [
            np.bincount(feature_ids, np.tile(probs, num_slots), num_features)
            for probs in node_probs.T
        ]
        edge_kinds = range(len(self.edge_weights))
        edge_counts = [
            edge_probs[inputs.edge_kind == kind].sum(axis=0) for kind in edge_kinds
        ]
        return [np.array(node_counts).T, np.array(edge_counts)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
