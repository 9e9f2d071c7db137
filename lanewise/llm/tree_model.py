"""A tree-structured conditional random field with binary (on/off) node labels.

A labelling's score sums the unary (``own``) potential of each node that is on and the pairwise (``joint``) potential
of each node that is on together with its parent. Both are sums of feature weights. An upward and a downward pass of
sum-product message passing give exact marginals. Messages are log-odds, vectorised over all nodes at the same depth.
"""

from dataclasses import dataclass

import numpy as np

from lanewise.llm.fitting import minimize, sigmoid


class Forest:
    """Trees defined by each node's parent index, depth, and unary and pairwise feature indices."""

    def __init__(
        self,
        parents: np.ndarray,
        depths: np.ndarray,
        own: np.ndarray,
        joint: np.ndarray,
    ) -> None:
        self.parents = parents
        self.own = own
        self.joint = joint
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )


@dataclass(frozen=True)
class Marginals:
    """Node marginals (``on``), node-parent marginals (``on_with_parent``) and the log partition function."""

    on: np.ndarray
    on_with_parent: np.ndarray
    log_total: float


def compute_marginals(forest: Forest, weights: np.ndarray) -> Marginals:
    """Compute exact marginals by sum-product message passing."""
    belief = weights[forest.own].sum(axis=1)
    pairwise = weights[forest.joint].sum(axis=1)
    # Upward pass: each message is the log ratio of the subtree's partition function with its parent on versus off.
    for nodes in reversed(forest.levels):
        message = np.logaddexp(0, belief[nodes] + pairwise[nodes]) - np.logaddexp(
            0, belief[nodes]
        )
        np.add.at(belief, forest.parents[nodes], message)
    # Downward pass: a subtree depends on the rest of the tree only through its parent's marginal.
    node_probs = sigmoid(belief)
    edge_probs = np.zeros(len(belief))
    for nodes in forest.levels:
        parent_probs = node_probs[forest.parents[nodes]]
        edge_probs[nodes] = parent_probs * sigmoid(belief[nodes] + pairwise[nodes])
        node_probs[nodes] = edge_probs[nodes] + (1 - parent_probs) * node_probs[nodes]
    return Marginals(node_probs, edge_probs, float(np.logaddexp(0, belief).sum()))


def fit_weights(
    forest: Forest, labels: np.ndarray, num_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit ``num_features`` weights to the labels by L2-regularised maximum likelihood."""
    edge_labels = labels & labels[forest.parents]
    edge_labels[forest.roots] = False
    active_features = np.union1d(forest.own, forest.joint)

    def count_features(node_probs: np.ndarray, edge_probs: np.ndarray) -> np.ndarray:
        pairs = ((forest.own, node_probs), (forest.joint, edge_probs))
        return sum(
            np.bincount(rows.ravel(), np.repeat(probs, rows.shape[1]), num_features)
            for rows, probs in pairs
        )[active_features]

    def expand_weights(params: np.ndarray) -> np.ndarray:
        weights = np.zeros(num_features)
        weights[active_features] = params
        return weights

    observed_counts = count_features(labels, edge_labels)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals = compute_marginals(forest, expand_weights(params))
        loss = (
            marginals.log_total
            - observed_counts @ params
            + l2_penalty * params @ params
        )
        return (
            loss,
            count_features(marginals.on, marginals.on_with_parent)
            - observed_counts
            + 2 * l2_penalty * params,
        )

    return expand_weights(
        minimize(objective, np.zeros(len(active_features)), tolerance=1e-3)
    )
