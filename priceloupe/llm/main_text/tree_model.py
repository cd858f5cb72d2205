"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node is ``BOILERPLATE``, a ``WRAPPER`` around the article, or part of the ``CONTENT``. Each
parent-child edge potential has two learned terms, both linear in the child's features. The
transition term is normalised per parent state. The evidence term scores the child's state, weighted
by its share of the page's text. Evidence propagates upwards, so a container's state depends on its
descendants, while the weighting stops many short comments outweighing an article by count alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from priceloupe.llm.support.fitting import IndicatorMatrix, log_sum_exp, minimise

BOILERPLATE, WRAPPER, CONTENT = range(3)
NUM_STATES = 3


class Forest:
    """A batch of trees stored as flat arrays, so message passing is vectorised per level.

    Nodes with identical features share a row of ``features``; ``kinds`` holds each node's row index.
    """

    def __init__(
        self,
        parents: np.ndarray,
        depths: np.ndarray,
        text_shares: np.ndarray,
        row_indices: np.ndarray,
        features: IndicatorMatrix,
    ):
        self.parents = parents
        self.shares = text_shares
        self.kinds = row_indices
        self.features = features
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )


@dataclass(frozen=True)
class Beliefs:
    """Pairwise (parent state, node state) marginals per node, and the log partition function."""

    edges: np.ndarray
    log_partition: float

    @property
    def nodes(self) -> np.ndarray:
        """The marginal probability of each state for each node."""
        return self.edges.sum(axis=1)


def sum_product(forest: Forest, potentials: np.ndarray) -> Beliefs:
    """Compute exact marginals from log potentials indexed by (node, parent state, node state).

    Roots are treated as having a parent in the ``WRAPPER`` state.
    """
    child_messages = np.zeros((len(potentials), NUM_STATES))
    for level in reversed(forest.levels):
        messages = log_sum_exp(potentials[level] + child_messages[level, None, :])[
            ..., 0
        ]
        np.add.at(child_messages, forest.parents[level], messages)

    scores = potentials + child_messages[:, None, :]
    upward_messages = log_sum_exp(scores)
    edge_marginals = np.exp(scores - upward_messages)
    edge_marginals[forest.roots] *= np.eye(NUM_STATES)[WRAPPER, :, None]
    for level in forest.levels:
        edge_marginals[level] *= edge_marginals[forest.parents[level]].sum(axis=1)[
            ..., None
        ]
    return Beliefs(edge_marginals, upward_messages[forest.roots, WRAPPER].sum())


def infer(forest: Forest, weights: np.ndarray) -> Beliefs:
    """Compute the beliefs for a forest using trained weights."""
    return sum_product(forest, _log_potentials(forest, weights)[0])


def negative_log_likelihood(
    forest: Forest, states: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the true states and its gradient.

    The gradient is the expected minus the observed feature counts.
    """
    potentials, transitions = _log_potentials(forest, weights)
    beliefs = sum_product(forest, potentials)
    parent_states = np.where(forest.parents < 0, WRAPPER, states[forest.parents])
    observed_indices = np.arange(len(states)), parent_states, states
    residuals = beliefs.edges
    residuals[observed_indices] -= 1

    node_grads = np.hstack(
        [residuals, forest.shares[:, None, None] * residuals.sum(axis=1, keepdims=True)]
    )
    columns = node_grads.reshape(len(states), -1).T
    row_grads = np.column_stack(
        [np.bincount(forest.kinds, column) for column in columns]
    )
    transition_grads = row_grads.reshape(-1, NUM_STATES + 1, NUM_STATES)[:, :NUM_STATES]
    transition_grads -= np.exp(transitions) * transition_grads.sum(
        axis=-1, keepdims=True
    )
    nll = beliefs.log_partition - potentials[observed_indices].sum()
    return nll, forest.features.transposed_times(row_grads)


def fit(forest: Forest, states: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit the weights by maximum likelihood with L2 regularisation."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = negative_log_likelihood(forest, states, weights)
        return (
            nll + l2_penalty / 2 * np.vdot(weights, weights),
            gradient + l2_penalty * weights,
        )

    initial_weights = np.zeros((forest.features.width, (NUM_STATES + 1) * NUM_STATES))
    return minimise(loss, initial_weights, steps=80) if len(states) else initial_weights


def _log_potentials(
    forest: Forest, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials per node and the log transition probabilities per feature row."""
    scores = forest.features.times(weights).reshape(-1, NUM_STATES + 1, NUM_STATES)
    transitions = scores[:, :NUM_STATES] - log_sum_exp(scores[:, :NUM_STATES])
    evidence = forest.shares[:, None, None] * scores[forest.kinds, NUM_STATES:]
    return transitions[forest.kinds] + evidence, transitions
