"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word. Sum-product computes the
marginals for training, and max-product decodes the most likely labels. Edge weights can only penalize a label pair, so
repeated mentions propagate existing evidence but never create it, however often a word repeats.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

N_SWEEPS = 6
# Lower bound on edge weights; a label pair with this weight is effectively forbidden.
MIN_EDGE_WEIGHT = -24.0

_MASKED_SCORE = np.float32(-1e4)


class Edges(NamedTuple):
    """Edge list holding the two token indices and the weight multiplier of each edge."""

    firsts: np.ndarray
    seconds: np.ndarray
    strengths: np.ndarray


class TokenGraph(NamedTuple):
    """Feature indices, feature values and a mask of disallowed labels (one column per token), plus the edges."""

    features: np.ndarray
    values: np.ndarray
    blocked: np.ndarray
    chain: Edges
    skips: Edges


class Potentials(NamedTuple):
    """Unary log potentials per label and feature, and pairwise log potentials for chain and skip edges."""

    tokens: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def best_labels(potentials: Potentials, graph: TokenGraph) -> np.ndarray:
    """Return each token's label in the most likely (MAP) labeling of the graph, using max-product."""

    def max_product(
        cavity: np.ndarray, weights: np.ndarray, strengths: np.ndarray
    ) -> np.ndarray:
        max_scores = np.full_like(cavity, -np.inf)
        for scores, row in zip(cavity - cavity.max(axis=0), weights, strict=True):
            np.maximum(max_scores, scores + row[:, None] * strengths, out=max_scores)
        return max_scores

    return _propagate_beliefs(potentials, graph, max_product)[0].argmax(axis=0)


def marginals(
    potentials: Potentials, graph: TokenGraph
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the label probabilities per token and the expected label pair counts on chain and skip edges."""

    def edge_factors(weights: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        return np.exp(
            weights[:, :, None] * (strengths if (strengths != 1).any() else 1)
        )

    def sum_product(
        cavity: np.ndarray, weights: np.ndarray, strengths: np.ndarray
    ) -> np.ndarray:
        return np.log(
            np.einsum("ae,abe->be", _softmax(cavity), edge_factors(weights, strengths))
        )

    (beliefs, cavities), pair_counts = (
        _propagate_beliefs(potentials, graph, sum_product),
        [],
    )
    for weights, edges, first, second in zip(
        potentials[1:], graph[3:], cavities[0::2], cavities[1::2], strict=True
    ):
        joint = (
            _softmax(first)[:, None]
            * _softmax(second)
            * edge_factors(weights, edges.strengths)
        )
        pair_counts.append(joint @ (edges.strengths / joint.sum(axis=(0, 1))))
    return _softmax(beliefs), pair_counts


def fit(
    initial: Potentials,
    graph: TokenGraph,
    labels: np.ndarray,
    n_steps: int = 50,
    l2_penalty: float = 0.02,
) -> Potentials:
    """Maximize the likelihood of ``labels`` using RMSProp, with an L2 penalty on the feature weights.

    Edge weights initialized to 0 stay fixed.
    """
    (n_labels, n_features), weights = initial.tokens.shape, Potentials(
        *(param.astype(np.float32) for param in initial)
    )
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    observed = [
        one_hot[:, src] * strengths @ one_hot[:, dst].T
        for src, dst, strengths in graph[3:]
    ]
    squared_grads = [np.zeros_like(param) for param in weights]
    indices = graph.features.ravel()
    for step in range(n_steps):
        probs, expected = marginals(weights, graph)
        errors = np.array(
            [
                np.bincount(indices, (graph.values * row).ravel(), n_features)
                for row in one_hot - probs
            ]
        )
        grads = (
            errors - l2_penalty * weights.tokens,
            observed[0] - expected[0],
            observed[1] - expected[1],
        )
        for param, grad, squared_grad in zip(
            weights, grads, squared_grads, strict=True
        ):
            squared_grad[:] = 0.7 * squared_grad + grad**2
            param += (1 - step / n_steps) * grad / np.sqrt(squared_grad + 1)
        for edge_weights, initial_weights in zip(weights[1:], initial[1:], strict=True):
            edge_weights[:] = np.clip(edge_weights, MIN_EDGE_WEIGHT, 0) * (
                initial_weights != 0
            )
    return weights


def _propagate_beliefs(
    potentials: Potentials, graph: TokenGraph, message_fn: Callable
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run loopy belief propagation and return the token log beliefs and the cavity beliefs at both ends of each edge.

    A cavity belief is a token's belief excluding the message it received along that edge.
    """
    unary = graph.blocked * _MASKED_SCORE
    for indices, values in zip(graph.features, graph.values, strict=True):
        unary += potentials.tokens.take(indices, axis=1) * values
    # Each edge type has a forward and a backward direction, so ``i ^ 1`` is the reverse of direction ``i``.
    directions = []
    for weights, (src, dst, strengths) in zip(potentials[1:], graph[3:], strict=True):
        directions += [(src, dst, weights, strengths), (dst, src, weights.T, strengths)]
    receivers = np.concatenate([edges[1] for edges in directions])
    beliefs, messages = unary, [0] * len(directions)
    for _ in range(N_SWEEPS):
        cavities = [
            beliefs.take(edges[0], axis=1) - messages[i ^ 1]
            for i, edges in enumerate(directions)
        ]
        messages = [
            message_fn(cavity, *edges[2:])
            for cavity, edges in zip(cavities, directions, strict=True)
        ]
        beliefs = unary + np.array(
            [
                np.bincount(receivers, row, unary.shape[1])
                for row in np.hstack(messages)
            ],
            "f",
        )
    return beliefs, cavities


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    return exp_scores / exp_scores.sum(axis=0)
