"""Batched Vamana (Subramanya et al., 2019): a flat proximity graph over the unit vectors of one shard.

A graph is stored as a matrix with one neighbor list per row, padded with -1. A near-duplicate of a node is attached
only to that node, its leader. Otherwise a cluster of duplicates would saturate the beam of any search that reaches it.
"""

import math

import numpy as np

from orderlens.llm.arrays import concat_ranges, run_offsets

# Prune an edge if a retained neighbor is closer to its target than the source node is, by at least this factor.
ALPHA = 1.2

_BATCH_SIZE = 128


def medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest total cosine distance to the others."""
    return int((points @ points.sum(axis=0)).argmax())


def build_graph(
    points: np.ndarray, threshold: float, degree: int, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert the points by greedy search and robust pruning; return the graph and each point's leader."""
    entry = medoid(points)
    leaders = np.arange(len(points))
    graph = np.full((len(points), degree), -1)
    pending = np.random.default_rng(0).permutation(np.delete(leaders, entry))
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _BATCH_SIZE)]
        )
        nearest, similarity = greedy_search(
            points, graph, batch, np.full((len(batch), 1), entry), beam_width
        )
        is_duplicate = similarity[:, 0] >= threshold
        leaders[batch[is_duplicate]] = nearest[is_duplicate, 0]
        leaders[batch[~is_duplicate]] = _find_batch_leaders(
            points, batch[~is_duplicate], threshold
        )
        if (is_leader := leaders[batch] == batch).any():
            batch = batch[is_leader]
            graph[batch] = robust_prune(
                points, batch, np.hstack([graph[batch], nearest[is_leader]]), degree
            )
            sources, slots = np.nonzero(graph[batch] >= 0)
            incoming = graph_from_edges(
                len(points), graph[batch][sources, slots], batch[sources]
            )
            targets = np.flatnonzero(incoming[:, 0] >= 0)
            for chunk in np.split(
                targets, range(_BATCH_SIZE, len(targets), _BATCH_SIZE)
            ):
                graph[chunk] = robust_prune(
                    points, chunk, np.hstack([graph[chunk], incoming[chunk]]), degree
                )
    return graph, leaders


def graph_from_edges(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph of the deduplicated edges from ``sources`` to ``targets``."""
    sources, targets = np.divmod(np.unique(sources * n_nodes + targets), n_nodes)
    degrees = np.diff(run_offsets(sources))
    graph = np.full((n_nodes, degrees.max(initial=1)), -1)
    graph[sources, concat_ranges(np.zeros_like(degrees), degrees)] = targets
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Keep up to ``degree`` nearest candidates per node, pruning those occluded by a retained neighbor."""
    similarity = _similarities(points, nodes, candidates)
    order = np.argsort(-similarity, axis=1)[:, : 2 * degree]
    candidates = np.take_along_axis(candidates, order, 1)
    distances = 1 - np.take_along_axis(similarity, order, 1)
    vectors = points[candidates]
    keep_mask = candidates >= 0
    not_occluded = (
        ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) > distances[:, None, :]
    )
    for rank in range(keep_mask.shape[1] - 1):
        keep_mask[:, rank + 1 :] &= (
            not_occluded[:, rank, rank + 1 :] | ~keep_mask[:, rank, None]
        )
    selected = np.argsort(~keep_mask, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(np.where(keep_mask, candidates, -1), selected, 1)


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search per query; return the top ``beam_width`` nodes and their similarities, nearest first."""
    rows = np.arange(len(queries))[:, None]
    beam = entries
    similarity = _similarities(points, queries, entries)
    is_open = np.ones(entries.shape, bool)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[rows, entries] = True
    while is_open.any():
        best = is_open.argmax(axis=1, keepdims=True)
        neighbors = graph[beam[rows, best][:, 0]]
        neighbors[seen[rows, neighbors]] = -1
        is_open[rows, best], seen[rows, neighbors] = False, True
        similarity = np.hstack([similarity, _similarities(points, queries, neighbors)])
        top_k = (
            np.argsort(-similarity, axis=1)[:, :beam_width] + rows * similarity.shape[1]
        )
        beam = np.hstack([beam, neighbors]).take(top_k)
        is_open = np.hstack([is_open, neighbors >= 0]).take(top_k)
        similarity = similarity.take(top_k)
    return beam, similarity


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    leaders: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Query every point and return a symmetric mask of candidate pairs whose similarity may reach ``threshold``.

    Each query runs a greedy search from the medoid and its own leader. It then expands breadth-first, with no result
    limit, over nodes within twice the threshold angle, since their attached near-duplicates could be in range.
    """
    n_points, entry = len(points), medoid(points)
    min_similarity = math.cos(min(2 * math.acos(threshold), math.pi)) - 1e-4
    pairs = np.zeros((n_points, n_points), bool)
    for queries in np.split(
        np.arange(n_points), range(_BATCH_SIZE, n_points, _BATCH_SIZE)
    ):
        entries = np.stack([np.full(len(queries), entry), leaders[queries]], axis=1)
        nearest, similarity = greedy_search(points, graph, queries, entries, beam_width)
        in_range = np.where(
            similarity >= min_similarity, nearest, leaders[queries, None]
        )
        pairs[queries[:, None], in_range] = True
    for query in np.flatnonzero(pairs.sum(axis=1) > 1):
        frontier = np.flatnonzero(pairs[query])
        while len(frontier):
            adjacent = np.zeros(n_points + 1, bool)
            adjacent[graph[frontier]] = True
            frontier = np.flatnonzero(adjacent[:-1] & ~pairs[query])
            frontier = frontier[points[frontier] @ points[query] >= min_similarity]
            pairs[query, frontier] = True
    pairs = pairs[:, leaders]
    return (pairs | pairs.T) & ~np.eye(n_points, dtype=bool)


def _find_batch_leaders(
    points: np.ndarray, batch: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign leaders within an insertion batch, whose points cannot yet find each other through the graph."""
    is_similar = np.tril(points[batch] @ points[batch].T >= threshold, -1)
    leaders = batch.copy()
    duplicate_idx, leader_idx = np.nonzero(is_similar & ~is_similar.any(axis=1))
    leaders[duplicate_idx] = batch[leader_idx]
    return leaders


def _similarities(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return np.where(
        candidates >= 0,
        (points.take(candidates, axis=0) @ points[nodes, :, None])[:, :, 0],
        -2,
    )
