"""Tests for per-task memory usage of the oversampling neighbor search on high-dimensional synthetic data."""

import tracemalloc

import numpy as np

from orderlens.operators import neighbors
from orderlens.operators.cells import LEAF, BoundingBoxTree, SplitTree


def test_cell_radius_search_does_not_copy_all_queries():
    points = np.random.default_rng(4).random((12_000, 80))
    n_dims = 80
    points[::7, 5] = np.nan
    tree = SplitTree(
        np.array([0, LEAF, LEAF]), np.array([0.5, 0.0, 0.0]), np.array([1, 3, 3])
    )
    boxes = {
        1: (np.zeros(n_dims), np.full(n_dims, 0.4)),
        2: (np.full(n_dims, 0.6), np.ones(n_dims)),
    }
    tracemalloc.start()
    try:
        queries_by_leaf = dict(
            BoundingBoxTree(tree, boxes, n_dims).within_reach(
                0, points, np.full(len(points), 5.5)
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for leaf, box in boxes.items():
        distances = np.nansum((points - points.clip(*box)) ** 2, axis=1)
        assert (
            queries_by_leaf[leaf].tolist() == np.flatnonzero(distances <= 5.5).tolist()
        )
    assert peak < points.nbytes / 4
