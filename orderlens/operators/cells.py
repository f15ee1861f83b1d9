"""K-d trees that partition a vector space into cells, so that nearby points are assigned to the same task."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1
_POINTS_PER_CUT = 512
_MISSING_RATE_STEP = 0.05
_VALUES_PER_TEST = 2**15


class SplitTree(NamedTuple):
    """One or more binary trees stored in flat arrays, roots first. Points above ``cut`` are routed to ``child + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    def descend(
        self, points: np.ndarray, start_nodes: np.ndarray | int = 0
    ) -> np.ndarray:
        """Route each point to a leaf from its entry in ``start_nodes``, whose last dimension indexes the points."""
        start_nodes, offsets = np.broadcast_arrays(
            start_nodes, np.arange(len(points)) * points.shape[1]
        )
        leaves = start_nodes.astype(np.int64).ravel()
        values = points.ravel()
        active_idx = np.arange(leaves.size)
        nodes = leaves
        offsets = offsets.ravel()
        while active_idx.size:
            axis = self.axis[nodes]
            internal_idx = np.flatnonzero(axis != LEAF)
            active_idx = active_idx[internal_idx]
            nodes = nodes[internal_idx]
            offsets = offsets[internal_idx]
            leaves[active_idx] = nodes = self.child[nodes] + (
                values[offsets + axis[internal_idx]] > self.cut[nodes]
            )
        return leaves.reshape(start_nodes.shape)

    def grafted(self, subtrees: Mapping[int, "SplitTree"]) -> "SplitTree":
        """Return a copy with each given leaf replaced by its subtree's root and the remaining subtree nodes appended."""
        nodes = list(zip(*self, strict=True))
        for leaf, subtree in sorted(subtrees.items()):
            nodes[leaf], *descendants = zip(
                subtree.axis, subtree.cut, subtree.child + len(nodes) - 1, strict=True
            )
            nodes += descendants
        return SplitTree(*map(np.array, zip(*nodes, strict=True)))


def split_space(
    points: np.ndarray,
    root_rows: Sequence[np.ndarray],
    leaf_size: int,
    query_missing_rates: np.ndarray | float = 0.0,
    isolate: bool = False,
    first_cuts: Sequence[tuple[int, float]] = (),
) -> SplitTree:
    """Build one tree per array of row indices, splitting until no splittable leaf has more than ``leaf_size`` points.

    Missing values (NaN) go to the lower side. ``query_missing_rates`` is the fraction of later queries missing each axis.
    With ``isolate``, small groups of outliers, such as the points of a rare category, get their own leaves.
    The (axis, cut) pairs in ``first_cuts`` are applied to each root first, each to the larger side of the previous split.
    """
    pending = deque((rows, iter(first_cuts)) for rows in root_rows)
    nodes = []
    while pending:
        next_node, (rows, preset_cuts) = len(nodes) + len(pending), pending.popleft()
        valid_cuts = (
            preset
            for preset in preset_cuts
            if 0 < np.count_nonzero(points[rows, preset[0]] > preset[1]) < len(rows)
        )
        axis, cut = next(valid_cuts, (LEAF, 0.0))
        if axis == LEAF and len(rows) > leaf_size:
            sample_rows = rows[:: 1 + len(rows) // _POINTS_PER_CUT]
            axis, cut = _find_best_cut(
                points[sample_rows], query_missing_rates, isolate
            )
        nodes.append((axis, cut, next_node))
        if axis != LEAF:
            is_above = points[rows, axis] > cut
            sides = rows[~is_above], rows[is_above]
            pending += [
                (side, preset_cuts if side is max(sides, key=len) else ())
                for side in sides
            ]
    return SplitTree(*map(np.array, zip(*nodes, strict=True)))


def _find_best_cut(
    points: np.ndarray, query_missing_rates: np.ndarray | float, isolate: bool
) -> tuple[int, float]:
    """Find the split that explains the most variance along its axis with at least 10% of the points on each side.

    A split only separates rows that have a value on its axis, so axes with the lowest missing rates take priority.
    """
    is_missing = np.isnan(points)
    sorted_values = np.sort(
        (
            np.where(is_missing, np.fmin.reduce(points, axis=0), points)
            if is_missing.any()
            else points
        ),
        axis=0,
    )
    n_below = np.arange(1, len(points))[:, None]
    n_above = len(points) - n_below
    explained_variance = np.cumsum(sorted_values - sorted_values.mean(axis=0), axis=0)[
        :-1
    ] ** 2 / (n_below * n_above)
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(n_below, n_above) >= len(points) // 10
    )
    if isolate:
        is_valid |= (
            np.diff(sorted_values, axis=0) ** 2 > sorted_values.var(axis=0).sum()
        )
    if not is_valid.any():
        return LEAF, 0.0
    missing_rates = is_missing.mean(axis=0) + query_missing_rates
    is_valid &= (
        missing_rates <= missing_rates[is_valid.any(axis=0)].min() + _MISSING_RATE_STEP
    )
    split_idx, axis = np.unravel_index(
        np.where(is_valid, explained_variance, -1.0).argmax(), is_valid.shape
    )
    return int(axis), float(
        midpoint(sorted_values[split_idx, axis], sorted_values[split_idx + 1, axis])
    )


def midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values, strictly below ``high`` even when they are adjacent floats."""
    middle = low / 2 + high / 2
    return np.where(middle < high, middle, low)


class BoundingBoxTree:
    """A split tree that stores the bounding box of the points under each node."""

    def __init__(
        self,
        tree: SplitTree,
        leaf_boxes: Mapping[int, tuple[np.ndarray, np.ndarray]],
        width: int,
    ):
        self.tree = tree
        self.low, self.high = np.zeros((2, len(tree.axis), width))
        for node in reversed(range(len(tree.axis))):
            if tree.axis[node] == LEAF:
                self.low[node], self.high[node] = leaf_boxes[node]
            else:
                children = slice(tree.child[node], tree.child[node] + 2)
                self.low[node], self.high[node] = self.low[children].min(
                    axis=0
                ), self.high[children].max(axis=0)

    def within_reach(
        self,
        root: int,
        points: np.ndarray,
        squared_radius: np.ndarray,
        divisor: np.ndarray | float = 1.0,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points whose squared distance to its box is at most ``squared_radius``.

        Distances are computed after dividing each axis by its ``divisor``. Missing coordinates contribute zero.
        """
        pending = [(root, np.arange(len(points)), True)]
        weights = np.ones(points.shape[1]) / divisor**2
        has_missing = np.isnan(points).any()
        chunk_size = _VALUES_PER_TEST // max(points.shape[1], 1) + 1

        def filter_within_radius(
            rows: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            box_deltas = points[rows]
            box_deltas -= np.minimum(np.maximum(box_deltas, low), high)
            if has_missing:
                box_deltas[np.isnan(box_deltas)] = 0.0
            return rows[
                np.square(box_deltas, out=box_deltas) @ weights <= squared_radius[rows]
            ]

        while pending:
            node, rows, has_shrunk = pending.pop()
            axis, low, high = self.tree.axis[node], self.low[node], self.high[node]
            # A box nearly identical to its parent's prunes too few points to justify checking every axis.
            if rows.size and (has_shrunk or axis == LEAF):
                rows = np.concatenate(
                    [
                        filter_within_radius(
                            rows[start : start + chunk_size], low, high
                        )
                        for start in range(0, len(rows), chunk_size)
                    ]
                )
            if rows.size and axis == LEAF:
                yield node, rows
            elif rows.size:
                values = points[rows, axis]
                limits = squared_radius[rows]
                for child in (self.tree.child[node], self.tree.child[node] + 1):
                    axis_deltas = values - values.clip(
                        self.low[child, axis], self.high[child, axis]
                    )
                    n_shrunk = np.count_nonzero(
                        (self.low[child] != low) | (self.high[child] != high)
                    )
                    pending.append(
                        (
                            child,
                            rows[~(axis_deltas**2 * weights[axis] > limits)],
                            n_shrunk > len(low) // 16,
                        )
                    )
