"""Per-task nearest neighbor search: match one partition of a cell's queries against one block of donors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlens.operators.cells import BoundingBoxTree, split_space
from orderlens.operators.vectors import (
    group_indices_by_key,
    squared_norms,
    to_list_array,
    to_matrix,
)

# Squared distances are rounded to this many decimals so that floating-point error never breaks a tie.
DISTANCE_DIGITS = 6
_PAIRS_AT_ONCE = _VALUES_AT_ONCE = 2**17
# Number of new candidate pairs a task buffers before pruning to the top k.
_PENDING_PAIRS = 2**19

RESULT_SCHEMA = """space int, id bigint, point array<double>,
                   neighbors array<struct<distance: double, id: bigint, value: double, point: array<double>>>,
                   task bigint"""
VISIT_SCHEMA = f"{RESULT_SCHEMA}, bound double, next_cells array<int>"


class Matches(NamedTuple):
    """Parallel arrays of query index, donor index and squared distance."""

    query: np.ndarray
    donor: np.ndarray
    distance: np.ndarray


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class CellSearch(NamedTuple):
    """Search parameters for a task. ``spaces`` is sorted and defines the order of the cell tree's roots."""

    k: int
    slack: float
    divisors: np.ndarray | None
    keep_points: bool
    spaces: list[int]
    width: int
    members: np.ndarray | None = None

    def visit(self, task: pa.Table, outlook: BoundingBoxTree | None) -> pa.Table:
        """Match a task's queries to its donors. If ``outlook`` is given, also list other cells within the search radius."""
        is_query = task["is_query"].to_numpy()
        queries, donor_idx = task.filter(is_query), np.flatnonzero(~is_query)
        donor_idx = donor_idx[
            np.lexsort([task[name].to_numpy()[donor_idx] for name in ("value", "id")])
        ]
        donors = (task if self.keep_points else task.select(["id", "value"])).take(
            donor_idx
        )
        bound = queries["value"].to_numpy().copy()
        next_cells = {}
        batches = task.to_batches(max(_VALUES_AT_ONCE // self.width, 1))
        axes = (
            np.arange(self.width)
            if self.members is None
            else self._varying_axes(batches)
        )
        matrices = self._sides(batches, np.flatnonzero(is_query), donor_idx, axes)
        if self.members is None:
            matches = search_block(*matrices, bound, self.k, self.slack)
        else:
            is_member = self.members[donors["value"].to_numpy().astype(int)]
            n_sets = self.members.shape[1]
            weights = (self._divisor(0) / self.divisors).T[axes] ** 2
            matches = SetSearch(*matrices, is_member, weights, bound, self.k).run(
                self.slack
            )
            set_ids = np.tile(np.arange(n_sets, dtype=float), len(donors))
            donors = pa.table(
                {"id": donors["id"].to_numpy().repeat(n_sets), "value": set_ids}
            )
        if outlook:
            space, cell, n_blocks = (
                task[name][0].as_py() for name in ("space", "cell", "blocks")
            )
            points = to_matrix(queries["point"], self.width)
            squared_radius = _squared_search_radius(bound, self.slack)
            next_cells = dict(
                outlook.within_reach(
                    self.root(space), points, squared_radius, self._divisor(space)
                )
            )
            if n_blocks == 1:
                next_cells.pop(cell, None)
            else:
                # One block of a multi-block cell only gives an upper bound; the full cell is searched with the other cells.
                next_cells[cell], matches = np.arange(len(queries)), NO_MATCHES
        return self._report(queries, donors, matches, bound, next_cells)

    def coordinates(
        self, space: pa.Array | pa.ChunkedArray, point: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        """Return the scaled coordinates used to compute distances."""
        return to_matrix(point, self.width) / self._divisor(space.to_numpy())

    def root(self, space: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.spaces, space)

    def _varying_axes(self, batches: list[pa.RecordBatch]) -> np.ndarray:
        """Return the task's non-constant axes, or axis 0 if none vary. Most indicator features are constant within a cell."""
        first_point = next(
            to_matrix(batch["point"])[0] for batch in batches if len(batch)
        )
        is_varying = np.any(
            [
                (to_matrix(batch["point"], self.width) != first_point).any(axis=0)
                for batch in batches
            ],
            axis=0,
        )
        return np.flatnonzero(is_varying) if is_varying.any() else np.arange(1)

    def _sides(
        self,
        batches: list[pa.RecordBatch],
        query_idx: np.ndarray,
        donor_idx: np.ndarray,
        axes: np.ndarray,
    ) -> list[np.ndarray]:
        """Build the query and donor coordinate matrices, batch by batch so that only one copy is made."""
        positions = np.argsort(np.concatenate([query_idx, donor_idx]))
        points = np.empty((len(positions), len(axes)))
        for batch in batches:
            batch_positions, positions = np.split(positions, [len(batch)])
            points[batch_positions] = self.coordinates(batch["space"], batch["point"])[
                :, axes
            ]
        return np.split(points, [len(query_idx)])

    def _divisor(self, space: np.ndarray | int) -> np.ndarray | float:
        if self.members is not None:
            # The largest divisor per axis gives a lower bound on the distance in every set.
            return self.divisors.max(axis=0)
        return 1.0 if self.divisors is None else self.divisors[space]

    def _report(
        self,
        queries: pa.Table,
        donors: pa.Table,
        matches: Matches,
        bound: np.ndarray,
        next_cells: dict,
    ) -> pa.Table:
        """Build one output row per query. Points are included only if the result or a later cell search needs them."""
        query_idx = np.concatenate([np.empty(0, np.int64), *next_cells.values()])
        cells = np.repeat(
            np.array(list(next_cells), np.int32),
            [len(query_rows) for query_rows in next_cells.values()],
        )
        query_order = np.argsort(query_idx, kind="stable")
        needs_point = (
            np.bincount(query_idx, minlength=len(queries)) > 0
        ) | self.keep_points

        matched_donors = donors.take(matches.donor)
        point_type = pa.list_(pa.float64())
        points = (
            matched_donors["point"].cast(point_type)
            if self.keep_points
            else pa.nulls(len(matched_donors), point_type)
        )
        fields = pa.table(
            {
                "distance": matches.distance,
                "id": matched_donors["id"],
                "value": matched_donors["value"],
                "point": points,
            }
        )
        neighbors = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in fields.columns], fields.column_names
        )
        return pa.table(
            {
                "space": queries["space"],
                "id": queries["id"],
                "point": queries["point"]
                .cast(point_type)
                .take(pa.array(np.arange(len(queries)), mask=~needs_point)),
                "neighbors": to_list_array(neighbors, matches.query, len(queries)),
                "task": queries["task"],
                "bound": bound,
                "next_cells": to_list_array(
                    cells[query_order], query_idx[query_order], len(queries)
                ),
            }
        )


def _squared_search_radius(bound: np.ndarray, slack: float) -> np.ndarray:
    """Return the squared radius for pruning bounding boxes, with a tolerance for donors that tie after rounding."""
    return bound * (1 + 1e-12) / (1 + slack) ** 2 + 10.0**-DISTANCE_DIGITS


def search_block(
    queries: np.ndarray, donors: np.ndarray, bound: np.ndarray, k: int, slack: float
) -> Matches:
    """Find each query's ``k`` nearest donors within ``bound``, which is tightened in place. Ties go to the lower donor index.

    Mirrors the join's two passes on small leaves: search the query's own leaf, then the leaves within its search radius.
    """
    if not len(queries) or not len(donors):
        return NO_MATCHES
    width = donors.shape[1]
    tree = split_space(
        donors, [np.arange(len(donors))], leaf_size=256 if width <= 8 else 1024
    )
    leaves = group_indices_by_key(tree.descend(donors))
    query_leaf = tree.descend(queries)
    leaf_boxes = {
        leaf: (donors[rows].min(axis=0), donors[rows].max(axis=0))
        for leaf, rows in leaves.items()
    }

    def search_leaf(leaf: int, query_rows: np.ndarray) -> Iterator[Matches]:
        members = leaves[leaf]
        chunk_size = max(_PAIRS_AT_ONCE // len(leaves[leaf]), 1)
        for chunk in (
            query_rows[start : start + chunk_size]
            for start in range(0, len(query_rows), chunk_size)
        ):
            query_idx, donor_idx, distance = _find_nearest(
                queries[chunk], donors[members], bound[chunk], k
            )
            yield Matches(chunk[query_idx], members[donor_idx], distance)

    def prune_and_update_bounds(candidates: Iterable[Matches]) -> Matches:
        top_k = _keep_best(candidates, k)
        counts = np.bincount(top_k.query, minlength=len(queries))
        bound[counts == k] = top_k.distance[np.cumsum(counts)[counts == k] - 1]
        return top_k

    results = [
        prune_and_update_bounds(
            matches
            for leaf, query_rows in group_indices_by_key(query_leaf).items()
            for matches in search_leaf(leaf, query_rows)
        )
    ]
    n_pending = 0
    for leaf, query_rows in BoundingBoxTree(tree, leaf_boxes, width).within_reach(
        0, queries, _squared_search_radius(bound, slack)
    ):
        for matches in search_leaf(leaf, query_rows[query_leaf[query_rows] != leaf]):
            results.append(matches)
            n_pending += len(matches.query)
        if n_pending > _PENDING_PAIRS:
            results = [prune_and_update_bounds(results)]
            n_pending = 0
    return prune_and_update_bounds(results)


def _find_nearest(
    queries: np.ndarray, donors: np.ndarray, bound: np.ndarray, k: int
) -> Matches:
    """Select candidates with one matrix product, allowing for floating-point error, then rank them by exact distance."""
    center = donors.mean(axis=0)
    centered_queries = queries - center
    centered_donors = donors - center
    query_norms = squared_norms(centered_queries)
    donor_norms = squared_norms(centered_donors)
    approx_dist = (-2 * centered_queries) @ centered_donors.T
    approx_dist += donor_norms
    tolerance = 1e-12 * (query_norms + donor_norms.max()) + 2 * 10.0**-DISTANCE_DIGITS
    is_candidate = approx_dist <= (bound - query_norms + tolerance)[:, None]
    overflow_rows = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
    if overflow_rows.size:
        kth_dist = np.partition(approx_dist[overflow_rows], k - 1, axis=1)[:, k - 1]
        is_candidate[overflow_rows] = (
            approx_dist[overflow_rows] <= (kth_dist + tolerance[overflow_rows])[:, None]
        )
    query_idx, donor_idx = np.divmod(np.flatnonzero(is_candidate), len(donors))
    distance = squared_norms(queries[query_idx] - donors[donor_idx]).round(
        DISTANCE_DIGITS
    )
    within_bound = distance <= bound[query_idx]
    return _keep_best(
        [
            Matches(
                query_idx[within_bound], donor_idx[within_bound], distance[within_bound]
            )
        ],
        k,
    )


class SetSearch(NamedTuple):
    """Variant of ``search_block`` for overlapping donor sets, each with its own per-axis ``weights`` of at least 1.

    Candidate pairs are selected once for all sets by unweighted distance. Each query's ``bound`` applies to all sets.
    """

    queries: np.ndarray
    donors: np.ndarray
    is_member: np.ndarray
    weights: np.ndarray
    bound: np.ndarray
    k: int

    def run(self, slack: float) -> Matches:
        """Return the matches sorted by query and set. Donor indices refer to the flattened ``is_member`` matrix."""
        queries, donors = self.queries, self.donors
        if not len(queries) or not len(donors):
            return NO_MATCHES
        tree = split_space(
            donors, [np.arange(len(donors))], leaf_size=512, isolate=True
        )
        leaves = group_indices_by_key(tree.descend(donors))
        query_leaf = np.where(self.bound < np.inf, -1, tree.descend(queries))
        leaf_boxes = {
            leaf: (donors[rows].min(axis=0), donors[rows].max(axis=0))
            for leaf, rows in leaves.items()
        }

        pairs, n_pending = [np.empty(0, np.int64)], 0
        pairs += [
            self._shortlist(query_rows, leaves[leaf])
            for leaf, query_rows in group_indices_by_key(query_leaf).items()
            if leaf >= 0
        ]
        squared_radius = _squared_search_radius(self.bound, slack)
        for leaf, query_rows in BoundingBoxTree(
            tree, leaf_boxes, donors.shape[1]
        ).within_reach(0, queries, squared_radius):
            pairs.append(
                self._shortlist(
                    query_rows[query_leaf[query_rows] != leaf], leaves[leaf]
                )
            )
            if (n_pending := n_pending + len(pairs[-1])) > _PENDING_PAIRS:
                top_k = self._settle(pairs)
                pairs = [
                    np.unique(
                        top_k.query * len(donors) + top_k.donor // self.weights.shape[1]
                    )
                ]
                n_pending = 0
            squared_radius[query_rows] = _squared_search_radius(
                self.bound[query_rows], slack
            )
        return self._settle(pairs)

    def _shortlist(self, query_rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return candidate pairs encoded as integers. If a query has many, probe the nearest few to tighten its bound."""
        center = self.donors[members].mean(axis=0)
        n_probed = self.k * min(self.weights.shape[1], 2) + 1
        donors = self.donors[members] - center
        pairs = [np.empty(0, np.int64)]
        donor_norms = squared_norms(donors)
        chunk_size = _PAIRS_AT_ONCE // max(len(members), n_probed * len(center)) + 1
        for chunk in (
            query_rows[start : start + chunk_size]
            for start in range(0, len(query_rows), chunk_size)
        ):
            queries = self.queries[chunk] - center
            approx_dist = (-2 * queries) @ donors.T
            query_norms = squared_norms(queries)
            approx_dist += donor_norms
            offset = (
                1e-12 * (query_norms + donor_norms.max())
                + 2 * 10.0**-DISTANCE_DIGITS
                - query_norms
            )
            is_candidate = approx_dist <= (self.bound[chunk] + offset)[:, None]
            if (
                overflow_rows := np.flatnonzero(
                    np.count_nonzero(is_candidate, axis=1) > n_probed
                )
            ).size:
                probe_rows = chunk[overflow_rows]
                approx_dist = approx_dist[overflow_rows]
                nearest = members[
                    np.argpartition(approx_dist, n_probed - 1, axis=1)[:, :n_probed]
                ]
                distances = self._measure(
                    probe_rows.repeat(n_probed), nearest.ravel()
                ).reshape(len(probe_rows), n_probed, -1)
                kth_dist = np.minimum(
                    np.sort(distances, axis=1)[:, self.k - 1],
                    self.bound[probe_rows, None],
                )
                self.bound[probe_rows] = kth_dist.max(axis=1)
                # A set's weights add at least as much to each donor's distance as to the distance to the leaf's box.
                box_deltas = queries[overflow_rows] - queries[overflow_rows].clip(
                    donors.min(axis=0), donors.max(axis=0)
                )
                limits = (
                    kth_dist * (1 + 1e-12) - box_deltas**2 @ (self.weights - 1)
                ).max(axis=1)
                is_candidate[overflow_rows] = (
                    approx_dist <= (limits + offset[overflow_rows])[:, None]
                )
            query_idx, donor_idx = np.divmod(np.flatnonzero(is_candidate), len(members))
            pairs.append(chunk[query_idx] * len(self.donors) + members[donor_idx])
        return np.concatenate(pairs)

    def _measure(self, query_idx: np.ndarray, donor_idx: np.ndarray) -> np.ndarray:
        """Compute each pair's weighted squared distance per set, or infinity where the donor is not in the set."""
        distances = np.empty((len(query_idx), self.weights.shape[1]))
        chunk_size = _PAIRS_AT_ONCE // 8 // len(self.weights) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            distances[chunk] = (
                np.square(
                    self.queries[query_idx[chunk]] - self.donors[donor_idx[chunk]]
                )
                @ self.weights
            )
        np.copyto(distances, np.inf, where=~self.is_member[donor_idx])
        return distances.round(DISTANCE_DIGITS, out=distances)

    def _settle(self, pairs: list[np.ndarray]) -> Matches:
        """Return the top ``k`` matches per query and set, ranked by distance then donor index, and tighten ``bound``."""
        query_idx, donor_idx = np.divmod(
            np.sort(np.concatenate(pairs)), len(self.donors)
        )
        results = []
        kth_dist = np.full((self.weights.shape[1], len(self.queries)), np.inf)
        for set_id, distance in enumerate(self._measure(query_idx, donor_idx).T):
            pair_idx = np.flatnonzero(
                (distance <= self.bound[query_idx]) & (distance < np.inf)
            )
            # Complex numbers sort by real part, then imaginary part, which is faster than a two-key sort.
            pair_idx = pair_idx[
                np.argsort(query_idx[pair_idx] + 1j * distance[pair_idx], kind="stable")
            ]
            counts = np.bincount(query_idx[pair_idx])
            ranks = np.arange(len(pair_idx)) - np.repeat(
                np.cumsum(counts) - counts, counts
            )
            top_k_idx = pair_idx[ranks < self.k]
            kth_idx = pair_idx[ranks == self.k - 1]
            kth_dist[set_id, query_idx[kth_idx]] = distance[kth_idx]
            results.append(
                Matches(
                    query_idx[top_k_idx],
                    donor_idx[top_k_idx] * len(kth_dist) + set_id,
                    distance[top_k_idx],
                )
            )
        np.minimum(self.bound, kth_dist.max(axis=0), out=self.bound)
        query_order = np.argsort(
            np.concatenate([matches.query for matches in results]), kind="stable"
        )
        return Matches(
            *(
                np.concatenate(parts)[query_order]
                for parts in zip(*results, strict=True)
            )
        )


def _keep_best(candidates: Iterable[Matches], k: int) -> Matches:
    """Return the top ``k`` matches per query, sorted by query, distance and donor index."""
    query_idx, donor_idx, distance = map(
        np.concatenate, zip(NO_MATCHES, *candidates, strict=True)
    )
    order = np.lexsort((donor_idx, distance, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return Matches(query_idx[order], donor_idx[order], distance[order])
