"""Tests for the k-nearest-neighbor join against a brute-force search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from orderlens.operators import cell_search, neighbors
from orderlens.operators.cell_search import search_block
from orderlens.operators.neighbors import (
    APPROXIMATE_SLACK,
    SearchLimits,
    NeighborSearch,
)
from orderlens.operators.vectors import from_matrix
from tests.support import squared_distances

K = 4
SCHEMA = "space int, id bigint, value double, point array<double>"
MANY_CELLS_LIMITS = SearchLimits(cell_donors=20)
# Produces a few cells that each exceed the per-task size and query limits.
SPLIT_CELLS_LIMITS = SearchLimits(
    cell_donors=20, cells=3, task_values=200, task_queries=50
)
# Requires more cells than a single collected sample can define, forcing a re-split.
RESPLIT_LIMITS = SearchLimits(cell_donors=40, task_values=1_200)


@pytest.fixture(scope="module")
def points():
    """Return random points, grid points with tied distances, an extreme outlier, and one third identical points."""
    rng = np.random.default_rng(3)
    parts = [
        rng.normal(size=(250, 3)),
        rng.integers(3, size=(149, 3)),
        [[1e6, 0, 0]],
        np.full((200, 3), 0.5),
    ]
    return rng.permutation(np.vstack(parts))


def points_to_rows(points, space=0):
    return [
        (space, point_id, float(point_id), point)
        for point_id, point in enumerate(points.tolist())
    ]


def get_nearest_ids(distances):
    return np.argsort(distances.round(6), axis=1, kind="stable")[:, :K].tolist()


@pytest.mark.parametrize(
    "limits",
    [SearchLimits(), MANY_CELLS_LIMITS, SPLIT_CELLS_LIMITS, RESPLIT_LIMITS],
    ids=["one cell", "many cells", "split cells", "cut again"],
)
def test_nearest_others_is_exact_in_each_space(table, points, limits):
    divisors = np.array([[1.0, 1.0, 1.0], [9.0, 9.0, 9.0], [0.1, 1.0, 5.0]])
    df = (
        table(SCHEMA, points_to_rows(points, 0) + points_to_rows(points[:300], 2))
        .drop("value")
        .repartition(3)
    )
    result = (
        NeighborSearch(K, divisors=divisors, keep_points=True, limits=limits)
        .nearest_others(df)
        .collect()
    )
    for space, space_points in ((0, points), (2, points[:300])):
        distances = squared_distances(
            space_points / divisors[space], space_points / divisors[space]
        )
        np.fill_diagonal(distances, np.inf)
        rows = sorted(row for row in result if row.space == space)
        assert [
            [neighbor.id for neighbor in row.neighbors] for row in rows
        ] == get_nearest_ids(distances)
        assert [row.point for row in rows] == space_points.tolist()
        assert all(
            neighbor.point == space_points[neighbor.id].tolist()
            for row in rows
            for neighbor in row.neighbors
        )


@pytest.mark.parametrize(
    "limits", [MANY_CELLS_LIMITS, SPLIT_CELLS_LIMITS], ids=["many cells", "split cells"]
)
def test_nearest_others_by_set_is_exact_for_overlapping_sets(table, points, limits):
    divisors = np.array([[1.0, 1.0, 1.0], [9.0, 2.0, 9.0], [0.1, 1.0, 5.0]])
    folds = np.arange(len(points)) // 300
    membership = np.array([[True, False, True], [True, True, False]])
    df = table(
        SCHEMA,
        [
            (0, point_id, float(folds[point_id]), point)
            for point_id, point in enumerate(points.tolist())
        ],
    )
    result = (
        NeighborSearch(K, divisors=divisors, limits=limits, members=membership)
        .nearest_others_by_set(df)
        .collect()
    )
    for set_no, divisor in enumerate(divisors):
        distances = np.where(
            membership[folds, set_no],
            squared_distances(points / divisor, points / divisor),
            np.inf,
        )
        np.fill_diagonal(distances, np.inf)
        assert [
            row.ids for row in sorted(result) if row.set_no == set_no
        ] == get_nearest_ids(distances)


def test_block_search_prunes_candidates_incrementally(monkeypatch):
    rng = np.random.default_rng(7)
    candidate_counts = []
    original_keep_best = cell_search._keep_best
    queries = rng.normal(size=(20, 30))
    donors = rng.normal(size=(20_000, 30))

    def spy_keep_best(candidates, k):
        candidates = list(candidates)
        candidate_counts.append(sum(len(matches.query) for matches in candidates))
        return original_keep_best(candidates, k)

    monkeypatch.setattr(cell_search, "_keep_best", spy_keep_best)
    monkeypatch.setattr(cell_search, "_PENDING_PAIRS", 50, raising=False)
    matches = search_block(queries, donors, np.full(len(queries), np.inf), K, slack=0.0)
    assert matches.donor.reshape(-1, K).tolist() == get_nearest_ids(
        squared_distances(queries, donors)
    )
    assert max(candidate_counts) <= 50 + 2 * K * len(queries)


def test_set_search_prunes_candidates_incrementally(monkeypatch):
    rng = np.random.default_rng(8)
    candidate_counts = []
    original_settle = cell_search.SetSearch._settle
    queries = rng.normal(size=(20, 30))
    donors = rng.normal(size=(20_000, 30))

    def spy_settle(search, pairs):
        candidate_counts.append(sum(map(len, pairs)))
        return original_settle(search, pairs)

    monkeypatch.setattr(cell_search.SetSearch, "_settle", spy_settle)
    monkeypatch.setattr(cell_search, "_PENDING_PAIRS", 50)
    membership = np.ones((len(donors), 1), bool)
    bounds = np.full(len(queries), np.inf)
    matches = cell_search.SetSearch(
        queries, donors, membership, np.ones((30, 1)), bounds, K
    ).run(slack=0.0)
    assert matches.donor.reshape(-1, K).tolist() == get_nearest_ids(
        squared_distances(queries, donors)
    )
    assert max(candidate_counts) <= 50 + 2 * (K + 1) * len(queries)


def test_set_search_copies_only_dimensions_that_vary_within_task():
    points = np.ones((20_000, 100))
    row_ids = np.arange(20_000)
    n_queries = 20
    points[:, [3, 40, 99]] = np.random.default_rng(2).normal(size=(len(points), 3))
    # This dimension is constant within the donors and within the queries, but differs between the two groups.
    points[:n_queries, 7] = 3.0
    keys = dict.fromkeys(("space", "task"), np.zeros(len(row_ids), int))
    is_query = row_ids < n_queries
    values = {
        "id": row_ids,
        "is_query": is_query,
        "value": np.where(is_query, np.inf, 0.0),
        "point": from_matrix(points),
    }
    search = cell_search.CellSearch(
        K, 0.0, np.ones((1, 100)), False, [0], 100, members=np.ones((1, 1), bool)
    )
    task_table = pa.table(keys | values)
    tracemalloc.start()
    try:
        result, (_, peak) = (
            search.visit(task_table, None)["neighbors"].to_pylist(),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    distances = squared_distances(*np.split(points[:, [3, 7, 40, 99]], [n_queries]))
    assert [
        [neighbor["id"] - n_queries for neighbor in matches] for matches in result
    ] == get_nearest_ids(distances)
    assert [matches[0]["distance"] for matches in result] == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )
    assert peak < points.nbytes / 2


def test_cells_stay_small_when_sample_size_is_limited(table, monkeypatch):
    donor_counts = []
    original_measure_cells = neighbors._CellJoin._measure_cells

    def spy_measure_cells(*args):
        loads, boxes = original_measure_cells(*args)
        donor_counts.extend(load.donors for load in loads.values())
        return loads, boxes

    monkeypatch.setattr(neighbors._CellJoin, "_measure_cells", spy_measure_cells)
    points_df = table(
        SCHEMA, points_to_rows(np.random.default_rng(4).normal(size=(3_000, 3)))
    )
    assert (
        NeighborSearch(K, limits=RESPLIT_LIMITS)
        .nearest(points_df.filter("id < 5"), points_df)
        .count()
        == 5
    )
    assert (
        sum(donor_counts) == 3_000
        and np.mean(donor_counts) <= RESPLIT_LIMITS.cell_donors
    )


def test_nearest_returns_all_donors_if_fewer_than_k_and_omits_unmatched_queries(
    table, points
):
    queries_df = table(
        SCHEMA,
        points_to_rows(points[:50] + 0.1, 0)
        + points_to_rows(points[:2], 1)
        + points_to_rows(points[:2], 2),
    )
    donors_df = table(SCHEMA, points_to_rows(points, 0) + points_to_rows(points[:2], 1))
    result = sorted(
        NeighborSearch(K, limits=MANY_CELLS_LIMITS)
        .nearest(queries_df, donors_df)
        .collect()
    )
    assert [(row.space, len(row.neighbors)) for row in result] == [(0, K)] * 50 + [
        (1, 2)
    ] * 2
    values = [[donor.value for donor in row.neighbors] for row in result[:50]]
    assert values == get_nearest_ids(squared_distances(points[:50] + 0.1, points))


def test_approximate_search_meets_distance_and_recall_bounds(table):
    points = np.random.default_rng(5).normal(size=(1_000, 6))
    search = NeighborSearch(K, APPROXIMATE_SLACK, limits=MANY_CELLS_LIMITS)
    result = sorted(
        search.nearest_others(
            table(SCHEMA, points_to_rows(points)).drop("value")
        ).collect()
    )
    approx_distances = np.array(
        [[neighbor.distance for neighbor in row.neighbors] for row in result]
    )
    exact_distances = np.sort(squared_distances(points, points), axis=1)[
        :, 1 : K + 1
    ].round(6)
    assert (
        approx_distances <= exact_distances * (1 + APPROXIMATE_SLACK) ** 2 + 1e-6
    ).all()
    assert (approx_distances <= exact_distances[:, -1:]).mean() >= 0.9


@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(
    arrays(np.float64, (5, 2), elements=st.floats(-1e4, 1e4)),
    st.integers(1, 900),
    st.sampled_from([1e-4, 1.0, 1e3]),
)
def test_block_search_matches_brute_force(queries, n_donors, spacing):
    donors = np.random.default_rng(n_donors).integers(-20, 20, (n_donors, 2)) * spacing
    matches = search_block(queries, donors, np.full(len(queries), np.inf), K, slack=0.0)
    assert matches.donor.reshape(len(queries), -1).tolist() == get_nearest_ids(
        squared_distances(queries, donors)
    )
