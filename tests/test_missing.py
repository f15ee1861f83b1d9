"""Tests for missing-value strategies and their selection by missing rate."""

import math

import numpy as np
import pytest

from orderlens.operators import neighbor_fill
from orderlens.operators.neighbor_fill import (
    estimate_from_complete_rows,
    fill_from_neighbors,
)
from tests.support import assert_same_rows, reference_knn_impute, values


def values_with_nulls(n_nulls: int, n_rows: int = 100) -> list[float | None]:
    return [None] * n_nulls + [float(i) for i in range(n_nulls + 1, n_rows + 1)]


def test_knn_imputes_from_observed_values_and_falls_back_to_mean(table):
    complete_rows = [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (10.0, 100.0)]
    df = table(
        "x double, y double",
        [*complete_rows, (2.5, None), (math.nan, 12.0), (None, None)],
    )
    imputed_df = fill_from_neighbors(df, ["x", "y"], n_donors=2)
    assert_same_rows(
        imputed_df.collect(),
        [*complete_rows, (2.5, 25.0), (1.5, 12.0), (18.5 / 5, 172.0 / 5)],
    )


@pytest.mark.parametrize(
    ("gappy", "min_receivers"),
    [(12, 1), (4, 30)],
    ids=["any pattern", "common patterns"],
)
def test_knn_imputation_matches_reference_on_twelve_columns(
    table, monkeypatch, gappy, min_receivers
):
    rng = np.random.default_rng(0)
    columns = [f"x{i}" for i in range(12)]
    matrix = rng.integers(0, 4, (500, 12)).astype(float)
    matrix[:, :gappy][rng.random((500, gappy)) < 0.3] = np.nan
    monkeypatch.setattr(neighbor_fill, "MIN_RECEIVERS", min_receivers)
    imputed_df = fill_from_neighbors(
        table(", ".join(f"{name} double" for name in columns), matrix.tolist()), columns
    )
    assert_same_rows(imputed_df.collect(), reference_knn_impute(matrix).tolist())


@pytest.mark.parametrize(
    "min_receivers", [1, 100], ids=["common patterns", "rare patterns"]
)
def test_knn_handles_duplicate_donors_all_null_rows_and_signed_zeros(
    table, monkeypatch, min_receivers
):
    monkeypatch.setattr(neighbor_fill, "MIN_RECEIVERS", min_receivers)
    schema = "`net.price` double, id double"
    columns = ["net.price", "id"]
    complete_rows = [(1.0, 10.0)] * 3 + [(2.0, 20.0)] * 9
    df = table(
        schema, [*complete_rows, *[(0.0, None), (-0.0, math.nan), (None, None)] * 7]
    )
    expected = [*complete_rows, *[(0.0, 14.0)] * 14, *[(21 / 26, 17.5)] * 7]
    assert_same_rows(fill_from_neighbors(df, columns).collect(), expected)
    assert_same_rows(
        fill_from_neighbors(table(schema, complete_rows), columns).collect(),
        complete_rows,
    )
    assert fill_from_neighbors(table(schema, []), columns).collect() == []


def test_distances_are_compared_at_configured_precision(table):
    df = table("x double, y double", [(0.0001, 20.0), (0.0005, 10.0), (0.0, None)])
    for digits, expected in ((6, 10.0), (9, 20.0)):
        assert (0.0, expected) in fill_from_neighbors(
            df, ["x", "y"], n_donors=1, digits=digits
        ).collect()


def test_only_observed_column_is_mean_imputed_and_all_null_column_stays_null(table):
    df = table("x double, y double", [(1.0, None), (3.0, None), (None, None)])
    assert sorted(fill_from_neighbors(df, ["x", "y"]).collect()) == [
        (1.0, None),
        (2.0, None),
        (3.0, None),
    ]


def test_returns_no_donors_without_complete_rows(table):
    df = table(
        "row_id bigint, price double, size double", [(1, 4.0, None), (2, None, 1.0)]
    )
    assert estimate_from_complete_rows(df, "price", ["size"]).collect() == [
        (2, 4.0, [])
    ]


def test_donor_distance_ties_are_broken_by_row_id(table):
    rows = [(9, 90.0, 1.0), (3, 30.0, 3.0), (5, 50.0, 1.0), (7, None, 2.0)]
    estimates_df = estimate_from_complete_rows(
        table("row_id bigint, price double, size double", rows), "price", ["size"], 2
    )
    assert values(estimates_df, "donor_row_ids") == [[3, 5]]
