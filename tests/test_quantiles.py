"""Tests for exact quantiles, using NumPy as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlens.operators.quantiles import column_quantiles, order_statistics

PROBABILITIES = (0.0, 0.25, 0.5, 0.95, 1.0)


def test_quantiles_are_exact_for_edge_case_distributions(table):
    rng, n = np.random.default_rng(0), 3_001
    columns = {
        "signed": rng.normal(size=n),
        "crowded": 1e9 + rng.random(n) * 1e-3,
        "tied": rng.choice([-0.0, 0.0, 1.0, 2.0], n),
        "vast": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 300, n),
        "adjacent": rng.choice([1.0, np.nextafter(1.0, 2.0)], n),
    }
    df = table(
        ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    ).repartition(3)
    stats = column_quantiles(df, list(columns), PROBABILITIES)
    for name, values in columns.items():
        assert stats[name].at_rank == {
            rank: np.sort(values)[rank] for rank in stats[name].at_rank
        }
        assert [stats[name].quantile(p) for p in PROBABILITIES] == pytest.approx(
            np.quantile(values, PROBABILITIES)
        )


def test_quantiles_ignore_null_and_nan(table):
    df = table(
        "some double, none double",
        [(1.0, None), (math.nan, math.nan), (None, None), (4.0, None)],
    )
    stats = column_quantiles(df, ["some", "none"], [0.5])
    assert (stats["some"].count, stats["some"].quantile(0.5)) == (2, 2.5)
    assert (stats["none"].count, stats["none"].quantile(0.5)) == (0, None)


def test_iterative_refinement_distinguishes_bigints_beyond_double_precision(table):
    values = sorted([-(2**63), *(2**63 - 1 - 3 * step for step in range(200))])
    df = table("x bigint", zip(values))
    stats = order_statistics(
        df, {"x": col("x")}, lambda counts: {"x": [0, 77, 150]}, subdivisions=4
    )
    assert stats["x"].at_rank == {rank: values[rank] for rank in (0, 77, 150)}
