"""Tests for PCA, K-means, silhouette scores and personas on synthetic points with known structure."""

import numpy as np
import pytest
from orderlens.operators.vectors import ArraySumAggregator
from tests.support import silhouettes, values


@pytest.fixture(scope="module")
def points_table(table):
    def create_points_df(points, labels=None):
        labels = [0] * len(points) if labels is None else labels.tolist()
        return table(
            "id int, point array<double>, label int",
            zip(range(len(points)), points.tolist(), labels),
        )

    return create_points_df


def test_array_sums_are_tree_aggregated_across_partitions(spark):
    def accumulate(batch, totals):
        totals += [len(batch), batch["id"].to_numpy().sum()]

    assert ArraySumAggregator(spark.range(1_000, numPartitions=33)).scan(
        accumulate, (2,)
    ).tolist() == [1_000, 499_500]
