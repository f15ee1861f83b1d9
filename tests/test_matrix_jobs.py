"""Check jobs that use the full feature matrix as training data against NumPy reference calculations."""

import numpy as np
import pandas as pd
import pytest

from orderlens.plans import resampling, training
from tests.support import (
    feature_matrix,
    fetch_all,
    squared_distances,
    standardize_matrix,
)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("matrix")


@pytest.fixture(scope="module")
def results(spark, data_dir, out):
    return fetch_all(
        spark,
        coefficients=lambda: training.logistic_coefficients(spark, data_dir),
        synthetic=lambda: resampling.smote_oversample(
            spark, data_dir, str(out / "smote")
        ),
        near=lambda: resampling.approx_minority_neighbors(spark, data_dir),
    )


@pytest.fixture(scope="module")
def matrix(data_dir):
    return feature_matrix(data_dir)


def test_logistic_coefficients_minimize_l2_regularized_loss(results, matrix):
    (features, labels), fit = matrix, results["coefficients"]
    assert fit.feature.tolist() == [*features.columns, "(intercept)"]
    assert fit.feature_std[:-1].tolist() == pytest.approx(features.std(ddof=0).tolist())
    design = np.column_stack(
        [standardize_matrix(features.to_numpy()), np.ones(len(features))]
    )
    log_odds = design @ fit.coefficient
    penalized_weights = np.append(fit.coefficient[:-1], 0)
    loss = np.logaddexp(0, log_odds).sum() - labels @ log_odds
    assert fit.objective.unique() == pytest.approx(
        [penalized_weights @ penalized_weights / 2 + loss]
    )

    probability = 1 / (1 + np.exp(-log_odds))
    gradient = penalized_weights + (probability - labels) @ design
    hessian = (
        np.diag([1] * features.shape[1] + [0])
        + design.T * probability * (1 - probability) @ design
    )
    assert gradient @ np.linalg.solve(hessian, gradient) / 2 < 1e-5 * loss


def test_smote_balances_classes_by_interpolation_and_preserves_original_rows(
    results, matrix, out
):
    (features, labels), synthetic = matrix, results["synthetic"]
    base, neighbor = (
        features.loc[row_ids].to_numpy()
        for row_ids in (synthetic.base_row_id, synthetic.neighbor_row_id)
    )
    assert np.allclose(
        np.stack(synthetic.features),
        base + synthetic.gap.to_numpy()[:, None] * (neighbor - base),
    )
    balanced = pd.read_parquet(out / "smote" / "balanced_training_set")
    assert np.bincount(balanced.is_fraud).tolist() == [(labels == 0).sum()] * 2
    original = balanced[balanced.synthetic_no.isna()]
    assert (
        len(original) == len(features)
        and (
            np.stack(original.features) == features.loc[original.row_id].to_numpy()
        ).all()
    )


def test_approx_minority_neighbors_have_exact_distances_and_high_recall(
    results, matrix
):
    (features, labels), pairs = matrix, results["near"]
    points = standardize_matrix(features.to_numpy())[labels == 1]
    minority_ids = labels.index[labels == 1]
    distances = squared_distances(points, points)
    query_idx = minority_ids.get_indexer(pairs.row_id)
    neighbor_idx = minority_ids.get_indexer(pairs.neighbor_row_id)
    assert (
        len(set(zip(query_idx, neighbor_idx))) == 5 * len(minority_ids)
        and (query_idx != neighbor_idx).all()
    )
    assert np.allclose(
        pairs.squared_distance, distances[query_idx, neighbor_idx], atol=1e-6
    )
    assert (
        distances[query_idx, neighbor_idx]
        <= np.sort(distances, axis=1)[query_idx, 5] + 1e-6
    ).mean() >= 0.9
