"""Tests for classifier metrics on synthetic score logs."""

import numpy as np
import pytest

from orderlens.operators import evaluation
from tests.support import pairwise_auc

SCHEMA = "model_name string, score double, is_fraud int"


@pytest.fixture(scope="module")
def thresholds(table):
    mixed_rows = [
        (0.9, 1),
        (0.9, 0),
        (0.5, 1),
        (0.2, 0),
        (None, 1),
        (0.7, None),
        (0.7, 2),
    ]
    rows = [("mixed", *row) for row in mixed_rows] + [
        ("blind", 0.1, 0),
        ("flat", 0.3, 0),
        ("flat", 0.3, 1),
    ]
    return evaluation.threshold_counts(table(SCHEMA, rows))


def test_metrics_handle_ties_and_missing_classes_and_exclude_accuracy(thresholds):
    metrics_df = evaluation.compare_models(thresholds)
    assert not [name for name in metrics_df.columns if "accuracy" in name]
    assert sorted(metrics_df.collect()) == [
        ("blind", 1, 0, 0, 1, 0, 0.0, 0.0, 0.0, None, False),
        ("flat", 2, 0, 0, 1, 1, 0.0, 0.0, 0.0, 0.5, False),
        ("mixed", 4, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.625, True),
    ]


def test_roc_and_pr_curves_start_with_no_predicted_positives(thresholds):
    mixed_df = thresholds.filter("model_name = 'mixed'")
    roc_points = [
        (row.threshold, row.fpr, row.tpr)
        for row in sorted(evaluation.roc_points(mixed_df).collect())
    ]
    assert roc_points == [
        (None, 0.0, 0.0),
        (0.9, 0.5, 0.5),
        (0.5, 0.5, 1.0),
        (0.2, 1.0, 1.0),
    ]
    pr_points = sorted(evaluation.precision_recall_points(mixed_df).collect())
    assert [(row.precision_score, row.recall_score) for row in pr_points] == [
        (1, 0),
        (0.5, 0.5),
        (2 / 3, 1),
        (0.5, 1),
    ]


def test_approx_auc_is_accurate_for_tightly_clustered_and_tied_scores(table):
    rng = np.random.default_rng(0)
    labels = (rng.random(6_000) < 0.2).astype(int)
    risk = rng.normal(labels)
    scores_by_model = {"crowded": 0.5 + risk * 1e-9, "tied": (risk > 0) * 0.5}
    rows = [
        (name, *row)
        for name, scores in scores_by_model.items()
        for row in zip(scores.tolist(), labels.tolist())
    ]
    for row in evaluation.estimated_auc(table(SCHEMA, rows).repartition(4)).collect():
        assert (row.n_positive, row.n_negative) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert row.approx_auc == pytest.approx(
            pairwise_auc(scores_by_model[row.model_name], labels), abs=0.002
        )
