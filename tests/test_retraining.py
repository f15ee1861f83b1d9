"""Tests for retraining the risk model on the order feed."""

import shutil

import pandas as pd
import pytest

from orderlens.functions.orders import PROBLEM_STATUSES
from orderlens.plans.retraining import HOLDOUT_SINCE, retrain_fraud_model
from orderlens.plans.scoring import OrderScorer, RiskModel
from orderlens.sources.outputs import OutputFolder
from tests.support import pairwise_auc, read_rows, write_rows


@pytest.fixture(scope="module")
def retrained(spark, shop_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("retraining")
    return (
        out_dir,
        retrain_fraud_model(spark, shop_dir, str(out_dir), n_folds=3)
        .toPandas()
        .set_index("order_id")
        .sort_index(),
    )


def test_both_models_are_evaluated_on_latest_settled_orders(shop_dir, retrained):
    out_dir, scores = retrained
    feed = pd.DataFrame(read_rows(shop_dir, "order_feed"))
    history = pd.DataFrame(read_rows(shop_dir, "cleaned_orders"))
    latest = (
        feed.sort_values(["sent_at", "event_id"])
        .groupby("order_id")
        .tail(1)
        .dropna(subset="order_status")
    )
    valid = latest.query(
        "0 <= quantity <= items_in_cart > 0 and unit_price >= 0 and total_price >= 0"
    )
    settled = valid[valid.order_status != "Open"]
    holdout = settled[
        (settled.order_date >= HOLDOUT_SINCE) & ~settled.order_id.isin(history.order_id)
    ]
    assert dict(scores.is_fraud) == dict(
        zip(holdout.order_id, holdout.order_status.isin(PROBLEM_STATUSES))
    )

    metrics = pd.read_parquet(out_dir / "model_metrics").set_index("model_name")
    for name in ("current", "candidate"):
        probability = scores[f"{name}_probability"]
        assert set(scores[f"{name}_recall"]) == {
            (probability[scores.is_fraud == 1] > 0.5).mean()
        }
        assert (
            metrics.roc_auc[name]
            == round(pairwise_auc(probability, scores.is_fraud), 3)
            > 0.65
        )


def test_scorer_loads_candidate_only_if_promoted_and_ignores_truncated_model(
    spark, retrained
):
    out_dir, scores = retrained
    (out_dir / "risk_models" / "9.json").write_text('{"caps": ')
    output = OutputFolder(spark, str(out_dir), "retraining")
    first_row = scores.iloc[0]
    assert first_row.is_promoted == (
        first_row.candidate_recall > first_row.current_recall
    )
    assert (
        OrderScorer.load(output).model == output.load("candidate_model", RiskModel)
    ) == first_row.is_promoted


def test_holdout_does_not_affect_training_and_is_required_for_promotion(
    spark, shop_dir, retrained, tmp_path
):
    out_dir, scores = retrained
    shutil.copy(f"{shop_dir}/cleaned_orders.parquet", tmp_path)
    non_holdout_events = [
        row
        for row in read_rows(shop_dir, "order_feed")
        if row["order_id"] not in scores.index
    ]
    write_rows(tmp_path, "order_feed", non_holdout_events)
    assert (
        retrain_fraud_model(
            spark, str(tmp_path), str(tmp_path / "out"), n_folds=3
        ).collect()
        == []
    )
    outputs = (
        OutputFolder(spark, str(path), "retraining")
        for path in (out_dir, tmp_path / "out")
    )
    baseline_model, refit_model = (
        output.load("candidate_model", RiskModel) for output in outputs
    )
    assert baseline_model.classifier.coefficients == pytest.approx(
        refit_model.classifier.coefficients, abs=1e-6
    )
    assert len(list((tmp_path / "out" / "risk_models").glob("*.json"))) == 1
