"""Tests for training and scoring on the shop dataset, covering holdout performance and published outputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from orderlens.cli import main
from orderlens.functions.orders import PROBLEM_STATUSES
from orderlens.plans import resampling, training
from orderlens.plans.scoring import OrderScorer, score_new_orders
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table, table_path
from orderlens.streaming.orders import stream_fraud_scores
from tests.support import (
    SMALL_FOREST_GRID,
    assert_same_rows,
    feature_matrix,
    fetch_all,
    pairwise_auc,
    read_rows,
    write_rows,
)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def results(spark, shop_dir, out):
    job_args = spark, table_path(shop_dir, "cleaned_orders"), str(out / "job")
    return fetch_all(
        spark,
        models=lambda: training.run_training(
            *job_args, forest_grid=SMALL_FOREST_GRID, n_folds=3
        )["model_metrics"],
        split=lambda: resampling.stratified_split(spark, shop_dir),
        logistic=lambda: training.logistic_holdout_scores(spark, shop_dir),
        forest=lambda: training.forest_holdout_scores(spark, shop_dir),
        importance=lambda: training.forest_feature_importance(spark, shop_dir),
        logistic_grid=lambda: training.tune_logistic_regression(
            spark, shop_dir, str(out / "grids")
        ),
        forest_grid=lambda: training.tune_random_forest(
            spark, shop_dir, str(out / "grids" / "forest")
        ),
        feed=lambda: score_new_orders(spark, shop_dir, str(out / "scoring")),
    )


@pytest.fixture(scope="module")
def matrix(shop_dir):
    return feature_matrix(shop_dir)


@pytest.mark.parametrize(("model", "least_auc"), [("logistic", 0.7), ("forest", 0.62)])
def test_untuned_models_score_all_original_orders_and_meet_holdout_auc(
    results, model, least_auc
):
    scores = results[model]
    columns = ["row_id", "is_fraud", "split_name"]
    assert_same_rows(scores[columns].to_numpy(), results["split"][columns].to_numpy())
    assert (
        scores.probability.between(0, 1).all()
        and (scores.predicted == (scores.probability > 0.5)).all()
    )
    holdout = scores[scores.split_name == "test"]
    assert least_auc < pairwise_auc(holdout.probability, holdout.is_fraud) < 0.95


def test_logistic_model_has_linear_log_odds_and_favors_recall(results, matrix):
    scores = results["logistic"]
    design_matrix = np.column_stack(
        [matrix[0].loc[scores.row_id], np.ones(len(scores))]
    )
    log_odds = np.log(scores.probability / (1 - scores.probability)).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-6
    )
    assert scores.query("split_name == 'test' and is_fraud == 1").predicted.mean() > 0.5


def test_importances_cover_all_features_and_rank_payment_method_above_outlier_flags(
    results, matrix
):
    ranked = results["importance"].sort_values("importance_rank").set_index("feature")
    assert set(ranked.index) == set(matrix[0].columns)
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.importance_rank[ranked.is_top_ten].tolist() == list(range(1, 11))
    assert (
        ranked.importance.filter(like="payment_method").sum()
        > ranked.importance.filter(like="was_outlier").sum()
    )


@pytest.mark.parametrize(
    ("grid", "n_candidates", "floor", "report"),
    [
        ("logistic_grid", 12, 0.55, "logistic_best_params"),
        ("forest_grid", 24, 0.1, "forest/forest_best_params"),
    ],
)
def test_grid_search_evaluates_all_candidates_and_publishes_first_best(
    results, out, grid, n_candidates, floor, report
):
    candidates = results[grid]
    assert np.stack(candidates.fold_recalls).shape == (n_candidates, 5)
    assert candidates.mean_recall.tolist() == pytest.approx(
        np.stack(candidates.fold_recalls).mean(axis=1)
    )
    assert candidates.index[candidates.is_best].tolist() == [
        candidates.mean_recall.idxmax()
    ]
    *best_params, _, recall, _ = candidates[candidates.is_best].iloc[0]
    assert recall > floor and results["logistic_grid"].mean_recall.min() > 0.55
    assert pd.read_parquet(out / "grids" / report).to_numpy().tolist() == [
        [*best_params, round(recall, 4)]
    ]


@pytest.mark.parametrize("name", [training.LOGISTIC, training.FOREST])
def test_saved_models_reproduce_published_holdout_metrics(
    spark, shop_dir, results, out, name
):
    metrics = results["models"].set_index("model_name").loc[name]
    output = OutputFolder(spark, str(out / "job"), "training")
    orders_df = read_table(spark, shop_dir, "cleaned_orders")
    scores = (
        training.score_with_saved(output, name, orders_df)
        .select("row_id", "probability")
        .toPandas()
    )
    holdout = scores.merge(results["split"]).query("split_name == 'test'")

    assert (metrics.n_train, metrics.n_test) == (
        len(scores) - len(holdout),
        len(holdout),
    )
    outcomes = 2 * holdout.is_fraud + (holdout.probability > 0.5)
    assert np.bincount(outcomes).tolist() == [
        metrics.tn,
        metrics.fp,
        metrics.fn,
        metrics.tp,
    ]
    assert metrics.recall_score == round(metrics.tp / (metrics.tp + metrics.fn), 3)
    assert (
        metrics.roc_auc
        == round(pairwise_auc(holdout.probability, holdout.is_fraud), 3)
        > 0.62
    )
    assert metrics.is_best == (
        metrics.recall_score == results["models"].recall_score.max()
    )
    for report in ("confusion_matrix", "roc_curve", "precision_recall_curve"):
        assert name in set(pd.read_parquet(out / "job" / report).model_name)


def test_job_passes_folds_grid_and_row_limit_to_grid_search(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def abort_tuning(training_sets, grid, _seed, _slack, max_training_rows):
        raise InterruptedError(
            f"{training_sets.n_folds} folds, {grid['n_trees']} trees, {max_training_rows} rows"
        )

    monkeypatch.setattr(training.tuning, "tune_logistic", lambda *_: None)
    monkeypatch.setattr(training.tuning, "tune_forest", abort_tuning)
    with pytest.raises(
        InterruptedError, match=r"5 folds, \(100, 200\) trees, 1000 rows"
    ):
        training.train_fraud_models(spark, tiny_dir)
    with pytest.raises(InterruptedError, match="2 folds, .* None rows"):
        main(
            [
                "train",
                table_path(tiny_dir, "cleaned_orders"),
                str(tmp_path),
                "--n-folds=2",
                "--max-training-rows=all",
            ]
        )


def test_new_orders_are_scored_only_if_valid_and_meet_auc_threshold(results, shop_dir):
    events = pd.read_parquet(table_path(shop_dir, "order_feed")).drop_duplicates(
        "event_id"
    )
    scores = events.merge(results["feed"], on="event_id", validate="1:1")
    valid_expr = "order_date.notna() and 0 <= quantity <= items_in_cart > 0 and unit_price >= 0 and total_price >= 0"
    assert len(scores) == len(events)
    assert scores.is_scored.equals(scores.eval(valid_expr)) and scores.is_scored.equals(
        scores.probability.notna()
    )
    settled = scores[scores.is_scored & (scores.order_status != "Open")]
    assert (
        pairwise_auc(settled.probability, settled.order_status.isin(PROBLEM_STATUSES))
        > 0.65
    )


def test_score_is_independent_of_order_status_and_other_events(
    spark, shop_dir, results, out
):
    scorer = OrderScorer.load(OutputFolder(spark, str(out / "scoring"), "scoring"))
    df = (
        read_table(spark, shop_dir, "order_feed")
        .where("quantity = 3")
        .withColumn("order_status", lit("Returned"))
    )
    scores = (
        scorer.score(df, ["event_id"]).toPandas().merge(results["feed"], on="event_id")
    )
    assert len(scores) and scores.probability_x.equals(scores.probability_y)


def test_stream_scores_latest_order_versions_with_saved_model(
    spark, shop_dir, results, out, tmp_path
):
    events = read_rows(shop_dir, "order_feed")
    (tmp_path / "order_feed.parquet").mkdir()
    assert stream_fraud_scores(
        spark, str(tmp_path), str(out / "scoring")
    ).toPandas().shape == (0, 5)
    # Deliver batches out of order, newest first. The input directory has no training data, so refitting would fail.
    for batch in (events[2_000:], events[:2_100]):
        write_rows(tmp_path, "order_feed", batch)
        stream_scores = stream_fraud_scores(
            spark, str(tmp_path), str(out / "scoring")
        ).toPandas()
    latest_event_ids = (
        pd.DataFrame(events)
        .sort_values(["sent_at", "event_id"])
        .groupby("order_id")
        .event_id.last()
    )
    assert sorted(stream_scores.event_id) == sorted(latest_event_ids)
    merged = stream_scores.merge(results["feed"], on="event_id")
    assert merged.probability_x.equals(merged.probability_y)
