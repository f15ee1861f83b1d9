"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from orderlens.plans import evaluation, imputation, outliers, profiling, resampling


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, so small inputs are planned like large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(large, tiny_dir, capsys):
    def explain(query):
        query(large, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        outliers.winsorize_orders,
        imputation.impute_mean_median,
        imputation.mask_prices_at_random,
        resampling.stratified_split,
    ],
)
def test_fitted_values_are_applied_without_shuffle_join_or_python_udf(plan_of, query):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (profiling.monthly_order_volume, {"order_date"}),
        (profiling.orders_per_customer, {"customer_id"}),
        (resampling.stratified_folds, {"row_id", "order_status"}),
        (
            imputation.impute_group_mode,
            {"row_id", "product", "payment_method", "referral_source"},
        ),
        (evaluation.approx_roc_auc, {"model_name", "score", "is_fraud"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, needed):
    assert get_scanned_columns(plan_of(query)) == needed


def test_label_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(is_fraud", plan_of(evaluation.confusion_matrix)
    )


@pytest.mark.parametrize(
    "query", [imputation.impute_group_mode, imputation.impute_numbers_by_rate]
)
def test_small_imputation_lookup_is_joined_without_shuffle(plan_of, query):
    assert "hashpartitioning" not in plan_of(query).replace(
        "ExistingRDD, hashpartitioning", ""
    )


def test_knn_join_avoids_cartesian_product(plan_of):
    assert not re.search("Cartesian|NestedLoop", plan_of(imputation.impute_knn))
