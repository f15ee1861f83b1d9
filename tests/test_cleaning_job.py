"""End-to-end tests for the cleaning job, its upstream data quality checks and the approximate reports."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from orderlens.functions.orders import AMOUNT_COLUMNS
from orderlens.plans import imputation, outliers, profiling
from orderlens.plans.imputation_sql import IMPUTE_KNN
from orderlens.sources.tables import read_table, table_path
from tests.support import reference_knn_impute, run_sql

DATASETS = {"cleaned_orders", "encoded_orders", "scaled_orders"}


def assert_near_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    sorted_values = np.sort(values.dropna())
    low = math.floor((probability - 0.001) * len(sorted_values)) - 2
    high = math.ceil((probability + 0.001) * len(sorted_values))
    assert sorted_values[low] <= estimate <= sorted_values[high]


def test_feature_matrix_imputation_matches_reference(spark, data_dir):
    def safe_divide(dividend, divisor):
        return (dividend / divisor.replace(0, np.nan)).round(3)

    orders = pd.read_parquet(table_path(data_dir, "marketplace_orders")).set_index(
        "row_id"
    )
    dates = orders.order_date.dt
    frequency = orders.customer_id.map(orders.customer_id.value_counts())
    quantity, price, cart_size, total = (orders[name] for name in AMOUNT_COLUMNS)
    ratios = (
        safe_divide(total, cart_size),
        safe_divide(cart_size, quantity + 1),
        safe_divide(total, quantity),
    )
    checkout_features = (
        dates.month,
        dates.dayofweek,
        orders.coupon_code.notna(),
        safe_divide(quantity, cart_size),
    )
    matrix = np.column_stack(
        [quantity, price, cart_size, total, *checkout_features, frequency, *ratios]
    )
    imputed = (
        imputation.impute_feature_matrix(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .loc[orders.index]
    )
    assert imputed.pop("n_filled").tolist() == np.isnan(matrix).sum(axis=1).tolist()
    np.testing.assert_allclose(imputed, reference_knn_impute(matrix), atol=1e-9)


def test_imputation_strategies_are_scored_on_masked_prices(spark, data_dir, tmp_path):
    report = (
        imputation.compare_imputation_strategies(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("strategy")
    )
    mask = (
        imputation.mask_prices_at_random(spark, data_dir)
        .select("row_id", "is_masked")
        .toPandas()
    )
    orders = (
        pd.read_parquet(table_path(data_dir, "cleaned_orders"))
        .merge(mask)
        .sort_values("row_id")
    )
    masked = orders[orders.is_masked]
    observed = orders[~orders.is_masked]
    points, donors = (
        subset[list(imputation.PRICE_PREDICTORS)].to_numpy()
        for subset in (masked, observed)
    )
    neighbor_indices = [
        np.argsort(((donors - point) ** 2).sum(axis=1).round(6), kind="stable")[:5]
        for point in points
    ]
    prices = observed.unit_price.to_numpy()

    imputed_by_strategy = {
        "Mean": prices.mean(),
        "Median": np.median(prices),
        "KNN (k=5)": prices[neighbor_indices].mean(axis=1),
    }
    for strategy, imputed in imputed_by_strategy.items():
        errors = masked.unit_price - imputed
        imputed_std = np.std([*prices, *np.broadcast_to(imputed, len(masked))], ddof=1)
        expected = (
            len(masked),
            errors.abs().mean(),
            (errors**2).mean() ** 0.5,
            imputed_std,
            orders.unit_price.std(),
        )
        assert tuple(report.loc[strategy])[:5] == pytest.approx(expected, abs=1e-4)
    assert report.rmse_rank["KNN (k=5)"] == 1
    bins = pd.read_parquet(tmp_path / "price_histograms").groupby("column_name").n_rows
    assert bins.size().tolist() == [30] * 4 and bins.sum().tolist() == [len(orders)] * 4


def test_constant_imputation_creates_histogram_spike(spark, tiny_dir):
    bins = imputation.imputation_histograms(spark, tiny_dir).toPandas()
    peak_counts = bins.groupby("column_name").n_rows.max()
    assert len(bins) == 4 * 30
    assert min(peak_counts["Mean"], peak_counts["Median"]) > max(
        peak_counts["Original"], peak_counts["KNN (k=5)"]
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw_orders = pd.read_parquet(table_path(data_dir, "raw_orders"))
    rows = profiling.approx_dataset_overview(spark, data_dir).collect()
    assert {
        row.column_name: row.n_missing for row in rows
    } == raw_orders.isna().sum().to_dict()
    assert {row.column_name: row.approx_unique for row in rows} == pytest.approx(
        raw_orders.nunique().to_dict(), rel=0.05
    )


def test_outlier_report_has_approx_quartiles_and_exact_counts(spark, data_dir):
    raw_orders = pd.read_parquet(table_path(data_dir, "raw_orders"))
    for row in outliers.approx_outlier_report(spark, data_dir).collect():
        values = raw_orders[row.column_name].dropna()
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median_value, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)
        assert row.n_values == len(values)
        assert (
            row.n_outliers == (~values.between(row.lower_bound, row.upper_bound)).sum()
        )


def test_approx_high_value_flag_uses_95th_percentile(spark, data_dir):
    orders = outliers.approx_high_value_flag(spark, data_dir).toPandas()
    [threshold] = orders.threshold.unique()
    assert_near_quantile(threshold, orders.total_price, 0.95)
    assert (orders.is_high_value == (orders.total_price > threshold)).all()


def test_approx_knn_donors_have_high_recall(spark, data_dir):
    exact_donors = {
        row_id: donors for row_id, _, donors in run_sql(data_dir, IMPUTE_KNN).fetchall()
    }
    rows = imputation.approx_impute_knn(spark, data_dir).collect()
    assert {row.row_id: len(set(row.donor_row_ids)) for row in rows} == {
        row_id: len(ids) for row_id, ids in exact_donors.items()
    }
    assert (
        np.mean(
            [
                donor in exact_donors[row.row_id]
                for row in rows
                for donor in row.donor_row_ids
            ]
        )
        >= 0.9
    )
