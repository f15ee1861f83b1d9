"""Tests that masks, holdout splits and folds are exactly sized, unbiased and independent of partitioning."""

from collections import Counter

import pandas as pd
import pytest

from orderlens.operators.sampling import with_random_mask, with_split
from orderlens.plans.imputation import mask_prices_at_random
from orderlens.plans.resampling import stratified_folds, stratified_split


def make_labeled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id AS row_id", f"int(id < {n_positive}) AS is_fraud"
    )


def get_sample_rates_by_quartile(pdf: pd.DataFrame, is_sampled: pd.Series) -> pd.Series:
    return is_sampled.groupby(pd.qcut(pdf.row_id, 4, labels=False)).mean()


@pytest.mark.parametrize(
    ("class_sizes", "test_sizes"),
    [
        ((703, 497), (141, 99)),
        ((270, 30), (54, 6)),
        ((1, 1), (1, 0)),
        ((0, 7), (0, 2)),
        ((12, 2), (3, 0)),
    ],
)
def test_split_allocates_test_rows_by_largest_remainder_and_balances_folds(
    spark, class_sizes, test_sizes
):
    rows = with_split(make_labeled_df(spark, *class_sizes), n_folds=5).collect()
    test_counts = Counter(row.is_fraud for row in rows if row.split_name == "test")
    assert (test_counts[0], test_counts[1]) == test_sizes
    assert all(row.n_class_test == test_sizes[row.is_fraud] for row in rows)
    assert all((row.fold_no is None) == (row.split_name == "test") for row in rows)
    for classes in ({0}, {1}, {0, 1}):
        fold_counts = Counter(row.fold_no for row in rows if row.is_fraud in classes)
        sizes = [fold_counts[fold] for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_split_depends_on_seed_but_not_on_partitions_or_folds(spark):
    def get_test_ids(df, **options):
        return {
            row.row_id
            for row in with_split(df, **options).where("split_name = 'test'").collect()
        }

    df = make_labeled_df(spark, 400, 100)
    baseline_ids = get_test_ids(df)
    assert get_test_ids(df.repartition(7), n_folds=5) == baseline_ids
    assert get_test_ids(df, seed=1) != baseline_ids


def test_split_and_folds_are_uniform_across_row_id_quartiles(spark, shop_dir):
    split = stratified_split(spark, shop_dir).toPandas()
    folds = stratified_folds(spark, shop_dir).toPandas()
    assert (
        get_sample_rates_by_quartile(split, split.split_name == "test")
        .between(0.14, 0.26)
        .all()
    )
    assert all(
        get_sample_rates_by_quartile(folds, folds.fold_no == fold)
        .between(0.14, 0.26)
        .all()
        for fold in range(5)
    )


def test_mask_nulls_exact_fraction_and_preserves_other_values(spark, shop_dir):
    pdf = mask_prices_at_random(spark, shop_dir).toPandas()
    assert pdf.is_masked.sum() == len(pdf) * 15 // 100
    assert pdf.masked_price.equals(pdf.unit_price.mask(pdf.is_masked))
    assert get_sample_rates_by_quartile(pdf, pdf.is_masked).between(0.09, 0.21).all()


@pytest.mark.parametrize(
    ("n_rows", "fraction", "n_masked"),
    [(0, 0.5, 0), (6, 0.15, 0), (100, 0.29, 29), (5, 1, 5)],
)
def test_mask_size_edge_cases(spark, n_rows, fraction, n_masked):
    assert (
        sum(
            row.is_masked
            for row in with_random_mask(
                make_labeled_df(spark, n_rows, 0), fraction
            ).collect()
        )
        == n_masked
    )


def test_mask_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        with_random_mask(make_labeled_df(spark, 3, 0), 15)
