"""Tests for outlier capping, order features, one-hot encoding and histograms on small, hand-checkable inputs."""

import math
from datetime import datetime

import numpy as np
import pytest

from orderlens.operators import features
from orderlens.operators.encoding import Vocabulary
from orderlens.operators.features import FeatureLayout, RiskFeatures
from orderlens.operators.outliers import (
    Fences,
    outlier_counts,
    outlier_summary,
    winsorize,
)
from orderlens.operators.profile import histograms
from orderlens.sources.tables import read_table
from tests.support import values


def test_winsorize_keeps_all_rows_and_flags_only_outliers(table):
    df = table(
        "x double",
        zip([-1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 5000.0, None, math.nan]),
    )
    fences = Fences.fit(df, ["x"])
    assert fences.bounds == {"x": (-1.0, 7.0)}
    capped_df = winsorize(df, fences.bounds)
    rows = capped_df.collect()
    assert [rows[0], *rows[-3:]] == [(-1.0, 0), (7.0, 1), (None, 0), (None, 0)]
    assert outlier_summary(outlier_counts(capped_df, fences)).collect() == [
        ("x", 2.0, 4.0, 2.0, -1.0, 7.0, 1, 9.09)
    ]
    assert winsorize(df, fences.bounds, add_flags=False).columns == ["x"]


def test_order_features(table):
    schema = "no int, order_date timestamp_ntz, customer_id string, quantity int, items_in_cart int, coupon_code string"
    rows = [
        (1, datetime(2024, 1, 6), "C1", 1, 3, ""),
        (2, datetime(2024, 2, 5), "C1", 2, 0, None),
        (3, None, "c1", 1, 16, "SAVE"),
        (4, datetime(2024, 12, 29), None, None, 2, None),
    ]
    features_df = features.with_order_features(table(schema, rows))
    assert [tuple(row)[6:] for row in sorted(features_df.collect())] == [
        (1, 5, 1, 1, 0.333, 2, 1),
        (2, 0, 0, 0, None, 2, 1),
        (None, None, 0, 1, 0.062, 1, 0),
        (12, 6, 1, 0, None, None, 0),
    ]
    assert (
        "coupon_used"
        not in features.with_checkout_features(
            table(schema, rows).drop("coupon_code")
        ).columns
    )


def test_label_requires_exact_status_match(table):
    df = table(
        "order_status string",
        zip(["Returned", "Cancelled", "returned", "Returned ", None, "Open"]),
    )
    assert values(features.with_label(df), "is_fraud") == [1, 1, 0, 0, 0, 0]
    assert values(features.with_label(df, ["Open"]), "is_fraud") == [0, 0, 0, 0, 0, 1]


def test_features_exclude_label_leakage_and_identifiers(spark, tiny_dir):
    cleaned_df = read_table(spark, tiny_dir, "cleaned_orders")
    fitted = RiskFeatures.fit(cleaned_df)
    assert (
        FeatureLayout.fit(features.featured_orders(cleaned_df, fitted.threshold))
        == fitted.layout
    )
    assert len(fitted.layout.numbers) == 20
    assert not [
        name
        for name in fitted.layout.names
        if name.startswith(features.EXCLUDED_COLUMNS)
    ]


def test_layout_rejects_leaking_or_non_numeric_features(table):
    with pytest.raises(ValueError, match="weekend_fraud"):
        FeatureLayout(["quantity", "weekend_fraud"], Vocabulary({}))
    with pytest.raises(ValueError, match="gift_note"):
        FeatureLayout.fit(table("quantity int, gift_note string", []))


def test_weighted_sum_is_consistent_with_feature_vector(table):
    layout = FeatureLayout(
        ["size"], Vocabulary({"product": ["a", "b", "c"], "empty": [], "single": ["x"]})
    )
    rows = [(2, "a", None, "x"), (None, "c", "new", None), (1, "new", None, "y")]
    df = table("size int, product string, empty string, single string", rows)
    assert df.select(
        layout.vector(), layout.weighted_sum([1.0, 10.0, 20.0, 30.0, 400.0])
    ).collect() == [
        ([2.0, 1.0, 0.0, 0.0, 1.0], 412.0),
        ([0.0, 0.0, 0.0, 1.0, 0.0], 30.0),
        ([1.0, 0.0, 0.0, 0.0, 0.0], 1.0),
    ]


def test_one_hot_columns_distinguish_spelling_variants_and_round_trip_through_parquet(
    spark, table, tmp_path
):
    train_df = table(
        "product string", zip(["kettle", "Kettle", "a.`b", None, "Kettle "])
    )
    vocabulary = Vocabulary.fit(train_df, ["product"])
    new_df = table("no int, product string", [(1, "kettle"), (2, "unseen"), (3, None)])
    vocabulary.encode(new_df).write.parquet(str(tmp_path / "encoded"))
    stored_df = spark.read.parquet(str(tmp_path / "encoded"))
    assert stored_df.columns == [
        "no",
        "product_Kettle",
        "product_Kettle ",
        "product_a.`b",
        "product_kettle__2",
    ]
    assert stored_df.collect() == [(1, 0, 0, 0, 1), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_vocabulary_rejects_high_cardinality_column_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="identifier"):
        Vocabulary.fit(
            spark.range(6).selectExpr("CAST(id AS STRING) AS code"),
            ["code"],
            max_indicators=5,
        )


@pytest.fixture
def related(table):
    rows = [
        (a, -2 * a + a % 3, a % 2, 7, a if a < 2 else None, int(a % 3 == 0))
        for a in range(50)
    ]
    return table("a int, b int, parity int, constant int, rare int, target int", rows)


def test_histogram_puts_constant_column_in_middle_bin(table):
    bins = sorted(
        histograms(
            table("x double", [(2.0,), (2.0,), (None,)]), ["x"], bins=4
        ).collect()
    )
    assert [(row.lower_edge, row.n_rows) for row in bins] == [
        (1.5, 0),
        (1.75, 0),
        (2.0, 2),
        (2.25, 0),
    ]
