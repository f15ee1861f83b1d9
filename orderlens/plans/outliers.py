"""Outlier analysis for quantities and prices: IQR bounds, outlier counts and the effect of winsorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from orderlens.functions.columns import double
from orderlens.functions.numbers import flag
from orderlens.functions.orders import AMOUNT_COLUMNS
from orderlens.operators.features import HIGH_VALUE_QUANTILE
from orderlens.operators.outliers import (
    SKETCH_ACCURACY,
    Fences,
    five_number_summaries,
    outlier_counts,
    outlier_summary,
    winsorize,
)
from orderlens.session import materialize
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table


def outlier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report exact quartiles, IQR bounds and outlier counts for the raw amounts. The published copy has 2 decimals."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    fences = Fences.fit(raw_orders, AMOUNT_COLUMNS)
    counts = materialize(outlier_counts(winsorize(raw_orders, fences.bounds), fences))
    OutputFolder(spark, output_dir, "outliers").publish(
        "outlier_report", outlier_summary(counts, digits=2)
    )
    return outlier_summary(counts)


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate IQR bounds and the exact count of values outside them, in two scans at any input size."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    fences = Fences.estimate(raw_orders, AMOUNT_COLUMNS)
    return outlier_counts(winsorize(raw_orders, fences.bounds), fences).drop("n_rows")


def winsorize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each raw order's amounts at the IQR bounds and flag the capped values."""
    raw_orders = read_table(spark, data_dir, "raw_orders").select(
        "order_id", *AMOUNT_COLUMNS
    )
    return winsorize(raw_orders, Fences.fit(raw_orders, AMOUNT_COLUMNS).bounds)


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the raw amounts, before and after winsorization."""
    return five_number_summaries(
        read_table(spark, data_dir, "raw_orders"), AMOUNT_COLUMNS
    )


def approx_high_value_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned orders whose total price exceeds the approximate 95th percentile."""
    orders = read_table(spark, data_dir, "cleaned_orders")
    threshold = double(
        orders.agg(
            percentile_approx("total_price", HIGH_VALUE_QUANTILE, SKETCH_ACCURACY)
        ).first()[0]
    )
    flag_columns = {
        "threshold": threshold,
        "is_high_value": flag(col("total_price") > threshold),
    }
    return orders.select("row_id", "total_price").withColumns(flag_columns)
