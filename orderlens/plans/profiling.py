"""Data profiling reports: column overviews, missing values and distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderlens.functions.numbers import percent
from orderlens.functions.orders import AMOUNT_COLUMNS, CATEGORICAL_COLUMNS, LABEL
from orderlens.operators import profile
from orderlens.operators.features import customer_order_counts, with_label
from orderlens.session import repartition_if_needed
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table, with_parsed_dates


def dataset_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw column's type, missing count and exact distinct count. Unparseable dates count as missing."""
    overview = profile.overview(
        with_parsed_dates(
            repartition_if_needed(read_table(spark, data_dir, "raw_orders"))
        )
    )
    return OutputFolder(spark, output_dir, "overview").publish("raw_overview", overview)


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact missing and approximate distinct counts of unparsed raw columns, in one scan with no row shuffle."""
    overview = profile.overview(
        read_table(spark, data_dir, "raw_orders"), approximate=True
    )
    return overview.selectExpr(
        "column_name", "n_missing", "pct_missing", "n_unique AS approx_unique"
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which marketplace columns are missing together, to help tell random from systematic missingness."""
    return profile.missing_patterns(read_table(spark, data_dir, "marketplace_orders"))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range of raw quantities and prices, including data entry errors."""
    return profile.describe(read_table(spark, data_dir, "raw_orders"), AMOUNT_COLUMNS)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each product, payment method, status and referral source. Spellings are not normalized."""
    return profile.category_frequencies(
        read_table(spark, data_dir, "cleaned_orders"), CATEGORICAL_COLUMNS
    )


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders per month. Months without orders are zero-filled so that gaps in the export are visible."""
    return profile.monthly_volume(
        with_parsed_dates(read_table(spark, data_dir, "raw_orders"))
    )


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned orders into a single row of KPIs."""
    return profile.compute_order_kpis(read_table(spark, data_dir, "cleaned_orders"))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders. If nearly all have one order, frequency features carry little signal."""
    order_counts = customer_order_counts(read_table(spark, data_dir, "featured_orders"))
    distribution = (
        order_counts.groupBy("customer_order_count")
        .count()
        .toDF("total_orders", "n_customers")
    )
    # With n orders, the distinct order counts sum to at most n, so this unpartitioned window has O(sqrt(n)) rows.
    total_customers = F.sum("n_customers").over(Window.partitionBy())
    return distribution.withColumn(
        "pct_of_customers", percent("n_customers", total_customers, 1)
    )


def class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the sizes of the two classes, which show how much oversampling is needed."""
    balance = profile.label_balance(
        with_label(read_table(spark, data_dir, "cleaned_orders"))
    )
    return OutputFolder(spark, output_dir, "balance").publish("class_balance", balance)


def problem_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of returned or cancelled orders for weekdays and weekends."""
    labeled_orders = with_label(read_table(spark, data_dir, "cleaned_orders"))
    return labeled_orders.groupBy("is_weekend_order").agg(
        when(col("is_weekend_order") == 1, "Weekend")
        .otherwise("Weekday")
        .alias("day_type"),
        count("*").alias("n_orders"),
        F.sum(LABEL).alias("n_problem"),
        percent(F.sum(LABEL), count("*")).alias("problem_pct"),
    )


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the cleaned unit and total prices."""
    return profile.histograms(
        read_table(spark, data_dir, "cleaned_orders"), ["unit_price", "total_price"]
    )
