"""Missing-value imputation for the marketplace export, and an experiment that compares imputation strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from orderlens.functions.columns import alias_columns, double
from orderlens.functions.draws import DEFAULT_SEED
from orderlens.functions.numbers import flag, number, ratio, round_mean
from orderlens.functions.orders import AMOUNT_COLUMNS, coupon_or_default, coupon_used
from orderlens.operators.features import with_order_features, with_risk_features
from orderlens.operators.missing import (
    ImputationPlan,
    fill_with_group_mode,
    mean_and_median,
)
from orderlens.operators.neighbor_fill import (
    N_DONORS,
    estimate_from_complete_rows,
    fill_from_neighbors,
)
from orderlens.operators.neighbors import APPROXIMATE_SLACK
from orderlens.operators.profile import histograms
from orderlens.operators.sampling import with_random_mask
from orderlens.session import run_concurrently, materialize
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_with_row_ids, read_table, table_path

CATEGORICAL_IMPUTE_COLUMNS = ("order_status", "payment_method", "referral_source")
PRICE_PREDICTORS = ("quantity", "items_in_cart", "total_price")
MASKED_FRACTION = 0.15
MATRIX_DISTANCE_DIGITS = 9
MATRIX_FEATURES = (
    *AMOUNT_COLUMNS,
    *(
        "order_month",
        "order_day_of_week",
        "coupon_used",
        "cart_fill_ratio",
        "customer_order_count",
    ),
    *("avg_item_value", "items_per_order", "price_per_unit"),
)


def imputation_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each column's imputation strategy and rationale as a dry run. The published log also has the medians."""
    orders = read_table(spark, data_dir, "marketplace_orders")
    plan = _fit_imputation_plan(orders)
    output_folder = OutputFolder(spark, output_dir, "imputation")
    return output_folder.publish(
        "imputation_log", plan.log(spark, plan.medians(orders))
    ).drop("median")


def impute_orders_by_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every strategy in ``imputation_log`` to the marketplace orders, keeping all columns."""
    orders = read_table(spark, data_dir, "marketplace_orders")
    return _with_coupon_override(
        _apply_and_log(_fit_imputation_plan(orders), orders, output_dir)
    )


def impute_numbers_by_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the four numeric columns by missing rate: drop rows if low, use the median if moderate and KNN if high."""
    orders = read_table(spark, data_dir, "marketplace_orders").select(
        "row_id", *AMOUNT_COLUMNS
    )
    return _apply_and_log(
        ImputationPlan.fit(orders, AMOUNT_COLUMNS), orders, output_dir
    )


def impute_categories_by_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the categorical columns by missing rate: drop rows if low, otherwise fill with ``Unknown``.

    A missing coupon code is informative, so it is preserved as a signal.
    """
    orders = read_table(spark, data_dir, "marketplace_orders").select(
        "row_id", *CATEGORICAL_IMPUTE_COLUMNS, "coupon_code"
    )
    plan = ImputationPlan.fit(
        orders, categories=CATEGORICAL_IMPUTE_COLUMNS, meaningful=["coupon_code"]
    )
    return _with_coupon_override(_apply_and_log(plan, orders, output_dir))


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment methods and referral sources with the per-product mode."""
    columns = ["payment_method", "referral_source"]
    n_missing = sum(flag(isnull(name)) for name in columns)
    orders = read_table(spark, data_dir, "marketplace_orders").withColumn(
        "n_gaps_before", n_missing
    )
    imputed_df = fill_with_group_mode(orders, columns, "product")
    return imputed_df.select(
        "row_id",
        "product",
        *columns,
        (col("n_gaps_before") - n_missing).alias("n_filled"),
    )


def impute_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unit prices with both the mean and the median. The difference shows how far entry errors skew the mean."""
    orders = read_table(spark, data_dir, "marketplace_orders")
    price = number("unit_price")
    mean, median = mean_and_median(orders, "unit_price")
    return orders.select(
        "row_id",
        price.isNull().alias("was_missing"),
        coalesce(price, double(mean)).alias("mean_filled"),
        coalesce(price, double(median)).alias("median_filled"),
    )


def impute_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve numeric features per order, imputing nulls from the five nearest neighbors that have the feature."""
    orders = read_table(spark, data_dir, "marketplace_orders").withColumns(
        {name: number(name) for name in AMOUNT_COLUMNS}
    )
    features_df = with_risk_features(with_order_features(orders), threshold=None)
    n_missing = sum(flag(isnull(name)) for name in MATRIX_FEATURES).alias("n_gaps")
    matrix = materialize(features_df.select("row_id", *MATRIX_FEATURES, n_missing))
    imputed_df = fill_from_neighbors(
        matrix, MATRIX_FEATURES, digits=MATRIX_DISTANCE_DIGITS
    )
    return imputed_df.select(
        "row_id", *MATRIX_FEATURES, (col("n_gaps") - n_missing).alias("n_filled")
    )


def impute_knn(spark: SparkSession, data_dir: str, slack: float = 0.0) -> DataFrame:
    """Impute missing unit prices with the mean of the five nearest complete orders by quantity, cart size and total."""
    orders = read_table(spark, data_dir, "marketplace_orders")
    estimates = estimate_from_complete_rows(
        orders, "unit_price", PRICE_PREDICTORS, slack=slack
    )
    return estimates.withColumnRenamed("estimate", "filled_price")


def approx_impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``impute_knn`` by stopping the search once it could only find marginally closer neighbors."""
    return impute_knn(spark, data_dir, APPROXIMATE_SLACK)


def mask_prices_at_random(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly mask exactly 15% of the known unit prices, so that imputation can be scored against ground truth."""
    return _mask_prices(
        read_table(spark, data_dir, "cleaned_orders").select("row_id", "unit_price"),
        seed,
    )


def compare_imputation_strategies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank mean, median and KNN imputation by RMSE on masked prices, and report the standard deviation distortion."""
    return run_comparison(spark, table_path(data_dir, "cleaned_orders"), output_dir)[
        "strategy_comparison"
    ]


def imputation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-bin histograms of the original prices and the three imputed columns. A constant fill shows as a spike."""
    return run_comparison(spark, table_path(data_dir, "cleaned_orders"), save=False)[
        "price_histograms"
    ]


def run_comparison(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    save: bool = True,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Mask unit prices in the cleaned orders at ``input_path``, impute them three ways, and return reports by name."""
    masked_df = _mask_prices(
        read_with_row_ids(spark, input_path, dict.fromkeys(AMOUNT_COLUMNS, "double")),
        seed,
    )
    (mean, median), estimates = run_concurrently(
        spark,
        lambda: mean_and_median(masked_df, "masked_price"),
        lambda: estimate_from_complete_rows(
            masked_df, "masked_price", PRICE_PREDICTORS
        ),
    )
    fill_values = {
        "Mean": double(mean),
        "Median": double(median),
        f"KNN (k={N_DONORS})": col("estimate"),
    }
    imputed_columns = {
        strategy: coalesce("masked_price", fill_value)
        for strategy, fill_value in fill_values.items()
    }
    columns = alias_columns({"Original": col("unit_price"), **imputed_columns})
    prices = materialize(
        masked_df.join(estimates, "row_id", "left").select("is_masked", *columns)
    )

    reports = {
        "strategy_comparison": _score_strategies(prices, list(fill_values)),
        "price_histograms": histograms(prices, ["Original", *fill_values]),
    }
    return (
        OutputFolder(spark, output_dir, "comparison").publish_all(reports)
        if save
        else reports
    )


def _score_strategies(prices: DataFrame, strategies: Sequence[str]) -> DataFrame:
    metric_structs = []
    for strategy in strategies:
        error = when(col("is_masked"), col(strategy) - col("Original"))
        metrics = {
            "strategy": lit(strategy),
            "n_masked": count_if("is_masked"),
            "mae": avg(F.abs(error)),
            "rmse": sqrt(avg(error * error)),
            "reconstructed_std": stddev_samp(strategy),
            "original_std": stddev_samp("Original"),
        }
        metric_structs.append(struct(*alias_columns(metrics)))
    rounded_metrics = {
        name: round_mean(name, 4)
        for name in ("mae", "rmse", "reconstructed_std", "original_std")
    }
    distortion = ratio(
        expr("100 * abs(reconstructed_std - original_std)"), "original_std", 2
    )
    metrics_df = prices.agg(inline(array(*metric_structs))).withColumns(
        rounded_metrics | {"std_distortion_pct": distortion}
    )
    return metrics_df.withColumn(
        "rmse_rank",
        row_number().over(Window.orderBy(asc_nulls_last("rmse"), "strategy")),
    )


def _mask_prices(orders: DataFrame, seed: int) -> DataFrame:
    masked_df = with_random_mask(orders, MASKED_FRACTION, seed)
    return masked_df.withColumn(
        "masked_price", when(~col("is_masked"), col("unit_price"))
    )


def _with_coupon_override(orders: DataFrame) -> DataFrame:
    """Derive ``coupon_used`` before filling null codes with the default, since null means that no coupon was used."""
    return orders.withColumns(
        {"coupon_used": coupon_used(), "coupon_code": coupon_or_default()}
    )


def _fit_imputation_plan(orders: DataFrame) -> ImputationPlan:
    return ImputationPlan.fit(
        orders,
        AMOUNT_COLUMNS,
        CATEGORICAL_IMPUTE_COLUMNS,
        group_column="product",
        meaningful=["coupon_code"],
    )


def _apply_and_log(
    plan: ImputationPlan, orders: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = orders.sparkSession
    medians = plan.medians(orders)
    output_folder = OutputFolder(spark, output_dir, "imputation")
    log_df = plan.log(spark, medians)
    jobs = (
        lambda: plan.apply(orders, medians=medians),
        lambda: output_folder.publish("imputation_log", log_df),
    )
    return run_concurrently(spark, *jobs)[0]
