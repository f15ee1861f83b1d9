"""Order-level features and the layout of the numeric feature vectors used as model input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, count, expr
from pyspark.sql.types import BooleanType, NumericType

from orderlens.functions.columns import double
from orderlens.functions.numbers import (
    flag,
    number,
    number_or_zero,
    ratio,
    weighted_sum,
)
from orderlens.functions.orders import (
    LABEL,
    PROBLEM_STATUSES,
    RATIO_DIGITS,
    checkout_features,
    problem_label,
)
from orderlens.operators.encoding import FeatureEncoding, Vocabulary
from orderlens.operators.joins import join_lookup
from orderlens.operators.quantiles import column_quantile
from orderlens.session import run_concurrently

HIGH_VALUE_QUANTILE = 0.95
MODEL_CATEGORIES = ("product", "payment_method", "referral_source")

# Never use these as model input: they leak the label, are identifiers, or are superseded by derived features.
LABEL_COLUMNS = (LABEL, "order_status", "weekend_fraud", "n_class_test")
ID_COLUMNS = (
    "row_id",
    "order_id",
    "customer_id",
    "tracking_number",
    "shipping_address",
    "split_name",
    "fold_no",
)
SUPERSEDED_COLUMNS = ("order_date", "coupon_code")
EXCLUDED_COLUMNS = (*LABEL_COLUMNS, *ID_COLUMNS, *SUPERSEDED_COLUMNS)


def with_checkout_features(orders: DataFrame) -> DataFrame:
    """Add date parts, the coupon flag (if the ``coupon_code`` column exists) and the cart fill ratio."""
    features = checkout_features()
    if "coupon_code" not in orders.columns:
        del features["coupon_used"]
    return orders.withColumns(features)


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Count the rows for each non-null ``customer_id``."""
    customer_orders = orders.filter("customer_id IS NOT NULL")
    return customer_orders.groupBy("customer_id").agg(
        count("*").alias("customer_order_count")
    )


def with_customer_frequency(orders: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the customer's order count (0 if absent from ``counts``, null for a null ID) and the repeat customer flag."""
    features = {
        "customer_order_count": expr(
            "IF(customer_id IS NULL, NULL, coalesce(customer_order_count, 0))"
        ),
        "is_repeat_customer": flag(col("customer_order_count") > 1),
    }
    return join_lookup(
        orders.drop("customer_order_count"), counts, "customer_id"
    ).withColumns(features)


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add all seven order features, computing customer order counts from ``orders`` itself."""
    return with_customer_frequency(
        with_checkout_features(orders), customer_order_counts(orders)
    )


def with_label(
    orders: DataFrame, statuses: Sequence[str] = PROBLEM_STATUSES
) -> DataFrame:
    """Add the label. The source data records no confirmed fraud, so returns and cancellations serve as a proxy."""
    return orders.withColumn(LABEL, problem_label(statuses))


def high_value_threshold(orders: DataFrame) -> float | None:
    """Return the exact 95th percentile of ``total_price``."""
    return column_quantile(orders, "total_price", HIGH_VALUE_QUANTILE)


def with_risk_features(orders: DataFrame, threshold: float | None) -> DataFrame:
    """Add the price ratios and flags that the classifiers use."""
    features = {
        "avg_item_value": ratio("total_price", "items_in_cart", RATIO_DIGITS),
        "items_per_order": ratio("items_in_cart", col("quantity") + 1, RATIO_DIGITS),
        "is_high_value": flag(number("total_price") > double(threshold)),
        "price_per_unit": ratio("total_price", "quantity", RATIO_DIGITS),
        "has_discount": col("coupon_used"),
    }
    return orders.withColumns(features)


def featured_orders(cleaned_orders: DataFrame, threshold: float | None) -> DataFrame:
    """Add the label, the risk features and ``weekend_fraud``, which is for exploratory analysis only."""
    features_df = with_risk_features(with_label(cleaned_orders), threshold)
    return features_df.withColumn("weekend_fraud", col("is_weekend_order") * col(LABEL))


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns first, then indicators. Rejects any column in ``EXCLUDED_COLUMNS``."""

    numbers: list[str]
    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        leaked_columns = [
            name
            for name in (*self.numbers, *self.vocabulary.values)
            if name in EXCLUDED_COLUMNS
        ]
        if leaked_columns:
            raise ValueError(
                f"These columns reveal the label or identify an order: {leaked_columns}"
            )

    @classmethod
    def fit(cls, features_df: DataFrame) -> "FeatureLayout":
        """Fit on all non-excluded columns. Raise if any is not numeric, boolean or a known categorical column."""
        categorical_cols = [
            name for name in MODEL_CATEGORIES if name in features_df.columns
        ]
        fields = [
            field
            for field in features_df.schema
            if field.name not in (*EXCLUDED_COLUMNS, *categorical_cols)
        ]
        non_numeric = [
            field.name
            for field in fields
            if not isinstance(field.dataType, (NumericType, BooleanType))
        ]
        if non_numeric:
            raise ValueError(f"These feature columns are not numeric: {non_numeric}")
        return cls(
            [field.name for field in fields],
            Vocabulary.fit(features_df, categorical_cols),
        )

    @property
    def names(self) -> list[str]:
        return [*self.numbers, *self.vocabulary.names]

    def number_columns(self) -> list[Column]:
        """Return the numeric features as doubles, filling missing values with 0."""
        return [number_or_zero(name) for name in self.numbers]

    def vector(self) -> Column:
        """Return the dense feature vector as an array of doubles."""
        return concat(
            array(*self.number_columns()), *self.vocabulary.indicator_arrays()
        )

    def short_vector(self) -> Column:
        """Return the compact vector, with category indices instead of indicators; ``coding`` restores ``vector``."""
        return array(*self.number_columns(), *self.vocabulary.places()).cast(
            "array<double>"
        )

    @property
    def coding(self) -> FeatureEncoding:
        return FeatureEncoding(
            len(self.numbers), tuple(map(len, self.vocabulary.values.values()))
        )

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Compute the dot product of ``vector`` and ``weights`` without building the vector."""
        numeric_weights = weights[: len(self.numbers)]
        indicator_weights = weights[len(self.numbers) :]
        return weighted_sum(
            self.numbers, numeric_weights
        ) + self.vocabulary.weighted_sum(indicator_weights)


@dataclass(frozen=True)
class RiskFeatures:
    """Fitted parameters for transforming cleaned orders into classifier input."""

    threshold: float | None
    layout: FeatureLayout

    @classmethod
    def fit(cls, cleaned_orders: DataFrame) -> "RiskFeatures":
        """Fit the price threshold and the layout concurrently, since the layout doesn't depend on the threshold."""
        features_df = with_risk_features(cleaned_orders, threshold=None)
        fit_jobs = (
            lambda: high_value_threshold(cleaned_orders),
            lambda: FeatureLayout.fit(features_df),
        )
        return cls(*run_concurrently(cleaned_orders.sparkSession, *fit_jobs))
