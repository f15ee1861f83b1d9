"""Aggregate orders into one behavior profile per customer.

Every aggregate uses a fixed-size buffer and is partially aggregated before the shuffle. Distinct counts and favorites are
derived from counts per category combination, never from a set per customer. This limits skew: the task that processes
the shared guest account receives one row per combination, regardless of how many orders the account has.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from orderlens.functions.columns import alias_columns, stack
from orderlens.functions.dates import full_days_between
from orderlens.operators.encoding import Vocabulary
from orderlens.operators.features import FeatureLayout
from orderlens.operators.ranking import top_n_per_group
from orderlens.session import run_concurrently, materialize

TOP_FAVORITES = 5
OTHER = "Other"


class _Mean(NamedTuple):
    """Aggregate spec for the mean of a column, ignoring nulls."""

    column: str


MEASURE_AGGREGATES = {
    "total_orders": "count(*)",
    "total_spend": "coalesce(sum(total_price), 0D)",
    "avg_order_value": _Mean("total_price"),
    "std_order_value": "coalesce(stddev_samp(total_price), 0D)",
    "avg_quantity": _Mean("quantity"),
    "avg_unit_price": _Mean("unit_price"),
    "avg_items_in_cart": _Mean("items_in_cart"),
    "avg_cart_fill_ratio": _Mean("cart_fill_ratio"),
    "avg_price_per_unit": _Mean("price_per_unit"),
    "avg_item_value": _Mean("avg_item_value"),
    "coupon_usage_rate": _Mean("coupon_used"),
    "weekend_order_rate": _Mean("is_weekend_order"),
    "high_value_order_rate": _Mean("is_high_value"),
    "fraud_proxy_rate": _Mean("is_fraud"),
    "unique_products": "count(DISTINCT product)",
    "unique_payment_methods": "count(DISTINCT payment_method)",
    "avg_order_month": _Mean("order_month"),
    "avg_order_day_of_week": _Mean("order_day_of_week"),
}
HISTORY_AGGREGATES = {
    "first_order_date": "min(order_date)",
    "last_order_date": "max(order_date)",
    "is_repeat_customer": "CAST(count(*) > 1 AS INT)",
}
NUMERIC_FEATURES = (
    *MEASURE_AGGREGATES,
    "recency_days",
    "tenure_days",
    "is_repeat_customer",
)
FAVORITE_COLUMNS = {
    "top_product": "product",
    "top_payment": "payment_method",
    "top_referral": "referral_source",
}
_DISTINCT_COUNT_COLUMNS = {
    "unique_products": "product",
    "unique_payment_methods": "payment_method",
}

# These have near-zero variance when most customers order once, so scaling would let a few outliers dominate distances.
FREQUENCY_FEATURES = (
    "total_orders",
    "is_repeat_customer",
    "tenure_days",
    "std_order_value",
)
# Features used to describe a segment.
PROFILE_FEATURES = (
    "avg_order_value",
    "total_spend",
    "coupon_usage_rate",
    "weekend_order_rate",
    "high_value_order_rate",
    "fraud_proxy_rate",
    "avg_quantity",
    "unique_products",
)


def aggregate_customers(orders: DataFrame, aggregate_names: Sequence[str]) -> DataFrame:
    """Compute the named ``MEASURE_AGGREGATES`` and ``HISTORY_AGGREGATES`` per ``customer_id``. Null IDs form one group."""
    aggregates = {
        name: (MEASURE_AGGREGATES | HISTORY_AGGREGATES)[name]
        for name in aggregate_names
    }
    mean_columns = {
        name: aggregate.column
        for name, aggregate in aggregates.items()
        if isinstance(aggregate, _Mean)
    }
    # ``avg`` would shuffle a count with every sum. Null counts are almost all 0, so they compress to nearly nothing.
    sums = {
        name: f"sum(CAST({column} AS DOUBLE))" for name, column in mean_columns.items()
    }
    null_counts = {
        f"{name}_gaps": f"count_if({column} IS NULL)"
        for name, column in mean_columns.items()
    }
    totals = orders.groupBy("customer_id").agg(
        *alias_columns(aggregates | sums | null_counts | {"n_orders": "count(*)"})
    )
    means = {
        name: expr(f"try_divide({name}, n_orders - {name}_gaps)")
        for name in mean_columns
    }
    return totals.withColumns(means).select("customer_id", *aggregates)


def with_recency_and_tenure(customer_metrics: DataFrame) -> DataFrame:
    """Add recency (full days since the last order) and tenure (full days from first to last); drop null customer IDs.

    Recency is relative to the day after the latest order overall, including orders without a customer.
    """
    # Collect as a string, since a Python datetime would pick up a time zone on the round trip.
    max_order_date = customer_metrics.selectExpr(
        "CAST(max(last_order_date) AS STRING)"
    ).first()[0]
    duration_columns = {
        "recency_days": full_days_between(
            "last_order_date", lit(max_order_date).cast("timestamp_ntz")
        )
        + 1,
        "tenure_days": full_days_between("first_order_date", "last_order_date"),
    }
    return customer_metrics.filter("customer_id IS NOT NULL").withColumns(
        duration_columns
    )


def get_customer_favorites(orders: DataFrame, top_n: int = TOP_FAVORITES) -> DataFrame:
    """Return one row per customer and category column: the mode, its order count and the bucketed value for modeling."""
    modes = materialize(_aggregate_category_modes(orders))
    vocabulary = _build_favorites_vocabulary(modes, top_n)
    stack_rows = [
        (
            category,
            col(f"{category}.value"),
            col(f"{category}.n_orders"),
            _bucket_rare_values(category, vocabulary.values[name]),
        )
        for name, category in FAVORITE_COLUMNS.items()
    ]
    return modes.select(
        "customer_id",
        stack(stack_rows, "column_name, preferred_value, n_orders, kept_value"),
    )


@dataclass(frozen=True)
class Customers:
    """A materialized table of each customer's profile and first order date, plus the vocabulary of favorite values."""

    table: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def from_orders(cls, orders: DataFrame, top_n: int = TOP_FAVORITES) -> "Customers":
        customer_metrics = aggregate_customers(
            orders,
            [
                name
                for name in MEASURE_AGGREGATES | HISTORY_AGGREGATES
                if name not in _DISTINCT_COUNT_COLUMNS
            ],
        )
        # Both sides are already partitioned by customer after aggregation, so the sort-merge join needs no extra shuffle.
        joined = materialize(
            customer_metrics.join(
                _aggregate_category_modes(orders).hint("merge"), "customer_id", "left"
            )
        )
        customers, vocabulary = run_concurrently(
            orders.sparkSession,
            lambda: with_recency_and_tenure(joined),
            lambda: _build_favorites_vocabulary(joined, top_n),
        )
        derived_columns = {
            name: col(f"{category}.n_distinct")
            for name, category in _DISTINCT_COUNT_COLUMNS.items()
        }
        derived_columns |= {
            name: _bucket_rare_values(category, vocabulary.values[name])
            for name, category in FAVORITE_COLUMNS.items()
        }
        table = customers.withColumns(derived_columns).selectExpr(
            "customer_id", *NUMERIC_FEATURES, *FAVORITE_COLUMNS, "first_order_date"
        )
        return cls(table, vocabulary)

    @property
    def profiles(self) -> DataFrame:
        """The customer ID, numeric features and three favorite columns."""
        return self.table.drop("first_order_date")

    def layout(self, exclude: Sequence[str] = FREQUENCY_FEATURES) -> FeatureLayout:
        """Return the feature layout used for clustering."""
        return FeatureLayout(
            [name for name in NUMERIC_FEATURES if name not in exclude], self.vocabulary
        )


def _aggregate_category_modes(orders: DataFrame) -> DataFrame:
    """Compute a struct per customer and category column: the most frequent ``value``, its ``n_orders`` and ``n_distinct``."""
    customer_orders = orders.filter("customer_id IS NOT NULL")
    # Shuffle all category columns in a single row, and explode them only after repartitioning by customer.
    combination_counts = (
        customer_orders.groupBy("customer_id", *FAVORITE_COLUMNS.values())
        .count()
        .repartition("customer_id")
    )
    explode_expr = posexplode(array(*FAVORITE_COLUMNS.values())).alias(
        "column_no", "value"
    )
    exploded = combination_counts.select("customer_id", "count", explode_expr)
    # A window shares its sort with the aggregation below, whereas another groupBy would also need hash tables.
    value_window = Window.partitionBy("customer_id", "column_no", "value").orderBy(
        "value"
    )
    window_columns = {
        "count": F.sum("count").over(value_window),
        "copy_no": row_number().over(value_window),
    }
    value_counts = exploded.withColumns(window_columns).filter("copy_no = 1")
    structs = {}
    for column_no, category in enumerate(FAVORITE_COLUMNS.values()):
        is_category_value = (col("column_no") == column_no) & isnotnull("value")
        fields = {
            "value": F.min(when(is_category_value, expr("struct(-count, value)")))[
                "value"
            ],
            "n_orders": F.max(when(is_category_value, col("count")).otherwise(0)),
            "n_distinct": count_if(is_category_value),
        }
        structs[category] = struct(*alias_columns(fields))
    return value_counts.groupBy("customer_id").agg(*alias_columns(structs))


def _build_favorites_vocabulary(modes: DataFrame, top_n: int) -> Vocabulary:
    """Build a vocabulary of the ``top_n`` favorites per column, plus ``OTHER`` if any favorite is null or not among them."""
    stack_rows = [
        (name, col(f"{category}.value")) for name, category in FAVORITE_COLUMNS.items()
    ]
    customer_counts = (
        modes.filter("customer_id IS NOT NULL")
        .select(stack(stack_rows, "name, value"))
        .groupBy("name", "value")
        .count()
    )
    top_rows = top_n_per_group(
        customer_counts, ["name"], [isnull("value"), desc("count"), "value"], top_n + 1
    ).collect()
    values_by_column = {}
    for name in FAVORITE_COLUMNS:
        column_rows = [row for row in top_rows if row["name"] == name]
        ranked = sorted(
            (-row["count"], row["value"])
            for row in column_rows
            if row["value"] is not None
        )
        top_values = {value for _, value in ranked[:top_n]}
        values_by_column[name] = sorted(
            top_values | {OTHER} if len(column_rows) > len(top_values) else top_values
        )
    return Vocabulary(values_by_column)


def _bucket_rare_values(category: str, allowed_values: Sequence[str]) -> Column:
    favorite = col(f"{category}.value")
    return when(favorite.isin(list(allowed_values)), favorite).otherwise(OTHER)
