"""Scheduled incremental merges of the change feed into persisted tables.

Pass both jobs the same ``output_dir`` on every run. The first run does the initial load and later runs only merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, when

from orderlens.functions.numbers import number
from orderlens.functions.orders import LABEL, coupon_used
from orderlens.operators.customers import aggregate_customers, with_recency_and_tenure
from orderlens.operators.features import with_label
from orderlens.operators.ranking import top_n_per_group
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table
from orderlens.sources.upserts import NULL_EVENT_COLUMNS, merge_latest, refresh_summary

_LABELED_COLUMNS = ("order_id", "customer_id", "order_status", "total_price", LABEL)
_SPEND_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_price",
    "coupon_used",
    LABEL,
)
_SPEND_MEASURES = (
    "total_orders",
    "total_spend",
    "avg_order_value",
    "std_order_value",
    "coupon_usage_rate",
    "fraud_proxy_rate",
)


def upsert_order_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one labeled row per order. Returns arrive weeks after the sale, and each one changes a training label."""
    table = KeyedTable(
        spark,
        OutputFolder(spark, output_dir, "labels").path("labeled_orders"),
        ["order_id"],
    )
    if not table.exists:
        latest_orders = top_n_per_group(
            read_table(spark, data_dir, "cleaned_orders"),
            ["order_id"],
            [desc("row_id")],
        )
        table.commit(
            with_label(latest_orders).selectExpr(
                *_LABELED_COLUMNS, *NULL_EVENT_COLUMNS, f"{LABEL} AS starting_label"
            )
        )
    events = with_label(read_table(spark, data_dir, "order_feed")).select(
        *_LABELED_COLUMNS, "sent_at", "event_id"
    )
    merge_latest(table, events, carried=["starting_label"])

    change_kind = (
        when(isnull("event_id"), "kept")
        .when(isnull("starting_label"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *_LABELED_COLUMNS,
        change_kind.alias("change_kind"),
        col("event_id").alias("last_event_id"),
        (col(LABEL) != col("starting_label")).eqNullSafe(True).alias("label_changed"),
    )


def refresh_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update customer features for new and corrected orders, with the same result as a full rebuild.

    Only affected customers are rewritten. Any new order changes recency for all customers, so the table stores the
    last order date and recency is computed at read time.
    """
    output = OutputFolder(spark, output_dir, "customer-refresh")
    orders = KeyedTable(spark, output.path("orders"), ["order_id"])
    customers = KeyedTable(spark, output.path("customers"), ["customer_id"])

    def summarize(df: DataFrame) -> DataFrame:
        return aggregate_customers(
            df, [*_SPEND_MEASURES, "first_order_date", "last_order_date"]
        )

    if not orders.exists:
        orders.commit(
            read_table(spark, data_dir, "featured_orders").selectExpr(
                *_SPEND_COLUMNS, *NULL_EVENT_COLUMNS
            )
        )
    refresh_summary(customers, orders, summarize)

    derived_columns = {
        "total_price": number("total_price"),
        "coupon_used": coupon_used(),
    }
    events = with_label(read_table(spark, data_dir, "order_feed")).withColumns(
        derived_columns
    )
    valid_events = events.filter("order_date IS NOT NULL AND total_price IS NOT NULL")
    merge_latest(orders, valid_events.select(*_SPEND_COLUMNS, "sent_at", "event_id"))
    refresh_summary(customers, orders, summarize)
    customer_features = with_recency_and_tenure(customers.read())
    return customer_features.select(
        "customer_id", *_SPEND_MEASURES, "recency_days", "tenure_days"
    )
