"""Streaming jobs on the order change feed: cleaned events, current risk scores, and monthly and customer aggregates.

Each event is a full snapshot of one order and may supersede an earlier one at any time. Aggregation jobs upsert each
order's latest version into a table. Monthly totals are updated with deltas; affected customers are re-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, last_day, lit
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.columns import ColumnOrName, alias_columns, double
from orderlens.functions.numbers import number, percent, ratio
from orderlens.functions.orders import (
    AMOUNT_COLUMNS,
    CHECKOUT_FEATURES,
    LABEL,
    OUTLIER_FLAGS,
    coupon_or_default,
)
from orderlens.operators.customers import aggregate_customers
from orderlens.operators.features import with_checkout_features, with_label
from orderlens.operators.outliers import Fences, winsorize
from orderlens.plans.scoring import SCORE_COLUMNS, OrderScorer
from orderlens.session import create_local_df
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.schemas import to_ddl
from orderlens.sources.tables import read_table
from orderlens.sources.upserts import merge_latest, refresh_summary, refresh_totals
from orderlens.streaming.runner import (
    read_or_empty,
    deduplicate_events,
    start,
    state_on_disk,
    stream_table,
)

_VERSION = ("order_id", "sent_at", "event_id")
_MONTHLY_SHARES = {
    "weekend_pct": "is_weekend_order",
    "coupon_pct": "coupon_used",
    "problem_pct": LABEL,
}
_CUSTOMER_MEASURES = (
    "total_orders",
    "is_repeat_customer",
    "total_spend",
    "avg_order_value",
    "coupon_usage_rate",
    "fraud_proxy_rate",
    "unique_products",
    "first_order_date",
    "last_order_date",
)


def start_prepare_orders(
    events: DataFrame, fences: Fences, out: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates, imputes, featurizes and winsorizes events, appending to ``prepared_events``."""
    writer = (
        _prepare_events(events, fences)
        .writeStream.format("parquet")
        .option("path", out.path("prepared_events"))
    )
    with state_on_disk(out.spark):
        return start(writer, out, "prepare_orders", interval)


def stream_prepare_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all available events. Medians and outlier fences are fitted on ``raw_orders`` on the first run only."""
    out = OutputFolder(spark, output_dir, "cleaning-stream")
    if not out.has_saved("fences"):
        out.save(
            "fences",
            Fences.fit(read_table(spark, data_dir, "raw_orders"), AMOUNT_COLUMNS),
        )
    events = stream_table(spark, data_dir, "order_feed")
    fences = out.load("fences", Fences)
    start_prepare_orders(events, fences, out).awaitTermination()
    prepared = spark.read.schema(_prepare_events(events, fences).schema).parquet(
        out.path("prepared_events")
    )
    return prepared.select(
        "event_id",
        "order_id",
        *AMOUNT_COLUMNS,
        "coupon_code",
        *CHECKOUT_FEATURES,
        *OUTLIER_FLAGS
    )


def start_fraud_scores(
    events: DataFrame,
    scorer: OrderScorer,
    out: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the score of each order's latest version into ``current_scores``.

    Each batch reads only the files that contain its orders.
    """
    scores_table = _table(out, "current_scores", "order_id")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(scores_table, scorer.narrowed_to(batch).score(batch, _VERSION))

    return start(
        events.writeStream.foreachBatch(process_batch), out, "fraud_scores", interval
    )


def stream_fraud_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all available orders. The model is trained on the first run only, so scores stay comparable."""
    out = OutputFolder(spark, output_dir, "scoring-stream")
    if not OrderScorer.is_saved(out):
        OrderScorer.train(read_table(spark, data_dir, "cleaned_orders"), out)
    events = stream_table(spark, data_dir, "order_feed")
    scorer = OrderScorer.load(out)
    start_fraud_scores(events, scorer, out).awaitTermination()
    scores = read_or_empty(
        _table(out, "current_scores", "order_id"), like=scorer.score(events, _VERSION)
    )
    return scores.select("order_id", "event_id", *SCORE_COLUMNS)


def start_monthly_kpis(
    events: DataFrame, out: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains monthly counts and sums in ``monthly_kpis``; ``read_monthly_kpis`` derives rates."""
    orders_table = _table(out, "monthly_kpis_orders", "order_id")
    monthly_table = _table(out, "monthly_kpis", "month_end")
    measures = {
        "n_orders": lit(1),
        **{flag: col(flag) for flag in _MONTHLY_SHARES.values()},
        "n_priced": isnotnull("total_price").cast("int"),
        "total_price": col("total_price").cast("decimal(38, 15)"),
    }

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(orders_table, batch)
        refresh_totals(monthly_table, orders_table, measures)

    versions = _select_order_versions(
        events, last_day("order_date").alias("month_end"), "is_weekend_order"
    )
    return start(
        versions.writeStream.foreachBatch(process_batch), out, "monthly_kpis", interval
    )


def read_monthly_kpis(out: OutputFolder) -> DataFrame:
    """Return each month's order count, rates and average order value for the events processed so far."""
    monthly_table = _table(out, "monthly_kpis", "month_end")
    kpis = {name: percent(flag, "n_orders") for name, flag in _MONTHLY_SHARES.items()}
    kpis["avg_order_value"] = ratio(col("total_price").cast("double"), "n_priced")
    if not monthly_table.exists:
        column_types = {
            "month_end": "date",
            "n_orders": "bigint",
            **dict.fromkeys(kpis, "double"),
        }
        return create_local_df(out.spark, [], to_ddl(column_types))
    months_with_orders = monthly_table.read().filter(
        "month_end IS NOT NULL AND n_orders > 0"
    )
    return months_with_orders.select("month_end", "n_orders", *alias_columns(kpis))


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available events and return each month's order count, rates and average order value."""
    out = OutputFolder(spark, output_dir, "monthly-stream")
    start_monthly_kpis(
        stream_table(spark, data_dir, "order_feed"), out
    ).awaitTermination()
    return read_monthly_kpis(out)


def start_customer_totals(
    events: DataFrame, out: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one row per customer in ``customer_totals``.

    A customer is deleted when their only remaining order is reassigned.
    """
    orders_table = _table(out, "customer_totals_orders", "order_id")
    customers_table = _table(out, "customer_totals", "customer_id")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(orders_table, batch)
        refresh_summary(customers_table, orders_table, _customer_totals)

    return start(
        _select_customer_order_versions(events).writeStream.foreachBatch(process_batch),
        out,
        "customer_totals",
        interval,
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available events and return each customer's order count, spend and rates."""
    out = OutputFolder(spark, output_dir, "customer-stream")
    events = stream_table(spark, data_dir, "order_feed")
    start_customer_totals(events, out).awaitTermination()
    customers_table = _table(out, "customer_totals", "customer_id")
    return read_or_empty(
        customers_table, like=_customer_totals(_select_customer_order_versions(events))
    )


def _prepare_events(events: DataFrame, fences: Fences) -> DataFrame:
    imputed_columns = {
        name: coalesce(number(name), double(median))
        for name, median in fences.medians.items()
    }
    featurized = with_checkout_features(
        deduplicate_events(events).withColumns(imputed_columns)
    )
    return winsorize(featurized, fences.bounds).withColumn(
        "coupon_code", coupon_or_default()
    )


def _select_order_versions(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select only the columns needed for aggregation, to keep the stored orders table narrow."""
    enriched = with_label(with_checkout_features(events)).withColumn(
        "total_price", number("total_price")
    )
    return enriched.select(*_VERSION, "total_price", "coupon_used", LABEL, *columns)


def _select_customer_order_versions(events: DataFrame) -> DataFrame:
    return _select_order_versions(events, "customer_id", "order_date", "product")


def _customer_totals(orders: DataFrame) -> DataFrame:
    return aggregate_customers(
        orders.filter("customer_id IS NOT NULL"), _CUSTOMER_MEASURES
    )


def _table(out: OutputFolder, name: str, key: str) -> KeyedTable:
    return KeyedTable(out.spark, out.path(name), [key])
