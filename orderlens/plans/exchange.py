"""Ingest order tables from external systems and export cleaned orders to them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, lit, size, struct, when

from orderlens.functions.columns import alias_columns, column
from orderlens.sources.conversions import Converted, convert
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.schemas import ORDER_SCHEMA, TABLE_SCHEMAS
from orderlens.sources.tables import (
    read_dataset,
    read_table,
    table_path,
    with_parsed_dates,
    write_csv,
)

ORDER_SOURCES = ("raw_orders", "marketplace_orders", "cleaned_orders")


def conform(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Conform the named sources to the order schema and union them, adding a ``source_table`` column.

    Missing columns are filled with null and extra columns are dropped. A value that cannot be cast losslessly becomes
    null; its column is then listed in ``lossy_columns``, and ``refusals`` records the original value and the reason.
    """
    return reduce(
        DataFrame.union,
        (_conform_source(name, source_df) for name, source_df in sources.items()),
    )


def conform_order_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the three order sources, publishing valid rows to ``orders`` for cleaning and quarantining the rest."""
    conformed_df = conform(
        {name: spark.read.parquet(table_path(data_dir, name)) for name in ORDER_SOURCES}
    )
    is_valid = size("lossy_columns") == 0
    tables = {
        "orders": conformed_df.filter(is_valid).drop("refusals"),
        "quarantined_orders": conformed_df.filter(~is_valid),
    }
    published = OutputFolder(spark, output_dir, "conforming").publish_all(tables)
    return published["orders"].union(published["quarantined_orders"].drop("refusals"))


def exchange_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned orders to CSV and read them back. Empty strings and NaN become null; nothing else changes."""
    path = OutputFolder(spark, output_dir, "handoff").path("cleaned_orders.csv")
    write_csv(read_table(spark, data_dir, "cleaned_orders"), path, mode="overwrite")
    return read_dataset(spark, path, TABLE_SCHEMAS["cleaned_orders"])


def _conform_source(source_name: str, source_df: DataFrame) -> DataFrame:
    source_df = with_parsed_dates(source_df)
    conversions = {
        name: Converted(lit(None).cast(data_type), lit(False))
        for name, data_type in ORDER_SCHEMA.items()
    }
    error_exprs = []
    for name in (name for name in ORDER_SCHEMA if name in source_df.columns):
        conversions[name] = convert(source_df.schema[name], ORDER_SCHEMA[name])
        error_fields = {
            "column_name": lit(name),
            "stored_value": column(name).cast("string"),
        }
        error_fields["reason"] = lit(f"is not exactly a {ORDER_SCHEMA[name]}")
        error_exprs.append(
            when(conversions[name].is_refused, struct(*alias_columns(error_fields)))
        )
    values = {name: conversion.value for name, conversion in conversions.items()}
    errors = array_compact(array(*error_exprs))
    return source_df.select(
        *alias_columns(
            {
                "source_table": lit(source_name),
                **values,
                "lossy_columns": errors.column_name,
                "refusals": errors,
            }
        )
    )
