"""Parquet and CSV tables, read with declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    raise_error,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import StructField

from orderlens.functions.columns import alias_columns, column
from orderlens.functions.dates import parse_timestamp
from orderlens.operators.ranking import with_row_ids
from orderlens.session import materialize
from orderlens.sources.conversions import convert
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.schemas import TABLE_SCHEMAS, TableSchema, to_ddl

# RFC 4180 with a header. An empty field, quoted or not, is null; text is neither trimmed nor unescaped.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spreadsheet headers that differ from the column name by more than case, spaces and underscores.
_COLUMN_ALIASES = {"date": "orderdate"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_dataset(
    spark: SparkSession, path: str, schema: TableSchema, optional: Sequence[str] = ()
) -> DataFrame:
    """Read a job's input with a declared schema: CSV if the path ends in ``.csv`` or ``.csv.gz``, else Parquet.

    Columns are matched by normalized name, so ``UnitPrice`` matches ``unit_price``. A missing path raises an error, as
    does a missing column that is not ``optional``, which Spark would otherwise fill with nulls. Columns are cast to
    their declared types, and a lossy cast raises an error. Date columns declared as strings may already be stored as
    dates or timestamps.
    """
    is_csv = path.rstrip("/").endswith((".csv", ".csv.gz"))
    raw_df = read_csv_text(spark, path) if is_csv else spark.read.parquet(path)
    fields = {
        name: raw_df.schema[raw_name]
        for name, raw_name in _resolve_column_names(raw_df, schema, optional).items()
    }
    typed_df = raw_df.select(
        *alias_columns(
            {
                name: _cast_to_declared_type(field, schema[name])
                for name, field in fields.items()
            }
        )
    )
    # Stage CSV as Parquet: jobs scan a few columns at a time, and each CSV scan would reparse the entire input.
    return (
        OutputFolder(spark, None, "csv").publish("parsed", typed_df)
        if is_csv
        else typed_df
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with all columns as strings. Files stay splittable unless any quoted field spans lines."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    is_multiline = not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()
    return spark.read.options(
        multiLine=is_multiline, mode="FAILFAST", **_CSV_OPTIONS
    ).csv(path)


def read_with_row_ids(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Like ``read_dataset``, but add the unique ``row_id`` needed for random sampling if the table has none."""
    df = read_dataset(spark, path, {"row_id": "bigint", **schema}, optional=["row_id"])
    return df if "row_id" in df.columns else materialize(with_row_ids(df))


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as CSV files with headers, serializing arrays as JSON. By default, fail if ``path`` exists."""
    json_cols = {
        name: to_json(column(name))
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    }
    df.withColumns(json_cols).write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_CSV_OPTIONS
    ).csv(path, mode)


def with_parsed_dates(raw_orders_df: DataFrame) -> DataFrame:
    """Parse a string ``order_date`` column to a timestamp. Invalid dates become null."""
    if dict(raw_orders_df.dtypes).get("order_date") != "string":
        return raw_orders_df
    return raw_orders_df.withColumn("order_date", parse_timestamp("order_date"))


def _resolve_column_names(
    raw_df: DataFrame, schema: TableSchema, optional: Sequence[str]
) -> dict[str, str]:
    """Map each schema column to its name in ``raw_df``, raising if a required column is missing."""
    by_normalized_name = {
        _normalize_column_name(raw_name): raw_name for raw_name in raw_df.columns
    }
    raw_names = {
        name: by_normalized_name.get(_normalize_column_name(name)) for name in schema
    }
    missing_cols = [
        name
        for name, raw_name in raw_names.items()
        if not raw_name and name not in optional
    ]
    if missing_cols:
        raise ValueError(
            f"The input lacks the columns {missing_cols}; it has {raw_df.columns}."
        )
    return {name: raw_name for name, raw_name in raw_names.items() if raw_name}


def _cast_to_declared_type(field: StructField, data_type: str) -> Column:
    source_type = field.dataType.simpleString()
    if data_type == "string" and source_type in ("date", "timestamp", "timestamp_ntz"):
        data_type = "timestamp_ntz"
    if source_type == data_type:
        return column(field.name)
    value, is_invalid = convert(field, data_type)
    source_text = column(field.name).cast("string")
    error_message = concat(
        lit(f"{field.name} must be of type {data_type}, but holds: "), source_text
    )
    return when(is_invalid, raise_error(error_message)).otherwise(value)


def _normalize_column_name(name: str) -> str:
    normalized = name.replace("_", "").replace(" ", "").lower()
    return _COLUMN_ALIASES.get(normalized, normalized)
