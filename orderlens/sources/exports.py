"""Parse CSV order exports line by line into typed orders or rejected records.

Spark's CSV reader silently repairs stray quotes, so the line format is validated with a regex instead. All
transformations here are stateless and work on both batch and streaming DataFrames.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from orderlens.functions.dates import parse_timestamp
from orderlens.sources.schemas import ORDER_SCHEMA

OUTCOMES = SKIPPED, ACCEPTED, BAD_LAYOUT, BAD_NUMBER = (
    "skipped",
    "accepted",
    "bad_layout",
    "bad_number",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ORDER_SCHEMA) - 1}}}\z"
_NUMBER_PATTERNS = {
    "bigint": r"^-?[0-9]{1,18}\z",
    "double": r"^-?[0-9]{1,18}(\.[0-9]+)?\z",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, for accepted lines, the typed order columns.

    Headers and empty lines are skipped. A wrong field count or invalid quoting yields ``bad_layout``, and a malformed
    numeric field yields ``bad_number``. An unparseable date becomes null and does not reject the line.
    """
    text = col("line_text")
    fields = col("_fields")
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD_PATTERN})"))
    split_df = lines_df.withColumn(
        "_fields", when(text.rlike(_LINE_PATTERN), transform(raw_fields, _unquote))
    )

    values = {name: fields[position] for position, name in enumerate(ORDER_SCHEMA)}
    bad_number_flags = [
        ~values[name].rlike(_NUMBER_PATTERNS[dtype])
        for name, dtype in ORDER_SCHEMA.items()
        if dtype in _NUMBER_PATTERNS
    ]
    outcome = (
        when(expr("line_no = 1 OR line_text IS NULL OR line_text = ''"), SKIPPED)
        .when(fields.isNull(), BAD_LAYOUT)
        .when(reduce(or_, bad_number_flags), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED
    typed_cols = {
        name: when(is_accepted, _cast_value(values[name], dtype))
        for name, dtype in ORDER_SCHEMA.items()
    }
    return (
        split_df.withColumn("outcome", outcome).withColumns(typed_cols).drop("_fields")
    )


def accepted_orders(parsed_df: DataFrame) -> DataFrame:
    """Return the typed orders with their source line metadata."""
    return parsed_df.filter(col("outcome") == ACCEPTED).select(
        "line_id", "file_name", "line_no", *ORDER_SCHEMA
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and rejection reason."""
    rejected_df = parsed_df.filter(col("outcome").isin(BAD_LAYOUT, BAD_NUMBER))
    return rejected_df.selectExpr(
        "line_id", "file_name", "line_no", "line_text", "outcome AS reject_reason"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_value(value: Column, data_type: str) -> Column:
    return (
        parse_timestamp(value)
        if data_type == "timestamp_ntz"
        else value.cast(data_type)
    )
