"""Data profiling reports: column overviews, missing values, frequencies, volumes and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from orderlens.functions.columns import alias_columns, column, stack, string_array
from orderlens.functions.numbers import (
    number,
    percent,
    present_value,
    round_half_even,
    round_mean,
)
from orderlens.functions.orders import LABEL
from orderlens.operators.ranking import running_totals
from orderlens.session import create_local_df

HISTOGRAM_BINS = 30
# Display names for classes 0 and 1 in reports.
CLASS_LABELS = ("Legitimate (0)", "Fraud-proxy (1)")
# A theta sketch of the 2**14 smallest hashes is exact up to that many distinct values and within about 1% above it.
_SKETCH_LG_CONFIG_K = 14


def overview(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Return each column's type, missing count and distinct count, ranked by descending missing percentage."""
    counts = _approx_counts(df) if approximate else _exact_counts(df)
    names, types = zip(*df.dtypes, strict=True)
    position = col("position")
    pct_missing = percent("n_missing", "n_rows", 2)
    return counts.select(
        string_array(names)[position].alias("column_name"),
        string_array(data_type.removesuffix("_ntz") for data_type in types)[
            position
        ].alias("data_type"),
        "n_missing",
        pct_missing.alias("pct_missing"),
        "n_unique",
        row_number()
        .over(Window.orderBy(pct_missing.desc(), position))
        .alias("report_rank"),
    )


def _exact_counts(df: DataFrame) -> DataFrame:
    """Count every column's distinct values in one shuffle by unpivoting to one value column per data type."""
    value_cols = {
        data_type: f"slot_{i}"
        for i, data_type in enumerate(sorted({dtype for _, dtype in df.dtypes}))
    }
    stack_rows = [
        (
            i,
            *(
                (
                    present_value(field)
                    if field.dataType.simpleString() == data_type
                    else None
                )
                for data_type in value_cols
            ),
        )
        for i, field in enumerate(df.schema)
    ]
    values = df.select(stack(stack_rows, ", ".join(["position", *value_cols.values()])))
    is_missing = " AND ".join(f"{name} IS NULL" for name in value_cols.values())
    counts = (
        values.groupBy(*values.columns)
        .count()
        .selectExpr("position", "count", f"{is_missing} AS is_missing")
    )

    zero_counts = [(i, 0, True) for i in range(len(stack_rows))]
    placeholders = create_local_df(
        df.sparkSession, zero_counts, "position int, count bigint, is_missing boolean"
    )
    aggs = {
        "n_rows": "sum(count)",
        "n_missing": "sum(count) FILTER (WHERE is_missing)",
        "n_unique": "count_if(NOT is_missing)",
    }
    return counts.union(placeholders).groupBy("position").agg(*alias_columns(aggs))


def _approx_counts(df: DataFrame) -> DataFrame:
    n_rows, structs = count("*"), []
    for value in map(present_value, df.schema):
        sketch = theta_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_LG_CONFIG_K
        )
        structs.append(
            struct(n_rows, n_rows - count(value), theta_sketch_estimate(sketch))
        )
    by_column = df.agg(array(*structs).alias("lines")).selectExpr(
        "posexplode(lines) AS (position, line)"
    )
    return by_column.select("position", "line.*").toDF(
        "position", "n_rows", "n_missing", "n_unique"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows for each combination of missing columns."""
    null_flags = {
        f"gap_{i}": present_value(field).isNull() for i, field in enumerate(df.schema)
    }
    names = array(
        *(
            when(column(flag), name)
            for flag, name in zip(null_flags, df.columns, strict=True)
        )
    )
    patterns = (
        df.groupBy(*alias_columns(null_flags))
        .count()
        .withColumn("names", array_compact(names))
    )
    return patterns.select(
        array_join("names", ",").alias("missing_columns"),
        size("names").alias("n_missing_columns"),
        col("count").alias("n_rows"),
        percent("count", df.selectExpr("count(*)").scalar()).alias("pct_rows"),
    )


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, converting NaN to null."""
    numeric_df = df.select(*map(number, columns)).toDF(*columns)
    return numeric_df.unpivot([], None, "column_name", "value")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation and range of each numeric column, including empty ones."""
    placeholders = create_local_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value double",
    )
    aggs = {
        "n_values": "count(value)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return (
        unpivot_numeric_columns(df, columns)
        .union(placeholders)
        .groupBy("column_name")
        .agg(*alias_columns(aggs))
    )


def mode_frequency_ratio(
    df: DataFrame, columns: Sequence[str], digits: int = 6
) -> DataFrame:
    """Return the fraction of each column's values that equal its mode. A ratio near 1 means it is almost constant."""
    values = unpivot_numeric_columns(df, columns).filter("value IS NOT NULL")
    counts = values.groupBy("column_name", round_half_even("value", digits)).count()
    return counts.groupBy("column_name").agg(
        expr("max(count) / sum(count) AS top_share")
    )


def category_frequencies(
    df: DataFrame, columns: Sequence[str], digits: int | None = 1
) -> DataFrame:
    """Return the row count, percentage and rank of each string column's distinct values, at any cardinality."""
    unpivoted = df.unpivot([], list(columns), "column_name", "category").filter(
        "category IS NOT NULL"
    )
    counts = unpivoted.groupBy("column_name", "category").agg(
        count("*").alias("n_rows")
    )
    measures = {"place": lit(1), "seen": "n_rows"}
    return running_totals(
        counts, ["column_name"], [desc("n_rows"), "category"], measures
    ).select(
        "column_name",
        "category",
        "n_rows",
        percent("n_rows", "seen_total", digits).alias("pct"),
        col("place").cast("int").alias("mix_rank"),
    )


def monthly_volume(orders: DataFrame) -> DataFrame:
    """Count orders per calendar month from the first to the last, filling months without orders with 0."""
    months = orders.groupBy(trunc("order_date", "month").alias("month")).count()
    # An unpartitioned window is safe: one row per month is under 120,000 rows. The null month explodes to no rows.
    months = months.withColumn(
        "next_month", lead("month").over(Window.orderBy("month"))
    )
    month_range = expr(
        "sequence(month, coalesce(add_months(next_month, -1), month), INTERVAL 1 MONTH)"
    )
    return months.withColumn("covered", explode(month_range)).selectExpr(
        "last_day(covered) AS month_end", "IF(covered = month, count, 0) AS n_orders"
    )


def compute_order_kpis(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Return one row with the order count, weekend, coupon and repeat rates, mean order value and mean cart fill."""
    pct_digits, mean_digits = (1, 2) if rounded else (None, None)
    rates = {
        "weekend_pct": "is_weekend_order",
        "coupon_pct": "coupon_used",
        "repeat_pct": "is_repeat_customer",
    }
    means = {"avg_order_value": "total_price", "avg_cart_fill_ratio": "cart_fill_ratio"}
    n_orders = count("*")
    return orders.agg(
        n_orders.alias("n_orders"),
        *(
            percent(count_if(col(flag) == 1), n_orders, pct_digits).alias(name)
            for name, flag in rates.items()
        ),
        *(
            round_mean(avg(measure), mean_digits).alias(name)
            for name, measure in means.items()
        ),
    )


def label_balance(labeled: DataFrame) -> DataFrame:
    """Return the row count and percentage of each class present in the data."""
    counts = labeled.groupBy(LABEL).agg(count("*").alias("n_rows"))
    return counts.select(
        LABEL,
        string_array(CLASS_LABELS)[col(LABEL)].alias("class_label"),
        "n_rows",
        percent("n_rows", F.sum("n_rows").over(Window.partitionBy()), 2).alias("pct"),
    )


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each column's range (1 wide if constant), including empty bins."""
    values = unpivot_numeric_columns(df, columns).filter("value IS NOT NULL")
    min_max = (
        values.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    )
    bounds = [
        (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
        for name, low, high in min_max
    ]
    ranges = create_local_df(
        df.sparkSession, bounds, "column_name string, low double, high double"
    )

    low = col("low")
    width = col("high") - col("low")
    bin_no = col("bin_no")
    bin_expr = least(
        floor(try_divide(col("value") - low, width) * bins).cast("int"), lit(bins - 1)
    )
    binned = values.join(broadcast(ranges), "column_name").withColumns(
        {"bin_no": bin_expr, "n_rows": lit(1)}
    )
    all_bins = ranges.select("*", explode(sequence(lit(0), lit(bins - 1))), lit(0))
    counts = (
        binned.drop("value")
        .union(all_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts.select(
        "column_name",
        "bin_no",
        (low + bin_no * width / bins).alias("lower_edge"),
        (low + (bin_no + 1) * width / bins).alias("upper_edge"),
        "n_rows",
    )
