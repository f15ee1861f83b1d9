"""Running totals and row numbers over groups of any size.

A window over a whole group runs in a single task. To avoid that, rows are split into buckets that are summed
independently, and the group-level window runs only over the subtotals, one row per bucket and group.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from orderlens.functions.columns import ColumnOrName, alias_columns
from orderlens.session import materialize, create_local_df

_ROWS_PER_BUCKET = 1_000_000


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """For each measure, add ``<name>`` (running total through the current row) and ``<name>_total`` (group total)."""
    # Range boundaries are sampled, so materialize them once to keep both downstream branches consistent.
    bucketed = materialize(
        _with_bucket(
            df.repartitionByRange(*group_by, *order_by), group_by, spark_partition_id()
        )
    )
    return _compute_bucketed_running_totals(bucketed, group_by, order_by, measures)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return running_totals(df, group_by, order_by, {name: lit(1)}).drop(f"{name}_total")


def with_unordered_row_number(
    df: DataFrame, group_by: Sequence[str], key: str, name: str, group_size: int
) -> DataFrame:
    """Like ``with_row_number``, in an arbitrary order set only by the unique ``key``. Nothing is materialized."""
    n_buckets = max(math.ceil(group_size / _ROWS_PER_BUCKET), 64)
    bucketed = _with_bucket(df, group_by, pmod(xxhash64(key), n_buckets))
    return _compute_bucketed_running_totals(
        bucketed, group_by, [key], {name: lit(1)}
    ).drop(f"{name}_total")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Prepend a unique ``row_id`` that depends on the table's content, not on its order or partitioning.

    Duplicate rows get consecutive ids, and a large group of duplicates is spread over several buckets.
    """
    keyed = df.withColumns(
        {"_content": xxhash64(*df.columns), "_source": spark_partition_id()}
    )
    sort_keys = ["_content", *df.columns, "_source"]
    # Positions are consecutive within a bucket, so the materialized rows only need an offset, not a second shuffle.
    position_cols = {
        "_band": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    bucketed = materialize(ordered.select(*df.columns, *alias_columns(position_cols)))
    offsets, next_id = [], 1
    for bucket, start, size in sorted(
        bucketed.groupBy("_band").agg(F.min("_place"), count("*")).collect()
    ):
        offsets.append((bucket, next_id - start))
        next_id += size
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "_band int, _offset bigint")
    )
    return bucketed.join(offsets_df, "_band").select(
        (col("_place") + col("_offset")).alias("row_id"), *df.columns
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Keep each group's first ``n`` rows. Spark applies the limit before the shuffle too, so large groups are safe."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def _with_bucket(
    df: DataFrame, group_by: Sequence[str], bucket_id: Column
) -> DataFrame:
    """Add a struct of the group columns and bucket id to serve as a null-safe join key."""
    return df.withColumn("_band", struct(*group_by, bucket_id.alias("_no")))


def _compute_bucketed_running_totals(
    bucketed: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    sums = {name: F.sum(measure) for name, measure in measures.items()}
    group_window = Window.partitionBy(*(col("_band")[name] for name in group_by))
    offset_window = group_window.orderBy("_band._no")
    offsets = {
        f"_{name}_before": F.sum(name).over(offset_window) - col(name)
        for name in measures
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in measures}
    bucket_stats = (
        bucketed.groupBy("_band")
        .agg(*alias_columns(sums))
        .select("_band", *alias_columns(offsets | totals))
    )

    row_window = (
        Window.partitionBy("_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"_{name}_before") + total.over(row_window)
        for name, total in sums.items()
    }
    return (
        bucketed.join(bucket_stats, "_band")
        .withColumns(running_sums)
        .drop("_band", *offsets)
    )
