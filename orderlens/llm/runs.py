"""Prefix sums over wide rows with a single shuffle, in pure Spark SQL.

A materialized projection of the table, with the sort key but no text, determines the boundaries and starting offsets of
the range partitions (runs). Full rows are then shuffled directly to their run. The boundaries are literals, so a
retried task sees the same rows, and a skewed group that dominates the table is spread over most of the runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, when

from orderlens.functions.columns import literal_array, count_leading
from orderlens.functions.draws import DEFAULT_SEED, uniform

_KEYS_PER_RUN = 64


def count_at_most(value: Column, sorted_array: Column, max_length: int) -> Column:
    """Count the entries <= ``value`` in a sorted array by binary search; return 0 for a null."""
    return count_leading(sorted_array, lambda entry: entry <= value, max_length)


@dataclass(frozen=True)
class Runs:
    """Range partitioning on ``key``, an integer array whose first element identifies the row's group."""

    cuts: list[list[int]]
    inherited: dict[str, list[int]]

    @classmethod
    def fit(cls, df: DataFrame, sum_cols: Sequence[str]) -> "Runs":
        """Plan one run per shuffle partition from a DataFrame with ``key``, ``size`` and the integer ``sum_cols``.

        Boundaries come from about 64 sampled keys per run and balance both row count and size. They do not affect
        the results.
        """
        n_runs = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_rows, total_size = df.agg(count("*"), F.sum("size")).first()
        weight = (col("size") / (total_size or 1) + 1 / (n_rows or 1)) / 2
        sample = df.filter(
            uniform(DEFAULT_SEED, "cuts", "key") < weight * (_KEYS_PER_RUN * n_runs)
        )
        keys = sorted(row.key for row in sample.select("key").distinct().collect())
        step = len(keys) // n_runs + 1
        boundaries = keys[step::step]

        # Only the group that spans a boundary carries its total into the next run.
        groups = [key[0] for key in boundaries]
        assigned = df.withColumn("run", _run_index(boundaries))
        boundary_rows = assigned.filter(
            col("key")[0] == get(literal_array(groups, "array<bigint>"), "run")
        )
        sums = boundary_rows.groupBy("run").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        sums_by_run = {row.run: row for row in sums.collect()}
        offsets = {name: [0] for name in sum_cols}
        for run, group in enumerate(groups):
            for name, totals in offsets.items():
                carry = totals[-1] if run and group == groups[run - 1] else 0
                totals.append(
                    carry + (sums_by_run[run][name] if run in sums_by_run else 0)
                )
        return cls(boundaries, offsets)

    def accumulate(self, df: DataFrame) -> DataFrame:
        """Sort the fitted table's rows by ``key`` and add ``<column>_before``, the exclusive prefix sum per group."""
        partitioned = df.withColumn("run", _run_index(self.cuts)).repartitionById(
            len(self.cuts) + 1, "run"
        )
        group = col("key")[0]
        first_groups = literal_array(
            [None, *(key[0] for key in self.cuts)], "array<bigint>"
        )
        window = (
            Window.partitionBy("run", group)
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        prefix_sums = {}
        for name, totals in self.inherited.items():
            offset = when(
                group == get(first_groups, "run"),
                get(literal_array(totals, "array<bigint>"), "run"),
            )
            prefix_sums[f"{name}_before"] = (
                offset.otherwise(0) + F.sum(name).over(window) - col(name)
            )
        return partitioned.withColumns(prefix_sums).drop("run")


def _run_index(boundaries: list[list[int]]) -> Column:
    return count_at_most(
        col("key"), literal_array(boundaries, "array<array<bigint>>"), len(boundaries)
    )
