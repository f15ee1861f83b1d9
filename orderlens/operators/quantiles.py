"""Exact order statistics and quantiles without a global sort or collecting a column into one task.

Spark's ``percentile`` keeps every distinct value in a single buffer. Here, the first scan counts values in log-scale
bins that are 2% wide to locate each target rank. Each further scan splits only the matching bins into 4,096 sub-bins,
until the rank is a bin's minimum or maximum. Small integers take one scan, prices in cents two, and a trillion distinct
values about five. All columns share the same scans, and only bin counts are shuffled or collected.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit, posexplode

from orderlens.functions.numbers import number
from orderlens.session import create_local_df

SUBDIVISIONS = 4_096
# These grouping keys map all doubles to fewer than 150,000 bins.
_LOG_BUCKET_EXPRS = ("sign(value)", "floor(50 * ln(abs(CAST(value AS DOUBLE))))")

Name = TypeVar("Name", bound=Hashable)


@dataclass(frozen=True)
class Ranked:
    """A column's non-null count and its values at selected zero-based ranks."""

    count: int
    at_rank: dict[int, float]

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated quantile, or ``None`` if there are no values."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.at_rank[math.floor(position)]
        upper = self.at_rank[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    def clipped(self, lower: float, upper: float) -> "Ranked":
        """Return the order statistics after capping. Capping preserves order, so no rescan is needed."""
        return Ranked(
            self.count,
            {
                rank: min(max(value, lower), upper)
                for rank, value in self.at_rank.items()
            },
        )


class _Bin(NamedTuple):
    """A bin of ``size`` values from one column, ranging from ``low`` to ``high`` and starting at ``first_rank``."""

    column_no: int
    first_rank: int
    low: float
    high: float
    size: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bin, or ``None`` if the bin must be subdivided to resolve it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def order_statistics(
    df: DataFrame,
    exprs: Mapping[Name, Column],
    choose_ranks: Callable[[dict[Name, int]], Mapping[Name, Iterable[int]]],
    subdivisions: int = SUBDIVISIONS,
) -> dict[Name, Ranked]:
    """Find the values at selected ranks for several expressions of the same numeric type, ignoring nulls.

    ``choose_ranks`` takes each expression's non-null count and returns the ranks to compute for it.
    """
    if not exprs:
        return {}
    values = df.select(
        posexplode(array(*exprs.values())).alias("column_no", "value")
    ).filter("value IS NOT NULL")
    coarse_bins = _count_bins(
        values.withColumn("first_rank", lit(0)), *_LOG_BUCKET_EXPRS
    )
    bins = {name: coarse_bins[i, 0] for i, name in enumerate(exprs)}
    counts = {name: sum(bin_.size for bin_ in bins[name]) for name in exprs}
    targets = [
        (name, rank) for name, ranks in choose_ranks(counts).items() for rank in ranks
    ]
    rank_bins = {
        (name, rank): _find_bin_for_rank(bins[name], rank) for name, rank in targets
    }

    while pending := [
        (name, rank)
        for (name, rank), bin_ in rank_bins.items()
        if bin_.value_at(rank) is None
    ]:
        sub_bins = _subdivide(values, {rank_bins[key] for key in pending}, subdivisions)
        rank_bins |= {
            (name, rank): _find_bin_for_rank(sub_bins[rank_bins[name, rank]], rank)
            for name, rank in pending
        }

    order_stats = {name: Ranked(count, {}) for name, count in counts.items()}
    for (name, rank), bin_ in rank_bins.items():
        order_stats[name].at_rank[rank] = bin_.value_at(rank)
    return order_stats


def exact_quantiles(
    df: DataFrame, exprs: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, Ranked]:
    """Compute the order statistics needed for the given quantiles of each expression."""

    def get_bounding_ranks(counts: dict[str, int]) -> dict[str, set[int]]:
        return {
            name: {
                round_fn(p * (count - 1))
                for p in probabilities
                for round_fn in (math.floor, math.ceil)
            }
            for name, count in counts.items()
            if count
        }

    return order_statistics(df, exprs, get_bounding_ranks)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Ranked]:
    """Compute exact quantiles of numeric columns, ignoring nulls and NaN."""
    return exact_quantiles(df, {name: number(name) for name in columns}, probabilities)


def column_quantile(df: DataFrame, name: str, probability: float) -> float | None:
    """Return an exact quantile of a numeric column, or ``None`` if it has no values."""
    return column_quantiles(df, [name], [probability])[name].quantile(probability)


def _count_bins(values: DataFrame, *keys: str) -> dict[tuple[int, int], list[_Bin]]:
    """Return ascending bins per ``column_no`` and ``first_rank``. The keys must define contiguous value ranges."""
    grouped = values.groupBy("column_no", "first_rank", *map(expr, keys))
    bin_stats = grouped.agg(
        expr("min(value) AS low"), expr("max(value) AS high"), expr("count(*) AS size")
    )
    bins = defaultdict(list)
    for column_no, base_rank, low, high, size in sorted(
        bin_stats.select(*_Bin._fields).collect()
    ):
        prev_bins = bins[column_no, base_rank]
        first_rank = (
            prev_bins[-1].first_rank + prev_bins[-1].size if prev_bins else base_rank
        )
        prev_bins.append(_Bin(column_no, first_rank, low, high, size))
    return bins


def _subdivide(
    values: DataFrame, bins: set[_Bin], subdivisions: int
) -> dict[_Bin, list[_Bin]]:
    value_type = dict(values.dtypes)["value"]
    schema = f"column_no int, first_rank bigint, low {value_type}, high {value_type}, size bigint"
    ranges = broadcast(create_local_df(values.sparkSession, sorted(bins), schema))
    in_range = values.join(ranges, "column_no").filter("value BETWEEN low AND high")
    bins_by_key = _count_bins(
        in_range, f"floor((value - low) / (high - low) * {subdivisions})"
    )
    sub_bins = {
        parent: bins_by_key[parent.column_no, parent.first_rank] for parent in bins
    }
    if any(
        sum(child.size for child in sub_bins[parent]) != parent.size for parent in bins
    ):
        raise RuntimeError(
            "The table changed between two scans; materialize it before asking for quantiles."
        )
    return sub_bins


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    return next(bin_ for bin_ in bins if rank < bin_.first_rank + bin_.size)
