"""Detect, count and cap outliers using interquartile range (IQR) fences, without dropping rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from orderlens.functions.columns import alias_columns, column, double
from orderlens.functions.numbers import clip, flag, number, percent, round_half_even
from orderlens.operators.quantiles import Ranked, column_quantiles
from orderlens.session import create_local_df

IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.5, 0.75)
# Approximate quantiles have a relative rank error of at most 1/10,000.
SKETCH_ACCURACY = 10_000

_COUNTS_SCHEMA = """column_name string, n_values bigint, q1 double, median_value double, q3 double,
                    lower_bound double, upper_bound double, n_outliers bigint, n_rows bigint"""

Bounds = Mapping[str, Sequence[float] | None]


@dataclass(frozen=True)
class Fences:
    """Each column's first quartile, median and third quartile; ``None`` for a column without values."""

    quartiles: dict[str, list[float] | None]
    multiplier: float = IQR_MULTIPLIER

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        multiplier: float = IQR_MULTIPLIER,
        precomputed: Mapping[str, Ranked] | None = None,
    ) -> "Fences":
        """Fit on exact, linearly interpolated quartiles. Columns in ``precomputed`` are not scanned."""
        order_stats = dict(precomputed or {})
        order_stats |= column_quantiles(
            df, [name for name in columns if name not in order_stats], QUARTILES
        )
        return cls.from_ranks({name: order_stats[name] for name in columns}, multiplier)

    @classmethod
    def estimate(
        cls, df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Fit on approximate quartiles in a single scan."""
        aggs = {
            name: percentile_approx(number(name), QUARTILES, SKETCH_ACCURACY)
            for name in columns
        }
        return cls(df.agg(*alias_columns(aggs)).first().asDict(), multiplier)

    @classmethod
    def from_ranks(
        cls, order_stats: Mapping[str, Ranked], multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        quartiles = {
            name: [*map(stats.quantile, QUARTILES)]
            for name, stats in order_stats.items()
            if stats.count
        }
        return cls({name: quartiles.get(name) for name in order_stats}, multiplier)

    @property
    def medians(self) -> dict[str, float | None]:
        return {
            name: quartiles and quartiles[1]
            for name, quartiles in self.quartiles.items()
        }

    @property
    def bounds(self) -> Bounds:
        """The lower and upper fence of each column."""
        return {
            name: quartiles and self._around(*quartiles)
            for name, quartiles in self.quartiles.items()
        }

    def _around(self, q1: float, _median: float, q3: float) -> tuple[float, float]:
        margin = self.multiplier * (q3 - q1)
        return q1 - margin, q3 + margin


def winsorize(df: DataFrame, bounds: Bounds, add_flags: bool = True) -> DataFrame:
    """Cap columns at their bounds, optionally flagging values strictly outside them in ``<column>_was_outlier``."""
    capped = {
        name: clip(number(name), *limits) if limits else number(name)
        for name, limits in bounds.items()
    }
    flags = {
        f"{name}_was_outlier": flag(value != number(name))
        for name, value in capped.items()
        if add_flags
    }
    return df.withColumns(capped | flags)


def outlier_stats_expr(fences: Fences) -> Column:
    """Build an aggregate that returns the ``outlier_counts`` rows as an array, for a table capped at ``fences``."""
    n_rows, structs = count("*"), []
    for name, quartiles in fences.quartiles.items():
        stats = [*quartiles, *fences.bounds[name]] if quartiles else [None] * 5
        n_outliers = count_if(column(f"{name}_was_outlier") == 1)
        stats_struct = struct(
            lit(name), count(column(name)), *map(double, stats), n_outliers, n_rows
        )
        structs.append(stats_struct.cast(f"struct<{_COUNTS_SCHEMA}>"))
    return array(*structs)


def outlier_counts(
    winsorized: DataFrame, fences: Fences, stats_rows: Sequence[Row] | None = None
) -> DataFrame:
    """Return the quartiles, fences and outlier count for each column of a table capped at ``fences``.

    Pass the collected result of ``outlier_stats_expr`` as ``stats_rows`` to avoid scanning the table.
    """
    if stats_rows is None:
        return winsorized.agg(inline(outlier_stats_expr(fences)))
    return create_local_df(winsorized.sparkSession, stats_rows, _COUNTS_SCHEMA)


def outlier_summary(counts: DataFrame, digits: int | None = None) -> DataFrame:
    """Format ``outlier_counts`` as an audit report, with outliers as a percentage of all rows."""
    return counts.withColumn("iqr", expr("q3 - q1")).select(
        "column_name",
        *(
            round_half_even(name, digits).alias(name)
            for name in ("q1", "q3", "iqr", "lower_bound", "upper_bound")
        ),
        "n_outliers",
        percent("n_outliers", "n_rows", 2).alias("pct_outliers"),
    )


def five_number_summaries(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the minimum, quartiles and maximum of each column, before and after capping."""
    probabilities = (0.0, *QUARTILES, 1.0)
    order_stats = column_quantiles(df, columns, probabilities)
    bounds = Fences.from_ranks(order_stats, multiplier).bounds
    rows = []
    for name, before in order_stats.items():
        after = before.clipped(*bounds[name]) if before.count else before
        for stage, stats in (("before", before), ("after", after)):
            rows.append((name, stage, stats.count, *map(stats.quantile, probabilities)))
    schema = """column_name string, stage string, n_values bigint,
                min_value double, q1 double, median_value double, q3 double, max_value double"""
    return create_local_df(df.sparkSession, rows, schema)
