"""K-nearest-neighbor (KNN) imputation of missing numeric values.

Two rows can be compared only on columns that are non-null in both. Rows are therefore grouped by missingness pattern,
and each combination of target, shared columns and donor patterns becomes one search space in a single neighbor join.
Each space replicates its donors, so rows with a rare pattern (or all rows, if there would be too many spaces) instead
search one set of cells containing the donors of every pattern. Both strategies are exact and give the same estimates.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from orderlens.functions.columns import alias_columns, literal_array, double, quoted
from orderlens.functions.numbers import number
from orderlens.operators.cell_search import DISTANCE_DIGITS
from orderlens.operators.joins import join_small_lookup
from orderlens.operators.neighbor_blocks import merge_offers, nearest_in_blocks
from orderlens.operators.neighbors import NeighborSearch
from orderlens.operators.ranking import top_n_per_group
from orderlens.session import run_concurrently, materialize, create_local_df

N_DONORS = 5
# A pattern gets its own search spaces if it has this many distinct rows and the table has few enough patterns to route.
MIN_RECEIVERS = 4_096
MAX_ROUTED_PATTERNS = 256
MAX_SPACES = 48

_DONOR_MEAN = "try_divide(aggregate(neighbors.value, 0D, (total, value) -> total + value), size(neighbors))"


def estimate_from_complete_rows(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    n_donors: int = N_DONORS,
    slack: float = 0.0,
) -> DataFrame:
    """Return an ``estimate`` and its ``donor_row_ids`` (nearest first) for each ``row_id`` with a missing ``target``.

    Donors are rows where the target and all predictors are present. Distance is Euclidean over the receiving row's
    non-null predictors, with ties broken by the smaller ``row_id``. Rows without donors fall back to the column mean.
    """
    profile = _Gaps(df, [target, *predictors], mean_distance=False)
    row_id = col("row_id")
    if len(profile.patterns) > MAX_ROUTED_PATTERNS:
        raise ValueError(
            f"The helpers have over {MAX_ROUTED_PATTERNS} patterns of gaps; use fill_from_neighbors."
        )
    spaces = profile.spaces([0], [profile.complete], profile.patterns)
    receivers = df.filter(number(target).isNull())
    queries = profile.queries(spaces, receivers, row_id)
    donors = profile.donors(spaces, df, row_id)
    neighbors = NeighborSearch(n_donors, slack).nearest(queries, donors)
    estimates = neighbors.selectExpr(
        "id AS row_id", f"{_DONOR_MEAN} AS estimate", "neighbors.id AS donor_ids"
    )
    return receivers.join(estimates, "row_id", "left").select(
        "row_id",
        coalesce("estimate", double(profile.means[0])).alias("estimate"),
        coalesce("donor_ids", array()).alias("donor_row_ids"),
    )


def fill_from_neighbors(
    df: DataFrame,
    columns: Sequence[str],
    n_donors: int = N_DONORS,
    digits: int = DISTANCE_DIGITS,
) -> DataFrame:
    """Impute missing values in each of ``columns``, using the others as predictors.

    A donor must have the missing column and share at least one other non-null column with the receiving row. Distance
    is the mean squared difference over the shared columns, compared at ``digits`` decimals, with ties broken by the
    smaller value. Values without donors fall back to the column mean. Rows with the same values get the same estimates,
    so each distinct combination is searched once and no primary key is required.
    """
    profile = _Gaps(df, columns, mean_distance=True)
    values = alias_columns(dict(zip(columns, profile.values, strict=True)))
    has_missing = profile.pattern.contains("0")
    keyed = df.withColumn("_combination", when(has_missing, struct(*values)))
    # At most ``n_donors`` duplicates can be donors, and the first is the query for all of them; one shuffle does both.
    names = [quoted(name) for name in columns]
    donors = top_n_per_group(df.select(*values), names, names[:1], n_donors)
    ranked = donors.withColumn(
        "_copy", row_number().over(Window.partitionBy(*names).orderBy(names[0]))
    )
    # The IDs are nondeterministic, but stable once materialized.
    receiver_id = when(has_missing & (col("_copy") == 1), monotonically_increasing_id())
    rows = materialize(ranked.select(*names, receiver_id.alias("_id")))

    nearest = (
        f"slice(sort_array(filter(offers, offer -> offer.target = no)), 1, {n_donors})"
    )
    nearest_by_column = (
        f"transform(point, (number, no) -> IF(isnan(number), {nearest}, NULL))"
    )
    observed_values = {
        name: f"nanvl(point[{i}], NULL)" for i, name in enumerate(columns)
    }
    estimates = _find_candidate_donors(profile, rows, n_donors, digits).select(
        struct(*alias_columns(observed_values)).alias("_combination"),
        expr(
            f"transform({nearest_by_column}, neighbors -> {_DONOR_MEAN}) AS _estimates"
        ),
    )

    imputed = {
        name: coalesce(
            profile.values[i], col("_estimates")[i], double(profile.means[i])
        )
        for i, name in enumerate(columns)
    }
    joined = join_small_lookup(keyed, estimates, "_combination")
    return joined.withColumns(imputed).drop("_combination", "_estimates")


def _find_candidate_donors(
    profile: "_Gaps", rows: DataFrame, n_donors: int, digits: int
) -> DataFrame:
    """For each row with an ``_id``, return its ``point`` and candidate donors (``offers``), including the nearest."""
    receivers = rows.filter("_id IS NOT NULL")
    counts = (
        receivers.groupBy(profile.pattern).count().filter(col("count") >= MIN_RECEIVERS)
    )
    frequent = (
        dict(counts.collect())
        if len(profile.patterns) <= MAX_ROUTED_PATTERNS and digits == DISTANCE_DIGITS
        else {}
    )
    spaces = profile.spaces(
        range(len(profile.values)),
        profile.patterns,
        [int(pattern, 2) for pattern in frequent],
    )
    if len(spaces) > MAX_SPACES:
        frequent, spaces = {}, []
    is_routed = profile.pattern.isin(list(frequent))
    point = array(*(coalesce(value, lit(math.nan)) for value in profile.values)).alias(
        "point"
    )
    schema = "point array<double>, offers array<struct<target: bigint, distance: double, value: double>>"
    candidate_dfs = [create_local_df(rows.sparkSession, [], schema)]
    if spaces:
        # Give all donors the same ID so that ties are broken by value.
        queries = profile.queries(spaces, receivers, col("_id"))
        donors = profile.donors(spaces, rows, expr("0L"))
        target = literal_array([space.target for space in spaces], "array<bigint>")[
            col("space")
        ]
        arrays = (
            array_repeat(target, size("neighbors")).alias("target"),
            "neighbors.distance",
            "neighbors.value",
        )
        neighbors = (
            NeighborSearch(n_donors).nearest(queries, donors).select("id", *arrays)
        )
        query_points = receivers.filter(is_routed).select(col("_id").alias("id"), point)
        candidate_dfs.append(
            merge_offers(query_points.unionByName(neighbors, allowMissingColumns=True))
        )
    if not receivers.filter(~is_routed).isEmpty():
        points = rows.select(when(~is_routed, col("_id")).alias("id"), point)
        candidate_dfs.append(
            nearest_in_blocks(points, len(profile.values), n_donors, digits)
        )
    return reduce(DataFrame.union, candidate_dfs)


class _SearchSpace(NamedTuple):
    """Receiver patterns missing ``target`` and donor patterns that have it, overlapping in exactly ``shared``."""

    target: int
    shared: int
    givers: tuple[int, ...]
    receivers: list[int]


class _Gaps:
    """Missingness profile of a DataFrame: its column means and up to ``MAX_ROUTED_PATTERNS + 1`` distinct ``patterns``.

    A pattern is a bitmask where bit i is set if column i is present. DataFrames store it as a string of binary digits.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], mean_distance: bool):
        self.values = [number(name) for name in columns]
        self.mean_distance = mean_distance
        self.pattern = concat(
            *(
                when(value.isNull(), "0").otherwise("1")
                for value in reversed(self.values)
            )
        )
        self.complete = 2 ** len(columns) - 1
        patterns, [self.means] = run_concurrently(
            df.sparkSession,
            lambda: df.select(self.pattern).distinct().take(MAX_ROUTED_PATTERNS + 1),
            lambda: df.agg(array(*map(avg, self.values))).first(),
        )
        self.patterns = sorted(int(pattern, 2) for (pattern,) in patterns)

    def spaces(
        self,
        targets: Sequence[int],
        donor_patterns: Sequence[int],
        patterns: Sequence[int],
    ) -> list[_SearchSpace]:
        """Build all search spaces that pair ``patterns`` missing a target with comparable donor patterns."""
        receivers_by_space = defaultdict(list)
        for target in targets:
            donors = [pattern for pattern in donor_patterns if pattern >> target & 1]
            for receiver in (
                pattern for pattern in patterns if not pattern >> target & 1
            ):
                for shared_mask in sorted({receiver & donor for donor in donors} - {0}):
                    comparable_donors = tuple(
                        donor for donor in donors if receiver & donor == shared_mask
                    )
                    receivers_by_space[target, shared_mask, comparable_donors].append(
                        receiver
                    )
        return [
            _SearchSpace(*space, members)
            for space, members in receivers_by_space.items()
        ]

    def queries(
        self, spaces: Sequence[_SearchSpace], rows: DataFrame, row_id: Column
    ) -> DataFrame:
        return self._routed(spaces, [space.receivers for space in spaces], rows, row_id)

    def donors(
        self, spaces: Sequence[_SearchSpace], rows: DataFrame, row_id: Column
    ) -> DataFrame:
        return self._routed(spaces, [space.givers for space in spaces], rows, row_id)

    def _routed(
        self,
        spaces: Sequence[_SearchSpace],
        members: Sequence[Sequence[int]],
        rows: DataFrame,
        row_id: Column,
    ) -> DataFrame:
        """Replicate each row to every space whose ``members`` include its pattern, zeroing unshared coordinates."""
        routes = []
        for i, space in enumerate(spaces):
            weight = (
                1 / math.sqrt(space.shared.bit_count()) if self.mean_distance else 1.0
            )
            weights = [
                weight * (space.shared >> position & 1)
                for position in range(len(self.values))
            ]
            routes += [
                (f"{pattern:0{len(weights)}b}", i, space.target, weights)
                for pattern in members[i]
            ]
        routes_df = create_local_df(
            rows.sparkSession,
            routes,
            "pattern string, space int, target int, weights array<double>",
        )
        vectors = rows.select(
            *alias_columns(
                {"id": row_id, "numbers": array(*self.values), "pattern": self.pattern}
            )
        )
        point = array(
            *(
                expr(f"coalesce(numbers[{i}] * weights[{i}], 0D)")
                for i in range(len(self.values))
            )
        )
        routed = vectors.join(broadcast(routes_df), "pattern")
        return routed.select(
            "space", "id", expr("numbers[target] AS value"), point.alias("point")
        )
