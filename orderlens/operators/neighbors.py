"""A k-nearest-neighbor join that avoids a cross join.

Donors (candidate neighbors) are partitioned into spatial cells. The first shuffle sends each query to its own cell,
where the k nearest donors give an upper bound on its k-th distance. The second shuffle sends it only to other cells
whose bounding box is within that bound. The result is exact: a pruned cell cannot contain a nearer donor.

Skew is handled in three ways. Only the first k donors at the same point can be selected, so the rest are dropped before
the shuffle. A cell with many queries is searched by several tasks. A cell with too many donors is split into blocks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from orderlens.functions.columns import alias_columns
from orderlens.functions.draws import DEFAULT_SEED, uniform
from orderlens.operators.cell_search import RESULT_SCHEMA, VISIT_SCHEMA, CellSearch
from orderlens.operators.cells import BoundingBoxTree, SplitTree, midpoint, split_space
from orderlens.operators.encoding import FeatureEncoding
from orderlens.operators.ranking import top_n_per_group
from orderlens.operators.vectors import (
    apply_per_task,
    moments_by_group,
    summary,
    to_matrix,
)
from orderlens.session import materialize, create_local_df

APPROXIMATE_SLACK = 0.25
SAMPLED_PER_CELL = 32

_SAMPLED_PER_RARE_FLAG = 8
_RESULT_COLUMNS = ("space", "id", "point", "neighbors", "task")
_BRANCH_SCHEMA = "cell int, axis array<bigint>, cut array<double>, child array<bigint>"


class SearchLimits(NamedTuple):
    """Size limits that bound memory usage. They affect how work is split, but never the result of an exact search."""

    cell_donors: int = 65_536
    cells: int = 2**17
    task_values: int = 2**24
    task_queries: int = 32_768


class RowCounts(NamedTuple):
    """Donor and query row counts for a space or cell."""

    donors: int
    queries: int


class _RareFlag(NamedTuple):
    """A binary feature with distant values. Only ``n_donors`` have this ``value``; ``cut`` is the scaled threshold."""

    n_donors: int
    axis: int
    value: float
    cut: float


@dataclass(frozen=True)
class NeighborSearch:
    """Finds the ``k`` nearest donors by Euclidean distance.

    A positive ``slack`` prunes more cells and makes the search approximate: each returned neighbor is at most
    ``1 + slack`` times as far as the true neighbor of that rank. ``divisors`` has one row per space and scales points
    before they are compared. ``keep_points`` includes the query and neighbor points in the result.

    ``members`` lets one search cover overlapping donor sets: a donor is in set ``s`` if ``members[value, s]``.
    ``divisors`` then has one row per set, no points are kept, and the result is read by ``nearest_others_by_set``.
    """

    k: int
    slack: float = 0.0
    divisors: np.ndarray | None = None
    keep_points: bool = False
    limits: SearchLimits = SearchLimits()
    members: np.ndarray | None = None

    def nearest(self, queries: DataFrame, donors: DataFrame) -> DataFrame:
        """Join each query to its nearest donors in the same ``space``.

        Both inputs have ``space`` (a small int), ``id`` (bigint) and ``point`` (fixed-length array of non-null
        doubles); donors also have a double ``value``. The result has the query key ``(space, id)``, ``point`` and
        ``neighbors``: structs of squared ``distance``, ``id``, ``value`` and ``point``, sorted by those fields.
        Queries in a space without donors are dropped. Each ``task`` identifies a small batch of nearby queries.
        """
        # Group on two hashes of the point (96 bits in total) to keep the key short.
        digests = {"_digest": xxhash64("point"), "_check": F.hash("point")}
        dedup_keys = (
            ["space", *digests]
            if self.members is None
            else ["space", "value", *digests]
        )
        donors = top_n_per_group(
            donors.withColumns(digests), dedup_keys, ["id", "value"], self.k
        )
        donors = donors.selectExpr("space", "false AS is_query", "id", "value", "point")
        # For query rows, value holds the tightest known upper bound on the k-th distance.
        rows = materialize(
            donors.union(
                queries.select("space", lit(True), "id", lit(math.inf), "point")
            )
        )

        aggs = {
            "donors": "count_if(NOT is_query)",
            "queries": "count_if(is_query)",
            "width": "max(size(point))",
        }
        spaces = sorted(
            rows.groupBy("space")
            .agg(*alias_columns(aggs))
            .filter("donors > 0 AND queries > 0")
            .collect()
        )
        if not spaces:
            return create_local_df(rows.sparkSession, [], RESULT_SCHEMA)
        row_counts = {
            space.space: RowCounts(space.donors, space.queries) for space in spaces
        }
        return _CellJoin(self, row_counts, spaces[0].width).run(rows)

    def nearest_others(self, points: DataFrame) -> DataFrame:
        """Run ``nearest`` as a self-join. A row never matches itself, but can match other rows at the same point."""
        matches = replace(self, k=self.k + 1).nearest(
            points, points.withColumn("value", lit(0.0))
        )
        others = F.filter("neighbors", lambda neighbor: neighbor["id"] != col("id"))
        return matches.withColumn("neighbors", F.slice(others, 1, self.k))

    def nearest_others_by_set(self, points: DataFrame) -> DataFrame:
        """Return the nearest other members' ``ids`` per ``id`` and ``set_no``, including sets the row is not in."""
        matches = replace(self, k=self.k + 1).nearest(points, points)
        lists = matches.selectExpr(
            "space",
            "id",
            "task",
            "neighbors.id ids",
            "CAST(neighbors.value AS ARRAY<INT>) sets",
        )
        by_set = lists.withColumn(
            "set_no", explode(lit(list(range(self.members.shape[1]))))
        )
        # Each set's neighbors are contiguous, and a slice is much cheaper than a filter.
        start = "greatest(array_position(sets, set_no), 1)"
        size = "size(sets) - size(array_remove(sets, set_no))"
        others = expr(f"array_remove(slice(ids, {start}, {size}), id)")
        return by_set.select(
            "space", "id", "task", "set_no", F.slice(others, 1, self.k).alias("ids")
        )

    def best_of_lists(self) -> Column:
        """Build an aggregate merging a query's ``neighbors``; with ``members``, ordered by set like task output."""
        merged = flatten(collect_list("neighbors"))
        if self.members is None:
            return F.slice(sort_array(merged), 1, self.k).alias("neighbors")

        def get_set_neighbors(set_idx: int) -> Column:
            return sort_array(
                F.filter(merged, lambda neighbor: neighbor["value"] == set_idx)
            )

        return concat(*map(get_set_neighbors, range(self.members.shape[1]))).alias(
            "neighbors"
        )


class _CellJoin:
    """Executes a single search. The cell tree has one root per entry in ``spaces``, in the same order."""

    def __init__(
        self, search: NeighborSearch, spaces: dict[int, RowCounts], width: int
    ):
        self.search = search
        self.limits = search.limits
        self.spaces = spaces
        self.width = width
        self.block_donors = max(self.limits.task_values // width, 1)
        self.searcher = CellSearch(
            search.k,
            search.slack,
            search.divisors,
            search.keep_points,
            list(spaces),
            width,
            search.members,
        )

    def run(self, rows: DataFrame) -> DataFrame:
        """Search each query's own cell, probe other cells within its distance bound, and merge the results."""
        if max(counts.donors for counts in self.spaces.values()) <= min(
            self.limits.cell_donors, self.block_donors
        ):
            single_cell_rows = rows.withColumn("cell", col("space"))
            return self._visit(single_cell_rows, self.spaces).select(*_RESULT_COLUMNS)

        rows = rows.filter(col("space").isin(*self.spaces))
        tree = self._fit_cells(rows)
        assigned = materialize(rows.withColumn("cell", self._cell_of(tree)))
        cell_counts, boxes = self._measure_cells(assigned, tree)
        first_pass = materialize(self._visit(assigned, cell_counts, outlook=boxes))

        probes = first_pass.selectExpr(
            "space", "true", "id", "bound", "point", "explode(next_cells) AS cell"
        )
        probe_counts = {
            cell: RowCounts(cell_counts[cell].donors, n)
            for cell, n in probes.groupBy("cell").count().collect()
        }
        second_pass = self._visit(
            assigned.filter("NOT is_query").union(probes), probe_counts
        ).withColumn("task", lit(None))
        partials = first_pass.filter("size(next_cells) > 0").union(
            second_pass.filter("size(neighbors) > 0")
        )
        merged = partials.groupBy("space", "id").agg(
            first("point"), self.search.best_of_lists(), F.max("task")
        )
        return (
            first_pass.filter("size(next_cells) = 0")
            .select(*_RESULT_COLUMNS)
            .union(merged)
        )

    def _fit_cells(self, rows: DataFrame) -> SplitTree:
        """Fit cell boundaries on a sample, collecting at most about ``2 * task_values`` numbers to the driver.

        If the resulting cells are too large, executors split each one further using the full sample.
        """
        limits = self.limits
        n_donors = sum(counts.donors for counts in self.spaces.values())
        sample_size = (
            min(n_donors / limits.cell_donors, limits.cells) * SAMPLED_PER_CELL
        )
        donors = rows.filter("NOT is_query").withColumn(
            "draw", uniform(DEFAULT_SEED, "cells", "id", "value", "point")
        )
        isolate = self.search.members is not None
        flags = self._rare_flags(donors) if isolate else []
        rate = _sampling_rate(min(sample_size, self.block_donors) / n_donors, flags)
        sample = donors.filter(col("draw") < rate).toArrow().sort_by("draw")
        roots = [
            np.flatnonzero(sample["space"].to_numpy() == space) for space in self.spaces
        ]
        points = self.searcher.coordinates(sample["space"], sample["point"])
        initial_splits = [(flag.axis, flag.cut) for flag in flags]
        tree = split_space(
            points, roots, SAMPLED_PER_CELL, isolate=isolate, first_cuts=initial_splits
        )
        if sample_size <= self.block_donors:
            return tree
        return self._cut_again(
            tree, donors.filter(col("draw") < sample_size / n_donors)
        )

    def _rare_flags(self, donors: DataFrame) -> list[_RareFlag]:
        """Find binary features that put a few donors far from the rest, rarest first. Each needs dedicated cells.

        A uniform sample misses them. Their rows would then be scattered across all cells, find no nearby donor in
        their own cell and probe every other one, which is quadratic in the row count. If the sample cannot cover all
        flags, those with the most donors are kept.
        """
        [stats] = moments_by_group(
            donors, lit(0), "point", FeatureEncoding(self.width)
        ).values()
        low = stats.low
        high = stats.high
        divisor = self.search.divisors.max(axis=0)
        low_gap = stats.mean - low
        high_gap = high - stats.mean
        is_binary = np.isclose(stats.variance, low_gap * high_gap, atol=0.0)
        is_separated = ((high - low) / divisor) ** 2 > (
            stats.variance / divisor**2
        ).sum()
        values = np.where(low_gap < high_gap, high, low).tolist()
        splits = midpoint(low / divisor, high / divisor).tolist()
        flags = []
        for axis in np.flatnonzero(is_binary & is_separated).tolist():
            n_donors = round(
                stats.size
                * min(low_gap[axis], high_gap[axis])
                / (high[axis] - low[axis])
            )
            flags.append(_RareFlag(max(n_donors, 1), axis, values[axis], splits[axis]))
        return sorted(flags)[-max(self.block_donors // _SAMPLED_PER_RARE_FLAG, 1) :]

    def _cut_again(self, tree: SplitTree, sample: DataFrame) -> SplitTree:
        """Refine each cell by fitting a subtree on its sampled rows, using at most one block per task."""
        searcher = self.searcher

        def fit_subtree(group: pa.Table) -> pa.Table:
            group = group.sort_by("draw")
            points = searcher.coordinates(group["space"], group["point"])
            subtree = split_space(points, [np.arange(len(group))], SAMPLED_PER_CELL)
            return pa.table(
                {
                    "cell": group["cell"][:1],
                    **{name: [values] for name, values in subtree._asdict().items()},
                }
            )

        capped = top_n_per_group(
            sample.withColumn("cell", self._cell_of(tree)),
            ["cell"],
            ["draw"],
            self.block_donors,
        )
        subtrees = (
            capped.groupBy("cell").applyInArrow(fit_subtree, _BRANCH_SCHEMA).collect()
        )
        return tree.grafted(
            {cell: SplitTree(*map(np.array, subtree)) for cell, *subtree in subtrees}
        )

    def _cell_of(self, tree: SplitTree) -> Column:
        searcher = self.searcher

        def assign_cell(space: pa.Array, point: pa.Array) -> pa.Array:
            cells = tree.descend(
                searcher.coordinates(space, point), searcher.root(space.to_numpy())
            )
            return pa.array(cells, pa.int32())

        return arrow_udf(assign_cell, "int")("space", "point")

    def _measure_cells(
        self, assigned: DataFrame, tree: SplitTree
    ) -> tuple[dict[int, RowCounts], BoundingBoxTree]:
        """Compute each cell's donor and query counts and the bounding box of its donors."""
        summaries = (
            assigned.groupBy("cell", "is_query")
            .agg(summary("point", "count", "min", "max"))
            .collect()
        )
        query_counts = {
            cell: stats["count"] for cell, is_query, stats in summaries if is_query
        }
        donor_stats = {
            cell: stats for cell, is_query, stats in summaries if not is_query
        }
        cell_counts = {
            cell: RowCounts(stats["count"], query_counts.get(cell, 0))
            for cell, stats in donor_stats.items()
        }
        extents = {
            cell: (stats["min"].toArray(), stats["max"].toArray())
            for cell, stats in donor_stats.items()
        }
        return cell_counts, BoundingBoxTree(tree, extents, self.width)

    def _visit(
        self,
        rows: DataFrame,
        cell_counts: Mapping[int, RowCounts],
        outlook: BoundingBoxTree | None = None,
    ) -> DataFrame:
        """Search each query row's assigned cell. Given bounding boxes in ``outlook``, also find cells to probe next."""
        searcher = self.searcher
        assignment = assign_cell_tasks(
            rows, cell_counts, self.limits, self.width, outlook is not None
        )
        return apply_per_task(
            *assignment, lambda task: searcher.visit(task, outlook), VISIT_SCHEMA
        )


def _sampling_rate(base_rate: float, flags: list[_RareFlag]) -> Column:
    """Return a donor's sampling probability: ``base_rate``, raised as needed if its ``point`` has a rare flag."""
    if not flags:
        return lit(base_rate)
    n_donors, axes, values, _ = map(np.array, zip(*flags, strict=True))

    def compute_rate(point: pa.Array) -> pa.Array:
        is_set = to_matrix(point)[:, axes] == values
        return pa.array(
            (is_set * (_SAMPLED_PER_RARE_FLAG / n_donors)).max(
                axis=1, initial=base_rate
            )
        )

    return arrow_udf(compute_rate, "double")("point")


def assign_cell_tasks(
    rows: DataFrame,
    cell_counts: Mapping[int, RowCounts],
    limits: SearchLimits,
    width: int,
    single_block: bool,
) -> tuple[DataFrame, int]:
    """Assign each cell's rows to a task grid of donor blocks by query partitions. Return the rows and task count.

    Each donor is hashed to one block and replicated across all partitions. Each query is hashed to one partition and
    replicated across all blocks, or sent to only one if ``single_block`` is set.
    """
    queries_per_core = (
        sum(counts.queries for counts in cell_counts.values())
        / rows.sparkSession.sparkContext.defaultParallelism
    )
    grid_rows, n_tasks = [], 0
    for cell, counts in sorted(cell_counts.items()):
        n_blocks = math.ceil(counts.donors / max(limits.task_values // width, 1))
        partition_size = min(
            max(queries_per_core, counts.donors / n_blocks / 8), limits.task_queries
        )
        if n_partitions := math.ceil(counts.queries / partition_size):
            grid_rows.append((cell, n_tasks, n_blocks, n_partitions))
            n_tasks += n_blocks * n_partitions
    grid = create_local_df(
        rows.sparkSession,
        grid_rows,
        "cell int, first_task bigint, blocks int, parts int",
    )

    def explode_salts(dimension: str, replicate: Column) -> Column:
        salt = pmod(F.hash(lit(dimension), "id", "value", "point"), col(dimension))
        return explode(
            when(replicate, sequence(lit(0), col(dimension) - 1)).otherwise(array(salt))
        )

    is_query = col("is_query")
    tasks = (
        rows.join(broadcast(grid), "cell")
        .withColumn(
            "block", explode_salts("blocks", lit(False) if single_block else is_query)
        )
        .withColumn("part", explode_salts("parts", ~is_query))
        .selectExpr(
            *rows.columns, "blocks", "first_task + block * parts + part AS task"
        )
    )
    return tasks, n_tasks
