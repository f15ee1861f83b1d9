"""Find and count links between similar vectors.

Inputs have the columns ``node``, ``copies`` (the number of rows the node represents) and ``vector``. Each output match
holds a node, the smallest node connected to it within one task, and the number of nodes and rows it links to there.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, explode, lit

from orderlens.llm import proximity_graph
from orderlens.llm.arrays import to_list_array, connected_component_labels
from orderlens.llm.tiles import assign_tiles, tile_pair_mask
from orderlens.llm.vector_shards import unit_vectors
from orderlens.session import materialize
from orderlens.sources.schemas import to_ddl

MATCHES_SCHEMA = "node bigint, other bigint, n_nodes bigint, n_rows bigint"

_ROWS_PER_MATMUL = 1024
_ANGLE_MARGIN = 1e-6


def build_graphs(
    shards: DataFrame, threshold: float, degree: int, beam_width: int
) -> DataFrame:
    """Build a proximity graph per ``shard`` and add each row's ``leader`` and ``neighbors``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        vectors = unit_vectors(shard["vector"]).astype(np.float32)
        graph, leaders = proximity_graph.build_graph(
            vectors, threshold, degree, beam_width
        )
        graph = np.column_stack([graph, leaders])
        neighbors = to_list_array(
            np.nonzero(graph >= 0)[0], nodes[graph[graph >= 0]], len(nodes)
        )
        return shard.append_column("leader", [nodes[leaders]]).append_column(
            "neighbors", neighbors
        )

    schema = to_ddl(
        {**dict(shards.dtypes), "leader": "bigint", "neighbors": "array<bigint>"}
    )
    return _repartition_and_group(shards, "shard").applyInArrow(
        build_shard_graph, schema
    )


def search_graphs(shards: DataFrame, threshold: float, beam_width: int) -> DataFrame:
    """Find matches with a range search for every row, following only ``neighbors`` in the same ``shard``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        vectors = unit_vectors(shard["vector"]).astype(np.float32)
        leaders, (sources, targets) = np.searchsorted(
            nodes, shard["leader"]
        ), _flatten_list_column(shard["neighbors"])
        in_shard = np.isin(targets, nodes)
        edges = (
            leaders[sources[in_shard]],
            leaders[np.searchsorted(nodes, targets[in_shard])],
        )
        graph = proximity_graph.graph_from_edges(len(nodes), *edges)
        return _verify(
            shard,
            proximity_graph.range_search(
                vectors, graph, leaders, threshold, beam_width
            ),
            threshold,
        )

    return _repartition_and_group(shards, "shard").applyInArrow(
        search_shard, MATCHES_SCHEMA
    )


def compare_in_tiles(
    members: DataFrame, threshold: float, tile_size: int, among_unsettled: bool = True
) -> DataFrame:
    """Find matches within each ``group`` by exhaustive comparison, skipping pairs where both rows are ``settled``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        return _verify(tile, tile_pair_mask(tile["side"].to_numpy()), threshold)

    projected = members.select("group", "node", "copies", "vector", "shards", "settled")
    tiles = assign_tiles(projected, lit(min(2 / tile_size, 1)), among_unsettled)
    return _repartition_and_group(tiles, "tile").applyInArrow(
        compare_tile, MATCHES_SCHEMA
    )


def resolve_dense_clusters(
    points: DataFrame, centroids: list[np.ndarray], threshold: float, tile_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Exclude dense cluster cores from the search, returning the remaining nodes and all matches for the cores.

    A core is the set of nodes within half the threshold angle of a centroid. They all match each other, so counting
    them is enough. Only nodes within 1.5 times the threshold angle can match a core; they are compared to it in tiles.
    """
    if not centroids:
        return points, []
    centroids_bc = points.sparkSession.sparkContext.broadcast(np.array(centroids))
    max_angle = math.acos(threshold)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            angles = np.arccos(
                np.clip(unit_vectors(batch["vector"]) @ centroids_bc.value.T, -1, 1)
            )
            in_core = (angles <= max_angle / 2 - _ANGLE_MARGIN).any(axis=1)
            rows, clusters = np.nonzero(
                angles <= np.where(in_core, 0.5, 1.5)[:, None] * max_angle
            )
            yield batch.append_column(
                "crowds", to_list_array(rows, clusters, len(batch))
            ).append_column("settled", in_core)

    schema = to_ddl(
        {**dict(points.dtypes), "crowds": "array<bigint>", "settled": "boolean"}
    )
    clustered = materialize(points.mapInArrow(assign_clusters, schema))
    members = clustered.withColumn("group", explode("crowds")).withColumn(
        "shards", array().cast("array<bigint>")
    )
    cores = members.filter("settled")
    aggs = (
        F.min("node").alias("other"),
        count("*").alias("n_nodes"),
        F.sum("copies").alias("n_rows"),
    )
    with_counts = cores.join(broadcast(cores.groupBy("group").agg(*aggs)), "group")
    core_matches = with_counts.selectExpr(
        "node", "other", "n_nodes - 1 AS n_nodes", "n_rows - copies AS n_rows"
    )
    border_matches = compare_in_tiles(
        members, threshold, tile_size, among_unsettled=False
    )
    return clustered.filter("NOT settled").select(*points.columns), [
        core_matches,
        border_matches,
    ]


def count_exact_neighbors(
    points: DataFrame, sample: pa.Table, threshold: float
) -> dict[int, int]:
    """Count each sampled node's neighbors by brute force, omitting nodes that have none."""
    sample_ids = sample["node"].to_numpy()
    sample_bc = points.sparkSession.sparkContext.broadcast(
        unit_vectors(sample["vector"])
    )

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sample_ids), np.int64)
        for batch in _slice_batches(batches):
            not_self = batch["node"].to_numpy()[:, None] != sample_ids
            counts += (
                not_self
                & (unit_vectors(batch["vector"]) @ sample_bc.value.T >= threshold)
            ).sum(axis=0)
        yield pa.record_batch({"node": sample_ids, "n": counts}).filter(counts > 0)

    return dict(
        points.mapInArrow(count_neighbors, "node bigint, n bigint")
        .groupBy("node")
        .sum("n")
        .collect()
    )


def _verify(table: pa.Table, candidates: np.ndarray, threshold: float) -> pa.Table:
    """Return matches for the candidate pairs that meet the threshold and have no ``shards`` entry in common."""
    active = candidates.any(axis=1)
    vectors = unit_vectors(table["vector"])[active]
    table = table.filter(active)
    row_indices, shard_ids = _flatten_list_column(table["shards"])
    shard_indices = np.unique(shard_ids, return_inverse=True)[1]
    membership = np.zeros((len(table), shard_indices.max(initial=0) + 1), np.float32)
    membership[row_indices, shard_indices] = 1
    links = (
        candidates[active][:, active]
        & (vectors @ vectors.T >= threshold)
        & (membership @ membership.T == 0)
    )

    nodes = table["node"].to_numpy()
    n_nodes = links.sum(axis=1)
    component_ids = nodes[
        connected_component_labels(len(table), *np.nonzero(np.triu(links)))
    ]
    matches = {
        "node": nodes,
        "other": component_ids,
        "n_nodes": n_nodes,
        "n_rows": links @ table["copies"].to_numpy(),
    }
    return pa.table(matches).filter(n_nodes > 0)


def _repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` with a fixed partition count, so AQE doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    ).groupBy(key)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_MATMUL)
            for start in range(0, len(batch), _ROWS_PER_MATMUL)
        )


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    return (
        np.arange(len(column)).repeat(pc.list_value_length(column)),
        pc.list_flatten(column).to_numpy(),
    )
