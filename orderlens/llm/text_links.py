"""Verify candidate groups of texts on their full shingle sets, avoiding all-pairs comparison in large groups.

Each group is split into blocks, and its most central text, the pivot, is replicated to every block. Texts connected to
the pivot are marked ``settled`` and need no further comparison with each other. By the triangle inequality for Jaccard
distance, a settled text can match an unsettled one only if their distances to the pivot are close, so only those pairs
are compared, in tiles. The unsettled texts then get a new pivot, so a group with several dense clusters, such as
variants of one template, takes one pass per cluster.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    connected_component_labels,
    rebatch_by_key,
)
from orderlens.llm.shingles import ShingleSets
from orderlens.llm.text import as_bytes
from orderlens.llm.tiles import assign_tiles
from orderlens.operators.joins import join_small_lookup
from orderlens.session import materialize
from orderlens.sources.outputs import OutputFolder

# Documents with more shingles than this take up proportionally more of a block's capacity.
_SHINGLES_PER_DOCUMENT = 512
_SHINGLES_PER_CALL = 2**16
# Another pivot pass is cheaper than tiling if more than _FEW_BLOCKS blocks remain unsettled and the last pass
# settled at least _MIN_PROGRESS times that many.
_FEW_BLOCKS, _MIN_PROGRESS = 2, 1 / 64
_MAX_BANDS = 64
# Sentinel band in which a group's unsettled texts are compared with each other after its last pivot pass.
_LEFTOVERS = -1
_FINDINGS = "group bigint, node bigint, n_shingles bigint, other bigint, settled boolean, distance double"


def verify_links(
    members: DataFrame, n_words: int, threshold: float, block_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the similar pairs within each group.

    ``members`` must be materialized, with columns ``group``, ``node``, ``votes``, ``n_shingles`` and ``text``.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    link_tiles = partial(_link, n_words, exact_threshold)
    max_distance = float(1 - exact_threshold) + 1e-9
    load = least(
        greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1)) / block_size,
        lit(1),
    )
    # Unlike checkpoints, written tables have accurate size statistics, so planner estimates don't compound.
    staging = OutputFolder(members.sparkSession, None, "pivots")
    results = []
    members = _deduplicate_members(members)
    for i in count():
        matches = materialize(link_tiles(_build_pivot_tiles(members, load)))
        results.append(matches)
        if matches.filter("NOT settled").isEmpty():
            break
        banded = staging.publish(
            f"pass-{i}",
            members.join(
                _assign_distance_bands(matches, load, max_distance), ["group", "node"]
            ),
        )
        candidates = banded.withColumn("band", explode("bands")).withColumn(
            "group", xxhash64("group", "band")
        )
        results.append(
            link_tiles(
                assign_tiles(
                    candidates, load, among_unsettled=col("band") == _LEFTOVERS
                )
            )
        )
        members = banded.filter("goes_on AND NOT settled").select(*members.columns)
        if members.isEmpty():
            break
    return reduce(DataFrame.union, results).select("node", "other")


def _deduplicate_members(members: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would all hash to the same block. Texts are shuffled only if duplicates exist."""
    if members.groupBy("group", "node").count().filter("count > 1").isEmpty():
        return members
    aggs = F.max("votes").alias("votes"), F.max("n_shingles").alias("n_shingles")
    return materialize(members.groupBy("group", "node", "text").agg(*aggs))


def _build_pivot_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Hash-partition each group into blocks, one ``tile`` each, and replicate the ``settled`` pivot to all of them."""
    aggs = ceil(F.sum(load)).alias("n_blocks"), F.max(
        struct("votes", "node")
    ).node.alias("pivot")
    with_stats = members.join(materialize(members.groupBy("group").agg(*aggs)), "group")

    is_pivot = col("node") == col("pivot")
    n_blocks = col("n_blocks")
    hash_block = array(pmod(xxhash64("node"), n_blocks))
    all_blocks = sequence(lit(0), n_blocks - 1)
    blocks = with_stats.withColumn(
        "block", explode(when(is_pivot, all_blocks).otherwise(hash_block))
    )
    # A single-block group is fully compared in this pass, so all its rows start out settled.
    return blocks.withColumns(
        {"tile": xxhash64("group", "block"), "settled": is_pivot | (n_blocks == 1)}
    )


def _assign_distance_bands(
    matches: DataFrame, load: Column, max_distance: float
) -> DataFrame:
    """Assign each node of an unfinished group to the ``bands`` in which it must be compared.

    Unsettled texts are bucketed into bands by distance to the pivot. A settled text is assigned to every band within
    ``max_distance`` of its own pivot distance. ``goes_on`` flags the groups that get another pivot pass.
    """
    settled = col("settled")
    distance = col("distance")
    band_width = max(max_distance / 2, 1 / _MAX_BANDS)
    # Rows at distance 0 have already been compared with their whole group.
    banded = matches.filter(distance > 0).withColumn(
        "band", when(~settled, floor(distance / band_width))
    )

    aggs = (
        F.min(distance).alias("low"),
        F.max(distance).alias("high"),
        F.sum(load).alias("load"),
    )
    band_stats = banded.groupBy("group", "settled", "band").agg(*aggs)
    n_open, n_settled = (
        F.sum(when(condition, col("load")).otherwise(0))
        for condition in (~settled, settled)
    )
    group_stats = band_stats.groupBy("group").agg(
        collect_list(when(~settled, struct("band", "low", "high"))).alias("extents"),
        (
            (n_open > _FEW_BLOCKS)
            & (n_settled >= greatest(n_open * _MIN_PROGRESS, lit(1)))
        ).alias("goes_on"),
    )
    pending = join_small_lookup(
        banded, group_stats.filter("size(extents) > 0"), "group"
    ).filter("extents IS NOT NULL")

    nearby_bands = F.filter(
        "extents",
        lambda x: distance.between(x.low - max_distance, x.high + max_distance),
    ).band
    own_bands = when(col("goes_on"), array("band")).otherwise(
        array("band", lit(_LEFTOVERS))
    )
    assigned_bands = array_distinct(
        flatten(collect_set(when(settled, nearby_bands).otherwise(own_bands)))
    )
    return pending.groupBy("group", "node", "settled", "goes_on").agg(
        assigned_bands.alias("bands")
    )


def _link(n_words: int, threshold: Fraction, tiles: DataFrame) -> DataFrame:
    """Find the connected components of similar texts within each tile.

    For each row, ``other`` is the smallest node in its component, ``settled`` is whether that component contains a
    settled row, and ``distance`` is the Jaccard distance to the nearest previously settled row.
    """
    projected = tiles.select("tile", "group", "node", "settled", "n_shingles", "text")
    sorted_tiles = projected.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(partial(_link_tiles, n_words, threshold), _FINDINGS)


def _link_tiles(
    n_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_key(batches, "tile"):
        columns = {
            name: batch[name].to_numpy() for name in ("group", "node", "n_shingles")
        }
        settled = batch["settled"].to_numpy()
        labels = np.empty(len(batch), np.int64)
        distances = np.zeros(len(batch))
        for chunk in slice_by_size(
            np.diff(lengths_to_offsets(columns["n_shingles"])[bounds]),
            _SHINGLES_PER_CALL,
        ):
            chunk_start = bounds[chunk.start]
            chunk_end = bounds[chunk.stop]
            shingle_sets = ShingleSets.of(
                as_bytes(batch["text"][chunk_start:chunk_end]), n_words
            )
            for start, stop in pairwise(bounds[chunk.start : chunk.stop + 1]):
                tile = shingle_sets.part(start - chunk_start, stop - chunk_start)
                overlaps = tile.overlaps()
                labels[start:stop] = start + _link_similar_pairs(
                    tile.sizes, overlaps, threshold
                )
                if not settled[start:stop].all():
                    distances[start:stop] = _nearest_target_distances(
                        tile.sizes, overlaps, settled[start:stop]
                    )
        matches = {
            "other": columns["node"][labels],
            "settled": np.isin(labels, labels[settled]),
            "distance": distances,
        }
        yield pa.record_batch(columns | matches)


def _link_similar_pairs(
    sizes: np.ndarray, overlaps: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label connected components of similar sets. Integer arithmetic ensures pairs exactly at the threshold match."""
    numerator, denominator = threshold.as_integer_ratio()
    left, right = np.nonzero(
        overlaps >= np.maximum(sizes * numerator // denominator, 1).astype(np.int32)
    )
    intersection = overlaps[left, right].astype(np.int64)
    is_similar = denominator * intersection >= numerator * (
        sizes[left] + sizes[right] - intersection
    )
    return connected_component_labels(len(sizes), left[is_similar], right[is_similar])


def _nearest_target_distances(
    sizes: np.ndarray, overlaps: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Return each set's Jaccard distance to the nearest target, or 1 if there are no targets."""
    intersection = overlaps[:, is_target] + overlaps[is_target].T
    similarities = intersection / np.maximum(
        sizes[:, None] + sizes[is_target] - intersection, 1
    )
    return np.where(is_target, 0, 1 - similarities.max(axis=1, initial=0))
