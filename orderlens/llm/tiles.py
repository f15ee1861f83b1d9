"""Exact pairwise comparison of groups too large for one task, split into tiles of two bounded-size blocks."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from orderlens.operators.joins import join_small_lookup


def assign_tiles(
    members: DataFrame, load: Column, among_unsettled: Column | bool = True
) -> DataFrame:
    """Replicate the rows of each ``group`` so that every candidate pair is compared in exactly one ``tile``.

    ``node`` identifies a row, and ``load`` is the fraction of a block's capacity it uses. Rows marked ``settled`` are
    already known to be connected and are never paired with each other, which keeps large groups of near duplicates
    cheap. Unsettled rows are paired with each other only in groups where ``among_unsettled`` is true. ``side`` is -1
    or 1 in a two-block tile, and 0 when a block is compared with itself.
    """
    settled = col("settled")
    loads = {
        "n_open": when(settled, 0).otherwise(load),
        "n_settled": when(settled, load).otherwise(0),
    }
    block_counts = members.groupBy("group").agg(
        *(ceil(F.sum(expr)).alias(name) for name, expr in loads.items())
    )
    with_counts = join_small_lookup(members, block_counts, "group").filter("n_open > 0")

    n_open = col("n_open")
    n_settled = col("n_settled")
    row_hash = xxhash64("group", "node")
    block = when(settled, n_open + pmod(row_hash, n_settled)).otherwise(
        pmod(row_hash, n_open)
    )
    start = when(settled | lit(among_unsettled), 0).otherwise(n_open)
    end = when(settled, n_open).otherwise(n_open + n_settled)
    paired = with_counts.withColumn(
        "partner", explode(when(start < end, sequence(start, end - 1)))
    )
    tile = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    side = signum(block - col("partner")).cast("int")
    return paired.select(*members.columns, tile.alias("tile"), side.alias("side"))


def tile_pair_mask(sides: np.ndarray) -> np.ndarray:
    """Return a symmetric boolean mask of the row pairs to compare in a tile."""
    return (sides[:, None] == -sides) & ~np.eye(len(sides), dtype=bool)
