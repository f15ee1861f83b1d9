"""Exact-size random sampling: masks, stratified train/test splits and stratified folds.

Each row gets a seeded hash of its unique integer ``row_id``, and a subset is the rows between two hash thresholds. The
thresholds come from order statistics, so no rows are sorted or shuffled and the result is independent of partitioning.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from orderlens.functions.draws import DEFAULT_SEED, seeded_hash
from orderlens.functions.orders import LABEL
from orderlens.operators.quantiles import order_statistics

TEST_FRACTION = 0.2
N_FOLDS = 5
TRAIN, TEST = "train", "test"


def with_random_mask(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_masked``, true for exactly ``fraction`` of the rows, rounded down."""

    def get_mask_size(counts: list[int]) -> list[list[int]]:
        return [[math.floor(counts[0] * _to_fraction(fraction))]]

    split_idx, _ = _split_strata(
        df, seeded_hash(seed, "mask", "row_id"), [lit(True)], get_mask_size
    )
    return df.withColumn("is_masked", split_idx == 0)


def with_split(
    labeled: DataFrame,
    test_fraction: float = TEST_FRACTION,
    n_folds: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a stratified test set and assign the remaining rows to folds.

    Adds ``split_name``, ``n_class_test`` (the number of test rows in the row's class) and ``fold_no``, which is
    zero-based and null for test rows. Fold sizes differ by at most one, both per class and overall. The number of
    folds does not affect which rows are held out.
    """

    def get_sizes(counts: list[int]) -> list[list[int]]:
        sizes, n_assigned = [], 0
        for count, n_test in zip(
            counts, _test_sizes(counts, test_fraction), strict=True
        ):
            # Round-robin allocation: the second class continues from the fold where the first one stopped.
            fold_sizes = [
                len(range((fold - n_assigned) % n_folds, count - n_test, n_folds))
                for fold in range(n_folds)
            ]
            sizes.append([n_test, *fold_sizes])
            n_assigned += count - n_test
        return sizes

    label = col(LABEL)
    split_idx, sizes = _split_strata(
        labeled,
        seeded_hash(seed, "split", "row_id"),
        [label == 0, label == 1],
        get_sizes,
    )
    is_test = col("_part_no") == 0
    split_cols = {
        "split_name": when(is_test, TEST).otherwise(TRAIN),
        "n_class_test": when(label == 1, sizes[1][0])
        .otherwise(sizes[0][0])
        .cast("bigint"),
        "fold_no": when(~is_test, col("_part_no") - 1),
    }
    return (
        labeled.withColumn("_part_no", split_idx)
        .withColumns(split_cols)
        .drop("_part_no")
    )


def with_folds(
    labeled: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``fold_no`` to every row, without holding out a test set."""
    return with_split(labeled, 0.0, n_folds, seed).drop("split_name", "n_class_test")


def stratified_sample(
    labeled: DataFrame, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample to ``n_rows``, preserving class proportions. Keeps at least two minority rows if available."""

    def get_sizes(counts: list[int]) -> list[list[int]]:
        minority = counts.index(min(counts))
        n_minority = max(
            counts[minority] * n_rows // sum(counts), min(counts[minority], 2)
        )
        return [
            [n_minority if label == minority else n_rows - n_minority]
            for label in (0, 1)
        ]

    label = col(LABEL)
    split_idx, _ = _split_strata(
        labeled,
        seeded_hash(seed, "draw", "row_id"),
        [label == 0, label == 1],
        get_sizes,
    )
    return labeled.filter(split_idx == 0)


def _split_strata(
    df: DataFrame,
    row_hash: Column,
    strata: list[Column],
    get_sizes: Callable[[list[int]], list[list[int]]],
) -> tuple[Column, list[list[int]]]:
    """Divide each stratum, in hash order, into splits of the given sizes. Remaining rows form one extra split.

    ``get_sizes`` takes the row count of each stratum. Returns the split index expression and the split sizes.
    """

    def get_boundary_ranks(counts: dict[int, int]) -> dict[int, list[int]]:
        sizes = get_sizes(list(counts.values()))
        return {
            i: [rank for rank in accumulate(sizes[i]) if rank < count]
            for i, count in counts.items()
        }

    hash_stats = order_statistics(
        df,
        {i: when(cond, row_hash) for i, cond in enumerate(strata)},
        get_boundary_ranks,
    )
    counts = {i: stats.count for i, stats in hash_stats.items()}
    split_idx = lit(0)
    for i, boundary_ranks in get_boundary_ranks(counts).items():
        for next_idx, rank in enumerate(boundary_ranks, start=1):
            split_idx = when(
                strata[i] & (row_hash >= hash_stats[i].at_rank[rank]), next_idx
            ).otherwise(split_idx)
    return split_idx, get_sizes(list(counts.values()))


def _test_sizes(counts: list[int], fraction: float) -> list[int]:
    """Allocate the test size (rounded up) across classes by the largest remainder method; ties go to class 0."""
    n_rows = sum(counts)
    n_test = math.ceil(n_rows * _to_fraction(fraction))
    quotas = [Fraction(n_test * count, n_rows or 1) for count in counts]
    sizes = [math.floor(quota) for quota in quotas]
    by_remainder = sorted(
        range(len(counts)), key=lambda label: sizes[label] - quotas[label]
    )
    for label in by_remainder[: n_test - sum(sizes)]:
        sizes[label] += 1
    return sizes


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A fraction of the rows must lie from 0 to 1, not at {fraction}."
        )
    return Fraction(str(fraction))
