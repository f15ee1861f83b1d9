"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples an average of 1 / threshold MinHash signature positions and, for each position, routes documents
to the child keyed by their token there. Two documents at the threshold therefore share one child in expectation, and
less similar ones share fewer. Small nodes are compared pairwise, and independent trees raise recall to the target.

Only IDs and signatures are used. The output is candidate groups for exact comparison, not candidate pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from orderlens.llm.arrays import (
    iter_pairs_within_runs,
    connected_component_labels,
    rebatch_by_key,
)
from orderlens.llm.shingles import N_MINHASHES
from orderlens.llm.text import as_bytes
from orderlens.session import materialize

MAX_DEPTH = 12
# Paths depend only on the signature, so several levels can be expanded between shuffles.
_LEVELS_PER_ROUND = 4
# A tree node is dense if it retains more than this fraction of its ancestor's documents after a round. Its documents
# are similar, so further branching would replicate them without separating them.
_DENSE_SHARE = 0.25


def candidate_groups(
    signatures: DataFrame, threshold: float, recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Assign similar sets to a common group, given a materialized DataFrame of ``node`` and ``signature``.

    A pair at the threshold and maximum depth shares a group with probability ``recall``; higher similarity or lower
    depth raises it. Returns ``group``, ``node`` and ``votes``, which is high for sets in large clusters in many trees.
    """
    roots = explode(
        sequence(lit(1), lit(required_tree_count(threshold, recall)))
    ).alias("tree")
    frontier = signatures.select("node", "signature", roots).withColumns(
        {"path": xxhash64(lit(seed), "tree"), "size": lit(math.inf)}
    )
    finished = []
    for depth in range(_LEVELS_PER_ROUND, MAX_DEPTH + 1, _LEVELS_PER_ROUND):
        members = materialize(
            _filter_shared_paths(_expand_frontier(frontier, threshold), leaf_size)
        )
        should_expand = (
            (col("size") > leaf_size) & ~col("is_dense") & lit(depth < MAX_DEPTH)
        )
        finished.append(members.filter(~should_expand))
        if members.filter(should_expand).isEmpty():
            break
        frontier = members.filter(should_expand).join(signatures, "node")

    members = reduce(DataFrame.union, finished)
    leaves = members.filter(col("size") <= leaf_size).join(signatures, "node")
    dense_clusters = members.filter(col("size") > leaf_size).select(
        "anchor", "node", "size"
    )
    return _merge_clusters(
        _compare_leaves(leaves, _min_agreement(threshold, recall)).union(dense_clusters)
    )


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` for a pair at the threshold and maximum depth."""
    agreement = np.arange(N_MINHASHES + 1) / N_MINHASHES
    p_second_branch = 1 / threshold - 1
    p_miss = np.zeros_like(agreement)
    for _ in range(MAX_DEPTH):
        p_branch_miss = 1 - agreement * (1 - p_miss)
        p_miss = p_branch_miss * (1 - p_second_branch + p_second_branch * p_branch_miss)
    p_miss[: _min_agreement(threshold, recall)] = 1
    p_agreement = _agreement_probabilities(threshold)
    return next(
        n_trees for n_trees in count(1) if p_agreement @ p_miss**n_trees <= 1 - recall
    )


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching positions in two signatures."""
    n = N_MINHASHES
    return np.array(
        [
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        ]
    )


def _min_agreement(threshold: float, recall: float) -> int:
    """Return the minimum matching positions for a candidate. The cutoff uses 0.1% of the false negative budget."""
    return int(
        np.searchsorted(
            np.cumsum(_agreement_probabilities(threshold)), (1 - recall) / 1000
        )
    )


def _expand_frontier(frontier: DataFrame, threshold: float) -> DataFrame:
    """Expand the frontier by one round of levels. Each tree node branches on one or two signature positions."""
    has_second_branch = pmod("path", lit(2**20)) < (1 / threshold - 1) * 2**20
    position = pmod(xxhash64("path", "branch"), lit(N_MINHASHES)).cast("int")
    child_path = xxhash64(
        "path", "branch", substring("signature", 2 * position + 1, lit(2))
    )
    for _ in range(_LEVELS_PER_ROUND):
        branches = explode(when(has_second_branch, lit([0, 1])).otherwise(lit([0])))
        frontier = frontier.withColumn("branch", branches).withColumn(
            "path", child_path
        )
    return frontier.select("path", "node", col("size").alias("size_before"))


def _filter_shared_paths(assignments: DataFrame, leaf_size: int) -> DataFrame:
    """Drop singleton paths, deduplicate identical leaves, and add each path's size and minimum node ID."""
    path_stats = assignments.groupBy("path").agg(
        F.count("*").alias("size"),
        F.min("node").alias("anchor"),
        bit_xor(xxhash64("node")).alias("content"),
    )
    dedup_key = when(col("size") <= leaf_size, col("content")).otherwise(col("path"))
    shared_paths = (
        path_stats.filter("size > 1")
        .groupBy(dedup_key, "size", "anchor")
        .agg(F.min("path").alias("path"))
    )
    is_dense = col("size") > col("size_before") * _DENSE_SHARE
    # Materialize before joining so that AQE can split the skewed partition of a very large tree node.
    joined = assignments.join(
        materialize(shared_paths.select("path", "size", "anchor")), "path"
    )
    return joined.select("path", "node", "size", "anchor", is_dense.alias("is_dense"))


def _compare_leaves(leaves: DataFrame, min_agreement: int) -> DataFrame:
    """Cluster the signatures in each leaf by pairwise comparison. Return ``anchor``, ``node`` and ``size``."""

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in rebatch_by_key(batches, "path"):
            nodes = table["node"].to_numpy()
            labels = np.arange(len(table))
            tokens = np.frombuffer(
                b"".join(as_bytes(table["signature"])), np.uint16
            ).reshape(len(table), -1)
            for left, right in iter_pairs_within_runs(offsets):
                is_unmerged = labels[left] != labels[right]
                left = left[is_unmerged]
                right = right[is_unmerged]
                is_match = (
                    np.count_nonzero(tokens[left] == tokens[right], axis=1)
                    >= min_agreement
                )
                labels = connected_component_labels(
                    len(table), labels[left[is_match]], labels[right[is_match]]
                )[labels]
            sizes = np.bincount(labels)[labels]
            yield pa.record_batch(
                {"anchor": nodes[labels], "node": nodes, "size": sizes}
            ).filter(sizes > 1)

    sorted_leaves = (
        leaves.select("path", "node", "signature")
        .repartition("path")
        .sortWithinPartitions("path", "node")
    )
    return sorted_leaves.mapInArrow(
        cluster_partition, "anchor bigint, node bigint, size bigint"
    )


def _merge_clusters(clusters: DataFrame) -> DataFrame:
    """Merge overlapping clusters, so that a text found by every tree is still fetched only about once.

    Each cluster is assigned to the minimum anchor of any of its members. This is a single step, not a transitive
    closure, so a long chain of slightly different texts remains a series of small groups.
    """
    memberships = (
        clusters.repartition("node")
        .groupBy("node", "anchor")
        .agg(F.sum("size").alias("votes"))
    )
    memberships = materialize(
        memberships.withColumn("home", F.min("anchor").over(Window.partitionBy("node")))
    )
    groups = materialize(
        memberships.groupBy("anchor").agg(F.min("home").alias("group"))
    )
    return (
        memberships.join(groups, "anchor")
        .groupBy("group", "node")
        .agg(F.sum("votes").alias("votes"))
    )
