"""Partition vectors into overlapping shards of bounded size using hierarchical k-means."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderlens.functions.draws import DEFAULT_SEED, uniform
from orderlens.operators.joins import join_small_lookup
from orderlens.session import materialize

MAX_CLUSTERS = 1024
SAMPLES_PER_CLUSTER = 16

_KMEANS_ITERATIONS = 8
_ROWS_PER_CALL = 4096
# A shard that retains more than this fraction of its parent's rows is too dense for clustering to split.
_DENSE_SHARE = 0.6


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors into the rows of a float64 matrix. They must be finite, non-zero and of equal dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, overlap: int, threshold: float
) -> DataFrame:
    """Replicate each row (``node``, ``copies``, ``vector``) to every ``shard`` it belongs to.

    All rows start in one shard. A shard with more than ``shard_size`` rows is split by fitting k-means on a sample of
    about ``SAMPLES_PER_CLUSTER`` rows per cluster and assigning each row to its ``overlap`` nearest centroids. An
    oversized shard that is not much smaller than its parent is flagged ``is_dense`` and not split again. No rows are
    collected to the driver.
    """
    pending = points.withColumns(
        {"shard": lit(0).cast("bigint"), "size_before": lit(math.inf)}
    )
    result = None
    while True:
        with_sizes = join_small_lookup(
            pending, pending.groupBy("shard").agg(count("*").alias("size")), "shard"
        )
        is_oversized = col("size") > shard_size
        should_split = is_oversized & (col("size") <= col("size_before") * _DENSE_SHARE)
        leaf_shards = with_sizes.filter(~should_split).select(
            "shard", *points.columns, is_oversized.alias("is_dense")
        )
        result = leaf_shards if result is None else result.union(leaf_shards)
        if with_sizes.filter(should_split).isEmpty():
            return result
        n_clusters = least(
            ceil(col("size") * 2 * overlap / shard_size), lit(MAX_CLUSTERS)
        )
        to_split = with_sizes.filter(should_split).select(
            *points.columns, "shard", "size", n_clusters.alias("n_clusters")
        )
        pending = materialize(_split_shards(to_split, overlap, threshold))


def _split_shards(df: DataFrame, overlap: int, threshold: float) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        centroids = _spherical_kmeans(
            unit_vectors(sample.sort_by("draw")["vector"]),
            sample["n_clusters"][0].as_py(),
        )
        # Drop near-duplicate centroids: they lie in the same dense cluster, and splitting it would lose links.
        centroids = centroids[
            ~np.triu(centroids @ centroids.T >= threshold, 1).any(axis=0)
        ]
        return sample.select(["shard", "size"])[:1].append_column(
            "centers", [[centroids.tobytes()]]
        )

    def assign(members: pa.Table, model: pa.Table) -> pa.Table:
        nearest = np.zeros((len(members), 1), np.int64)
        if len(members) and len(model):
            vectors = unit_vectors(members["vector"]).astype(np.float32)
            centroids = np.frombuffer(model["centers"][0].as_py(), np.float32).reshape(
                -1, vectors.shape[1]
            )
            nearest = np.argsort(-vectors @ centroids.T, axis=1)[:, :overlap]
        replicated = members.take(np.arange(len(members)).repeat(nearest.shape[1]))
        return replicated.append_column("cluster", [nearest.ravel()])

    with_sample_key = df.withColumn(
        "draw", uniform(DEFAULT_SEED, "centers", "shard", "node")
    )
    sample = with_sample_key.filter(
        col("draw") * col("size") < col("n_clusters") * SAMPLES_PER_CLUSTER
    )
    models = sample.groupBy("shard").applyInArrow(
        fit, "shard bigint, size bigint, centers binary"
    )

    n_salts = ceil(col("size") / _ROWS_PER_CALL)
    salted = df.withColumn("salt", pmod(xxhash64("node"), n_salts))
    replicas = materialize(models).withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*salted.dtypes, ("cluster", "bigint")]
    )
    assigned = (
        salted.groupBy("shard", "salt")
        .cogroup(replicas.groupBy("shard", "salt"))
        .applyInArrow(assign, schema)
    )
    child_shards = assigned.withColumns(
        {"shard": xxhash64("shard", "cluster"), "size_before": col("size")}
    )
    return child_shards.drop("size", "n_clusters", "salt", "cluster")


def _spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first rows of an already shuffled sample."""
    sample = sample.astype(np.float32)
    centroids = sample[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.split(sample, range(_ROWS_PER_CALL, len(sample), _ROWS_PER_CALL))
        sums = centroids * 1e-3
        np.add.at(
            sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            sample,
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
