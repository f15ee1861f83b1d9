"""Group near-duplicate embeddings using approximate nearest neighbor search on a robust-pruned graph.

1. Deduplicate identical vectors into nodes. Very large dense clusters skip the search and are counted exactly.
2. Partition the nodes into overlapping shards by clustering, and build a graph per shard.
3. Merge each node's adjacency lists across its shards.
4. Search the merged graph for every node in each shard, and verify the candidates in double precision.
5. Estimate recall by comparing a sample with all nodes by brute force. If it is too low, retry with a wider search.

Tasks emit link counts and spanning edges, never the full set of pairs.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_size,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.draws import DEFAULT_SEED, uniform
from orderlens.llm import vector_links
from orderlens.llm.components import label_components
from orderlens.llm.vector_shards import assign_overlapping_shards, unit_vectors
from orderlens.session import materialize, create_local_df

MAX_ATTEMPTS = 3

_MIN_DENSE_CLUSTER_SAMPLES = 16
_EXTRA_SAMPLES = 64


@dataclass(frozen=True)
class SimilarVectorSearch:
    """Near-duplicate vector search with a configurable similarity threshold and recall target.

    Vectors are linked if their cosine similarity is at least ``threshold``, with no false positives. A shard holds at
    most ``shard_size`` nodes, and each split assigns a node to ``overlap`` shards. ``degree`` is the number of edges
    per node and ``beam`` is the beam width. Recall must reach ``min_recall`` on a sample of up to ``audit_size`` nodes.
    """

    threshold: float = 0.95
    min_recall: float = 0.9
    shard_size: int = 2048
    overlap: int = 3
    degree: int = 24
    beam: int = 32
    audit_size: int = 2048

    def __post_init__(self):
        sizes = self.shard_size, self.overlap, self.degree, self.beam, self.audit_size
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "Give a threshold above 0 and at most 1, and positive sizes."
            )

    def group(self, embeddings: DataFrame) -> DataFrame:
        """Return ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

        ``component_id`` is the smallest id in the connected component. ``audited_recall`` is the mean recall per
        sampled vector; a ``RuntimeError`` is raised if it is still too low after ``MAX_ATTEMPTS`` progressively wider
        searches. Rows are never linked if the id is null, or if the vector is null, empty, all zeros or contains a null
        or non-finite value. Shorter vectors are zero-padded. Duplicate rows are all returned and count as linked to
        each other.
        """
        vectors = materialize(_prepare_vectors(embeddings))
        by_vector = vectors.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint", "vector"
        )
        nodes = materialize(
            by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        matches, recall = self._audited_findings(
            nodes.select("node", "copies", "vector")
        )

        link_counts = matches.groupBy("node").agg(F.sum("n_rows").alias("n_rows"))
        nodes_with_counts = nodes.drop("vector").join(link_counts, "node", "left")
        return label_components(
            vectors.drop("vector"), "vec_id", nodes_with_counts, matches
        ).select(
            "vec_id",
            expr("coalesce(n_rows, 0) + coalesce(copies - 1, 0) AS n_links"),
            "component_id",
            "kept",
            lit(recall).alias("audited_recall"),
        )

    def _audited_findings(self, points: DataFrame) -> tuple[DataFrame, float]:
        spark = points.sparkSession
        n_nodes = points.count()
        sample_key = uniform(DEFAULT_SEED, "audit", "node")
        oversampled = points.filter(
            sample_key * n_nodes < 2 * self.audit_size + _EXTRA_SAMPLES
        )
        sample = oversampled.orderBy(sample_key).limit(self.audit_size).toArrow()
        if not len(sample):
            return create_local_df(spark, [], vector_links.MATCHES_SCHEMA), 1.0
        exact_counts = vector_links.count_exact_neighbors(
            points, sample, self.threshold
        )
        centroids = self._crowd_centers(unit_vectors(sample["vector"]), n_nodes)
        non_core, core_matches = vector_links.resolve_dense_clusters(
            points, centroids, self.threshold, self.shard_size
        )

        search = self
        sample_ids = broadcast(spark.createDataFrame(sample.select(["node"])))
        for _ in range(MAX_ATTEMPTS):
            matches = materialize(
                reduce(DataFrame.union, [*search._search(non_core), *core_matches])
            )
            found_counts = dict(
                matches.join(sample_ids, "node")
                .groupBy("node")
                .sum("n_nodes")
                .collect()
            )
            node_recalls = [
                min(found_counts.get(node, 0) / n, 1)
                for node, n in sorted(exact_counts.items())
            ]
            recall = sum(node_recalls) / len(node_recalls) if node_recalls else 1.0
            if recall >= self.min_recall:
                return matches, recall
            search = replace(
                search,
                overlap=search.overlap + 1,
                degree=2 * search.degree,
                beam=2 * search.beam,
            )
        raise RuntimeError(
            f"The audited recall is only {recall:.3f}; raise shard_size, overlap, degree or beam."
        )

    def _crowd_centers(self, sample: np.ndarray, n_nodes: int) -> list[np.ndarray]:
        """Return the centroids of dense clusters large enough to fill much of a shard.

        The centroids are separated by more than twice the threshold angle.
        """
        is_neighbor = sample @ sample.T >= self.threshold
        threshold_angle = math.acos(self.threshold)
        n_neighbors = is_neighbor.sum(axis=1)
        centroids = []
        min_neighbors = max(
            _MIN_DENSE_CLUSTER_SAMPLES, self.shard_size / 4 * len(sample) / n_nodes
        )
        for idx in np.argsort(-n_neighbors, kind="stable")[
            : np.count_nonzero(n_neighbors >= min_neighbors)
        ]:
            centroid = is_neighbor[idx] @ sample
            centroid /= np.linalg.norm(centroid)
            if all(
                centroid @ other < math.cos(2 * threshold_angle) for other in centroids
            ):
                centroids.append(centroid)
        return centroids

    def _search(self, points: DataFrame) -> list[DataFrame]:
        """Find matches by graph search per shard, falling back to tiled comparison for shards too dense to split."""
        sharded = assign_overlapping_shards(
            points, self.shard_size, self.overlap, self.threshold
        )
        graphs = vector_links.build_graphs(
            sharded.filter("NOT is_dense"), self.threshold, self.degree, self.beam
        )
        node_window = Window.partitionBy("node")
        merged = graphs.unionByName(
            sharded.filter("is_dense"), allowMissingColumns=True
        ).withColumns(
            {
                "neighbors": array_distinct(
                    flatten(collect_list("neighbors").over(node_window))
                ),
                "shards": collect_list("shard").over(node_window),
            }
        )
        # To avoid double counting, a link is counted only by the lowest-numbered shard containing both endpoints.
        merged = materialize(
            merged.withColumn(
                "shards", F.filter("shards", lambda other: other < col("shard"))
            )
        )
        matches = [
            vector_links.search_graphs(
                merged.filter("NOT is_dense"), self.threshold, self.beam
            )
        ]
        dense_shards = merged.filter("is_dense").withColumns(
            {"group": col("shard"), "settled": lit(False)}
        )
        if not dense_shards.isEmpty():
            matches.append(
                vector_links.compare_in_tiles(
                    dense_shards, self.threshold, self.shard_size
                )
            )
        return matches


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` with a zero-padded ``vector`` and a 128-bit ``fingerprint``, both null for invalid rows."""
    # Spark orders NaN above infinity, so the comparison rules out both.
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding"
    ).selectExpr(
        "vec_id",
        f"CASE WHEN vec_id IS NOT NULL AND {is_valid} THEN embedding END AS vector",
    )
    max_dim = df.agg(F.max(array_size("vector"))).first()[0] or 0
    zero = lit(0).cast(df.schema["vector"].dataType.elementType)
    df = df.withColumn(
        "vector", concat("vector", array_repeat(zero, max_dim - array_size("vector")))
    )
    fingerprint = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
    return df.withColumn("fingerprint", when(isnotnull("vector"), fingerprint))
