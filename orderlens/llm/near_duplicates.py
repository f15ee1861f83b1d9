"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. A first scan computes a sketch of every text. Documents with identical shingle sets collapse into one node.
2. Chosen-path trees over the sketches generate candidate groups of nodes.
3. A second scan fetches the candidate texts through a Bloom filter, and edges are verified on the full shingle sets.
   Large groups are verified one cluster at a time, in bounded blocks; see ``text_links``.
4. Tasks emit spanning edges rather than all pairs, and connected components produce the final groups.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    min_by,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.llm.chosen_path import candidate_groups
from orderlens.llm.components import label_components
from orderlens.llm.shingles import ShingleSets
from orderlens.llm.text import make_text_udf
from orderlens.llm.text_links import verify_links
from orderlens.operators.joins import join_small_lookup, bloom_filter_by_key
from orderlens.session import materialize, repartition_if_needed


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detects near duplicates with a configurable similarity threshold and recall.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Shingles are 64-bit hashes of ``n_words``
    consecutive words; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``, with no false positives. A pair at the threshold is found with probability at least
    ``recall``, and the miss rate is far lower unless very many documents are similar to the pair.
    ``leaf_size`` and ``block_size`` limit how many sketches and texts are compared at once.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    leaf_size: int = 128
    block_size: int = 1024
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.n_words, self.block_size) > 0
        ):
            raise ValueError(
                "Give a threshold from 0.5 to 1, a recall between 0 and 1, and positive sizes."
            )

    def group(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` for each row.

        Rows with a null ID, null text or no words are never linked and are always kept.
        Rows that share an ID count as one document, so duplicate rows get the same result.
        """
        schema = "n_shingles bigint, fingerprint binary, signature binary"
        sketch_udf = make_text_udf(partial(_compute_signatures, self.n_words), schema)
        texts_df = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
        sketches_df = (
            repartition_if_needed(texts_df)
            .select("doc_id", sketch_udf("text").alias("sketch"))
            .select("doc_id", "sketch.*")
        )
        sketches_df = materialize(
            sketches_df.withColumn(
                "fingerprint", when(isnotnull("doc_id"), col("fingerprint"))
            )
        )
        fingerprint_groups = sketches_df.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint", "n_shingles", "signature"
        )
        nodes_df = materialize(fingerprint_groups.agg(F.min("doc_id").alias("node")))

        signatures_df = nodes_df.select("node", "signature")
        candidates_df = materialize(
            candidate_groups(
                signatures_df, self.threshold, self.recall, self.leaf_size, self.seed
            )
        )
        candidate_texts_df = bloom_filter_by_key(
            texts_df.toDF("node", "text").filter("text IS NOT NULL"),
            candidates_df,
            "node",
        )
        members_df = materialize(
            candidates_df.join(candidate_texts_df, "node").join(
                nodes_df.select("node", "n_shingles"), "node"
            )
        )

        edges_df = verify_links(
            members_df, self.n_words, self.threshold, self.block_size
        )
        labeled_df = label_components(
            sketches_df.drop("signature"),
            "doc_id",
            nodes_df.select("fingerprint", "node"),
            edges_df,
        )
        return labeled_df.select("doc_id", "n_shingles", "component_id", "kept")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that ``group`` marks as kept, retaining one row per duplicated ID."""
        doc_status_df = (
            self.group(docs)
            .groupBy("doc_id")
            .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        )
        duplicates_df = materialize(
            doc_status_df.filter(
                "doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)"
            ).drop("n_rows")
        )
        flagged_df = join_small_lookup(
            docs.select(struct("*").alias("row"), "doc_id"), duplicates_df, "doc_id"
        )
        deduplicated_df = flagged_df.filter("kept IS NULL").select("row")
        if not duplicates_df.filter("kept").isEmpty():
            representatives_df = (
                flagged_df.filter("kept")
                .groupBy("doc_id")
                .agg(min_by("row", xxhash64("row.text")).alias("row"))
            )
            deduplicated_df = deduplicated_df.union(representatives_df.select("row"))
        return deduplicated_df.select("row.*")


def _compute_signatures(n_words: int, texts: list[bytes]) -> list[tuple]:
    shingle_sets = ShingleSets.of(texts, n_words)
    digests = zip(
        map(bytes, shingle_sets.fingerprints()),
        map(bytes, shingle_sets.signatures()),
        strict=True,
    )
    return [
        (size, *next(digests)) if size else (0, None, None)
        for size in shingle_sets.sizes.tolist()
    ]
