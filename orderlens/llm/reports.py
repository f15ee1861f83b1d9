"""Reports that run each corpus operator on a full table and return one summary row per document or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from orderlens.llm.decontamination import find_contamination
from orderlens.llm.language_id import LanguageIdentifier
from orderlens.llm.language_model import LanguageModel
from orderlens.llm.licenses import find_notices
from orderlens.llm.mixing import Mixture
from orderlens.llm.near_duplicates import NearDuplicateDetector
from orderlens.llm.pii import PersonalDataTagger
from orderlens.llm.pii_patterns import PATTERN_KINDS
from orderlens.llm.sharding import ShardLayout
from orderlens.llm.similar_vectors import SimilarVectorSearch
from orderlens.sources.tables import table_path

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
# Phrases whose exact matches the license report counts and locates.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a raw corpus table from the data directory."""
    return spark.read.parquet(table_path(sf_dir, name))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's pattern match counts by kind, match digest, and all PII spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, sf_dir)
    matches = F.filter("spans", lambda span: span.by_pattern)
    digest = sha2(format_spans(matches), 256).alias("base_sha256")
    spans = format_spans(col("spans")).alias("spans")
    return (
        PersonalDataTagger.bootstrap(docs)
        .find(docs)
        .select("doc_id", *map(count_matches, PATTERN_KINDS), digest, spans)
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot in a row-balanced Hilbert layout over source, language and length.

    ``grown_shard`` is null: unlike hashing by key, a curve layout recomputes its boundaries when a shard is added.
    """
    assignments = ShardLayout.plan(
        read_corpus_table(spark, sf_dir), N_SHARDS, balance="rows"
    ).assignments()
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate exact ``BASE_PHRASES`` matches in each document and list the labels of all exact and fuzzy matches."""
    notices = find_notices(read_corpus_table(spark, sf_dir))
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    return notices.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity >= 0.85 on three-word shingles and flag the one to keep per group."""
    return NearDuplicateDetector(n_words=3, threshold=0.85).group(
        read_corpus_table(spark, sf_dir)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _is_held_out(4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log10 probability under the model and a unigram baseline, with a one-seventh holdout."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _is_held_out(7)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's neighbor count at cosine similarity >= 0.95, its group, and whether it is kept."""
    return SimilarVectorSearch(threshold=0.95).group(
        read_corpus_table(spark, sf_dir, "embeddings")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``, over three epochs."""
    counts = Mixture.plan(read_corpus_table(spark, sf_dir), SOURCE_WEIGHTS).counts()
    return counts.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def _is_held_out(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets == 2
