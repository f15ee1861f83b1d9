"""Build training shards from a raw corpus: language ID, near-deduplication, decontamination, mixing and sharding.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last return
input rows unmodified, including any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import decontaminate
from orderlens.llm.language_id import LanguageIdentifier
from orderlens.llm.mixing import Mixture
from orderlens.llm.near_duplicates import NearDuplicateDetector
from orderlens.llm.reports import N_SHARDS, SOURCE_WEIGHTS, read_corpus_table
from orderlens.llm.sharding import ShardLayout
from orderlens.session import build_session
from orderlens.sources.outputs import OutputFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labeled rows and drop texts that are null, have no letters or are ambiguous."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row per group (the lowest ID)."""
    return NearDuplicateDetector(n_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match the source weights. Null counts as its own source."""
    return Mixture.plan(docs, SOURCE_WEIGHTS).documents()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents along a Hilbert curve and assign a ``shard`` and ``slot`` to every row, including duplicates."""
    return ShardLayout.plan(docs, N_SHARDS).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written under its name and read back."""
    outputs = OutputFolder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.publish(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training shards."
    )
    parser.add_argument(
        "data", help="a folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's Parquet table")
    args = parser.parse_args()
    run(SparkSession.getActiveSession() or build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
