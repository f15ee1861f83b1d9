"""Detect evaluation benchmark passages in a corpus and remove the contaminated documents.

The benchmark is indexed for Wu-Manber search and broadcast to avoid shuffling the corpus. A benchmark too large for
one broadcast is split into parts, with one corpus scan per part; only the scan results are shuffled.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from orderlens.llm import wu_manber
from orderlens.llm.arrays import to_list_array, to_struct_array
from orderlens.llm.text import ALPHANUMERIC, Words, as_bytes, make_text_udf
from orderlens.operators.joins import join_small_lookup
from orderlens.operators.ranking import running_totals
from orderlens.session import materialize, repartition_if_needed

WINDOW = 10
# An index is about ten times the size of its source text.
MAX_PART_BYTES = 8 * 2**20

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Report where each row of ``docs`` matches ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than the window must match in full. Words are runs of
    ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII letters only.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (matched word count), ``item_ids`` (distinct, sorted, as strings) and
    ``spans`` (runs of matched words, as end-exclusive word and code point offsets). Null and empty texts have no words,
    and such items match nothing. Items with a null ID still match but are omitted from ``item_ids``. Duplicate
    documents each get an output row; duplicate items count once.
    """
    df = repartition_if_needed(docs.select("doc_id", "text"))
    scanners = _build_scanners(benchmark, window, max_part_bytes)
    if len(scanners) == 1:
        results = df.select("doc_id", scanners[0]("text").alias("found")).select(
            "doc_id", "found.*"
        )
    else:
        results = _scan_in_parts(df, scanners)
    return results.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
        "spans",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, unchanged. Null and empty texts are kept."""
    scanners = _build_scanners(benchmark, window, max_part_bytes)
    if len(scanners) == 1:
        return repartition_if_needed(docs).filter(size(scanners[0]("text").spans) == 0)
    df = repartition_if_needed(docs).select(
        struct("*").alias("row"), "text", sha2("text", 256).alias("digest")
    )
    contaminated = reduce(
        DataFrame.union, (df.filter(size(scan("text").spans) > 0) for scan in scanners)
    )
    digests = contaminated.select("digest", lit(True).alias("is_tainted")).distinct()
    return (
        join_small_lookup(df.drop("text"), digests, "digest")
        .filter("is_tainted IS NULL")
        .select("row.*")
    )


def _build_scanners(
    benchmark: DataFrame, window: int, max_part_bytes: int
) -> list[Callable[[str], Column]]:
    """Build one search UDF per benchmark part. A part can exceed ``max_part_bytes`` by at most one item."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    items = benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text").filter(
        "text IS NOT NULL"
    )
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if n_bytes <= max_part_bytes:
        return [_build_scanner(items, window)]
    items_with_offsets = materialize(
        running_totals(items, [], ["item_id"], {"end": octet_length("text")})
    )
    part_id = expr(f"(end - 1) DIV {max_part_bytes}")
    n_parts = -(-n_bytes // max_part_bytes)
    return [
        _build_scanner(items_with_offsets.filter(part_id == i), window)
        for i in range(n_parts)
    ]


def _build_scanner(items: DataFrame, window: int) -> Callable[[str], Column]:
    item_table = items.select("item_id", "text").toArrow()
    tokenized = Words.split(as_bytes(item_table["text"]), ALPHANUMERIC)
    table_tuples = [tuple(table) for table in wu_manber.build_tables(tokenized, window)]
    index = item_table["item_id"].combine_chunks(), tuple(tokenized), table_tuples
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)

    def scan(texts: list[bytes]) -> pa.Array:
        item_ids, item_words, tables = broadcast_index.value
        words = Words.split(texts, ALPHANUMERIC)
        tables = [wu_manber.PatternTable(*table) for table in tables]
        is_hit, doc_indices, item_indices = wu_manber.search(
            words, Words(*item_words), tables
        )
        matched_ids = to_list_array(
            doc_indices, item_ids.take(item_indices), len(texts)
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            item_ids=matched_ids,
            spans=_spans(words, np.flatnonzero(is_hit)),
        )

    return make_text_udf(
        scan, f"n_words bigint, item_ids array<string>, spans {_SPANS_SCHEMA}"
    )


def _spans(words: Words, hits: np.ndarray) -> pa.Array:
    """Return the spans of consecutive matched words in each document."""
    # Adding the document index leaves a gap between documents, so spans never cross a document boundary.
    positions = hits + words.owners(hits)
    first_hits = hits[np.diff(positions, prepend=-2) > 1]
    last_hits = hits[np.diff(positions, append=np.inf) > 1]
    doc_indices = words.owners(first_hits)
    start = words.code_points(doc_indices, words.starts[first_hits])
    end = words.code_points(doc_indices, words.ends[last_hits])
    first_word = first_hits - words.bounds[doc_indices]
    end_word = last_hits + 1 - words.bounds[doc_indices]
    return to_list_array(
        doc_indices,
        to_struct_array(first_word=first_word, end_word=end_word, start=start, end=end),
        len(words.bounds) - 1,
    )


def _scan_in_parts(
    docs: DataFrame, scanners: list[Callable[[str], Column]]
) -> DataFrame:
    """Scan once per benchmark part, then merge each row's item IDs and overlapping spans."""
    digest = xxhash64("text").alias("digest")
    scans = (
        docs.select("doc_id", digest, scan("text").alias("found")) for scan in scanners
    )
    results = reduce(DataFrame.union, scans).select("doc_id", "digest", "found.*")
    aggregated = results.groupBy("doc_id", "digest", "n_words").agg(
        flatten(collect_set("item_ids")).alias("item_ids"),
        sort_array(flatten(collect_set("spans"))).alias("spans"),
        expr(f"count(*) DIV {len(scanners)}").alias("n_repeats"),
    )

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        merged_span = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged_span = merged_span.withField("end", greatest(last.end, span.end))
        updated_spans = array_append(F.slice(spans, 1, size(spans) - 1), merged_span)
        return when(span.first_word <= last.end_word, updated_spans).otherwise(
            array_append(spans, span)
        )

    merged = aggregated.withColumn(
        "spans", aggregate("spans", array().cast(_SPANS_SCHEMA), merge_span)
    )
    return merged.withColumn("repeat", explode(sequence(lit(1), "n_repeats")))
