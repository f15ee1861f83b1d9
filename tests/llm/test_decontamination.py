"""Tests for Wu-Manber search and benchmark decontamination."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from orderlens.llm import wu_manber
from orderlens.llm.decontamination import decontaminate, find_contamination
from orderlens.llm.text import ALPHANUMERIC, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    *[(9, "three four five")] * 2,
    (None, "été"),
    (1, None),
    (2, "..."),
]
TEXTS = [
    "É, one TWO-three four five; six",
    "one two",
    "three",
    "un été",
    "one two threefour",
    *EDGE_CASE_TEXTS,
]

word_lists = st.lists(
    st.lists(st.sampled_from(["a", "b", "ab"]), max_size=90), max_size=4
)


def split(texts):
    return Words.split([" ".join(words).encode() for words in texts], ALPHANUMERIC)


@settings(deadline=None)
@given(word_lists, word_lists, st.integers(1, 8))
def test_search_matches_brute_force(texts, items, window):
    expected_hits = [np.zeros(len(text), bool) for text in texts]
    expected_pairs = set()
    for item_index, item in enumerate(items):
        length = min(len(item), window)
        ngrams = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if length
        ]
        for text_index, text in enumerate(texts):
            for start in (
                start
                for start in range(len(text))
                if text[start : start + length] in ngrams
            ):
                expected_hits[text_index][start : start + length] = True
                expected_pairs.add((text_index, item_index))
    is_hit, *match_indices = wu_manber.search(
        split(texts), split(items), wu_manber.build_tables(split(items), window)
    )
    assert is_hit.tolist() == [hit for mask in expected_hits for hit in mask]
    assert list(zip(*match_indices, strict=True)) == sorted(expected_pairs)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    items = split([["a", "b", "c", "d"]])
    is_hit, *_ = wu_manber.search(
        split([list("abxdabcd")]), items, wu_manber.build_tables(items, 4)
    )
    assert is_hit.tolist() == [False] * 4 + [True] * 4


def test_most_blocks_have_maximum_shift():
    (table,) = wu_manber.build_tables(split([random_words(random.Random(0), 5000)]), 10)
    assert np.mean(table.shifts == 8) > 0.9


@pytest.mark.parametrize("max_part_bytes", [10_000, 20])
def test_merges_overlapping_spans_regardless_of_benchmark_part_size(
    documents, table, max_part_bytes
):
    docs = with_conflicting_columns(documents(TEXTS).union(documents(TEXTS[:2])))
    benchmark = table("item_id int, text string", BENCHMARK_ITEMS)
    report = find_contamination(docs, benchmark, 3, max_part_bytes).collect()
    rows_by_id = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, row.spans) for row in report
    }
    assert len(report) == len(TEXTS) + 2
    assert rows_by_id[0] == (7, 5, ["10", "9"], [(1, 6, 3, 26)])
    assert rows_by_id[3] == (2, 1, [], [(1, 2, 3, 6)])
    assert rows_by_id[5] == (0, 0, [], [])

    clean_docs = decontaminate(docs, benchmark, 3, max_part_bytes)
    assert clean_docs.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        1,
        1,
        2,
        *range(4, len(TEXTS)),
    ]


def test_empty_benchmark_produces_no_matches(documents, table):
    rows_by_id = collect_by_id(
        find_contamination(documents(TEXTS[:3]), table("item_id int, text string", []))
    )
    assert [rows_by_id[doc_id].n_hit for doc_id in range(3)] == [0, 0, 0]


def test_multipart_benchmark_avoids_partition_skew_on_duplicate_texts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    text_expr = "IF(id % 10 = 0, 'one two three', 'a clean copy') AS text"
    docs = session.range(800, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    clean_docs = decontaminate(
        docs,
        session.createDataFrame(BENCHMARK_ITEMS, "item_id int, text string"),
        3,
        max_part_bytes=30,
    )
    assert [
        row["count"]
        for row in clean_docs.groupBy(spark_partition_id()).count().collect()
    ] == [90] * 8
