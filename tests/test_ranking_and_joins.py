"""Tests that running totals, row numbers and joins are correct across partitions."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from orderlens.operators.joins import (
    filter_by_keys,
    join_lookup,
    join_small_lookup,
    prefilter_by_keys,
    salt_hot_keys,
    bloom_filter_by_key,
)
from orderlens.operators.ranking import (
    top_n_per_group,
    with_unordered_row_number,
    running_totals,
    with_row_ids,
)
from tests.support import assert_same_rows, values


def test_running_totals_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, 'big') AS team", "id", "id % 7 AS amount"
    )
    totals_df = running_totals(df, ["team"], [desc("id")], {"so_far": "amount"})

    expected = []
    for team in (None, "big"):
        ids = [
            row_id
            for row_id in range(899, -1, -1)
            if (row_id % 3 == 0) == (team is None)
        ]
        sums = list(accumulate(row_id % 7 for row_id in ids))
        expected += [
            (team, row_id, running_total, sums[-1])
            for row_id, running_total in zip(ids, sums)
        ]
    assert_same_rows(
        totals_df.select("team", "id", "so_far", "so_far_total").collect(), expected
    )


def test_unordered_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    results = [
        sorted(
            with_unordered_row_number(
                df.selectExpr("id", "id % 2 AS team"), ["team"], "id", "no", 150
            ).collect()
        )
        for df in (spark.range(300, numPartitions=1), spark.range(300).repartition(5))
    ]
    assert results[0] == results[1]
    assert sorted(row.no for row in results[0] if row.team == 1) == list(range(1, 151))


def test_row_ids_are_unique_for_duplicates_and_independent_of_row_order(table):
    rows = [("same", 1)] * 20 + [(None, None), ("other", 2)]
    forward, backward = (
        sorted(with_row_ids(table("a string, b int", data)).collect())
        for data in (rows, rows[::-1])
    )
    assert forward == backward
    assert [row.row_id for row in forward] == list(range(1, 23))


def test_top_n_per_group_keeps_highest_ranked_rows(table):
    df = table("team string, score int", [("a", 1), ("a", 3), ("a", 2), (None, 5)])
    assert_same_rows(
        top_n_per_group(df, ["team"], [desc("score")], 2).collect(),
        [("a", 3), ("a", 2), (None, 5)],
    )


def test_salting_distributes_hot_and_null_keys_without_changing_join_result(
    spark, table
):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'guest' WHEN 1 THEN CAST(id AS STRING) END AS key"
    )
    df = spark.range(1_200, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = table(
        "key string, note string",
        [("guest", "shared"), ("4", "known"), (None, "never")],
    )

    salted_df, _ = salt_hot_keys(
        df, lookup_df, "key", spark_partition_id(), rows_per_salt=100
    )
    assert max(Counter(salted_df.select("key", "_salt").collect()).values()) <= 100
    salted_join_df = join_lookup(df, lookup_df, "key", rows_per_salt=100)
    for joined_df in (
        salted_join_df,
        join_small_lookup(df, lookup_df, "key"),
        join_small_lookup(df, lookup_df, "key", max_bytes=1),
    ):
        assert joined_df.columns == ["id", "key", "note"]
        assert Counter(values(joined_df, "note")) == {
            "shared": 400,
            "known": 1,
            None: 799,
        }


def test_key_filters_are_null_safe_and_broadcast_only_small_key_sets(table):
    df = table("key string", [("a",), ("b",), (None,)])
    keys_df = table("key string", [("a",), (None,)])
    assert values(filter_by_keys(df, keys_df, ["key"], "left_anti"), "key") == ["b"]
    assert values(prefilter_by_keys(df, keys_df), "key") == ["a", None]
    assert prefilter_by_keys(df, keys_df, max_bytes=1) is df


@pytest.mark.parametrize(
    "n_words, most_strays", [(2**21, 0), (400, 0.015), (200, 0.07), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, n_words, most_strays
):
    df = spark.range(100_000).selectExpr("id AS key", "'mine' AS _word")
    keys_df = spark.range(0, 100_000, 50).selectExpr("CAST(id AS INT) AS key")
    filtered_df = bloom_filter_by_key(df, keys_df, "key", n_words)
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("key % 50 = 0").count() == 2_000
    )
    assert filtered_df.filter("key % 50 > 0").count() <= most_strays * 98_000
