"""Tests for the execution cost of preparing training data, using synthetic inputs."""

import numpy as np
import pytest

from orderlens.operators import neighbors
from orderlens.operators.encoding import Vocabulary
from orderlens.operators.features import FeatureLayout
from orderlens.operators.ranking import with_row_number, with_row_ids

LAYOUT = FeatureLayout(
    ["x"], Vocabulary({"product": ["a", "b", "c"], "colour": [], "channel": ["shop"]})
)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.range(900, numPartitions=3).selectExpr(
        "id AS row_id",
        "sin(id) AS x",
        "int(sin(id) + 3 * sin(id * id) > 1) AS is_fraud",
        "array('a', 'c', 'unseen', NULL)[int(id % 4)] AS product",
        "'red' AS colour",
        "'shop' AS channel",
    )


def test_row_ids_follow_content_hash_order_across_partitions_without_second_shuffle(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(600, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS amount"
    )
    numbered_df = with_row_ids(df)
    numbered_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected_df = with_row_number(
        df.selectExpr("amount", "xxhash64(amount) AS content"),
        [],
        ["content"],
        "row_id",
    )
    assert sorted(numbered_df.collect()) == sorted(
        expected_df.select("row_id", "amount").collect()
    )
