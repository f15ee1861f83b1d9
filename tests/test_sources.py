"""Tests for reading inputs, writing outputs and upserting into keyed tables."""

import math
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from orderlens.operators.encoding import Vocabulary
from orderlens.operators.features import FeatureLayout, RiskFeatures
from orderlens.session import CHECKPOINT_DIR_SETTING, ensure_checkpoint_dir
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import (
    read_csv_text,
    read_dataset,
    read_with_row_ids,
    write_csv,
)
from tests.support import assert_same_rows

COLUMN_TYPES = {
    "order_id": "string",
    "order_date": "timestamp_ntz",
    "unit_price": "double",
}
SCHEMA = "order_id string, order_date timestamp_ntz, unit_price double"


def test_csv_round_trip_preserves_special_characters_and_precision(
    spark, table, tmp_path
):
    # These synthetic order IDs exercise CSV quoting and escaping.
    rows = [
        (' a,"b"\\\nc😀 ', datetime(2024, 3, 10, 2, 30, 0, 7), 0.1 + 0.2),
        (None, None, None),
    ]
    write_csv(table(SCHEMA, rows), str(tmp_path / "orders.csv"))
    assert (
        read_dataset(spark, str(tmp_path / "orders.csv"), COLUMN_TYPES).collect()
        == rows
    )


def test_read_normalizes_spreadsheet_headers_and_assigns_row_ids(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "Unit Price,Remark,Date,OrderID\n2.5,x,2024-01-05,A1\n2.5,y,2024-01-05,A1\n"
    )
    orders_df = read_with_row_ids(spark, str(tmp_path / "sheet.csv"), COLUMN_TYPES)
    assert orders_df.columns == ["row_id", *COLUMN_TYPES]
    assert sorted(orders_df.collect()) == [
        (row_id, "A1", datetime(2024, 1, 5), 2.5) for row_id in (1, 2)
    ]


def test_csv_accepts_float_notation_but_rejects_fractions_in_integer_columns(
    spark, tmp_path
):
    column_types = {"quantity": "bigint", "unit_price": "double"}
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text("quantity,unit_price\n3.0,1e2\nnan,\n")
    assert read_dataset(spark, str(csv_path), column_types).collect() == [
        (3, 100.0),
        (None, None),
    ]
    csv_path.write_text("quantity,unit_price\n3.5,1\n")
    with pytest.raises(
        PySparkException, match="quantity must be of type bigint, but holds: 3.5"
    ):
        read_dataset(spark, str(csv_path), column_types)


def test_csv_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    csv_path = tmp_path / "sheet.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    for separator, is_split in [(", ", True), ("\n", False)]:
        csv_path.write_text(
            "no,address\n" + "".join(f'{i},"a ""b""{separator}c"\n' for i in range(200))
        )
        df = read_csv_text(session, str(csv_path))
        assert (df.select(spark_partition_id()).distinct().count() > 2) == is_split
        assert_same_rows(
            df.collect(), [(str(i), f'a "b"{separator}c') for i in range(200)]
        )


def test_parquet_columns_are_cast_only_if_lossless(spark, table, tmp_path):
    column_types = {
        "quantity": "bigint",
        "unit_price": "double",
        "order_date": "timestamp_ntz",
    }
    rows = [(3.0, 7, date(2024, 1, 5)), (math.nan, None, None), (3.5, 2**53 + 1, None)]
    for name, subset in [("sound", rows[:2]), ("lossy", rows)]:
        table(
            "quantity double, unit_price bigint, order_date date", subset
        ).write.parquet(str(tmp_path / name))
    converted = read_dataset(spark, str(tmp_path / "sound"), column_types).collect()
    assert converted == [(3, 7.0, datetime(2024, 1, 5)), (None, None, None)]
    for name in ("quantity", "unit_price"):
        with pytest.raises(PySparkException, match=f"{name} must be of type"):
            read_dataset(spark, str(tmp_path / "lossy"), column_types).select(
                name
            ).collect()


def test_missing_path_or_column_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_dataset(spark, str(tmp_path / "absent"), COLUMN_TYPES)
    with pytest.raises(ValueError, match="unit_price"):
        read_dataset(spark, f"{tiny_dir}/risk_scores.parquet", COLUMN_TYPES)


def test_fitted_values_round_trip_and_truncated_file_is_treated_as_missing(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path), "job")
    fitted = RiskFeatures(
        0.1 + 0.2, FeatureLayout(["quantity"], Vocabulary({"product": ["", "é", "😀"]}))
    )
    output.save("fitted", fitted)
    assert output.load("fitted", RiskFeatures) == fitted
    (tmp_path / "cut.json").write_text('{"threshold": 0.3')
    assert not output.has_saved("cut")
    with pytest.raises(FileNotFoundError):
        output.load("cut", RiskFeatures)


def test_checkpoint_dir_is_default_output_root_and_required_on_cluster(spark):
    assert OutputFolder(spark, None, "job").root.startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        ensure_checkpoint_dir(yarn_session)


def test_keyed_table_upserts_deletes_and_compacts_layers(
    spark, table, tmp_path, monkeypatch
):
    def make_df(*rows):
        return table("key string, value int", rows)

    monkeypatch.setattr("orderlens.sources.keyed.MAX_LAYERS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.commit(make_df(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    keyed_table.commit(
        make_df(("a", 3), (None, 2)), removed=table("key string", [("a",)])
    )
    assert_same_rows(keyed_table.read().collect(), [("a", 3), ("b", 1), (None, 2)])
    keyed_table.commit(make_df(("c", 1)), removed=make_df(("b", 1)))
    keyed_table.commit(make_df(("b", 4)))
    keyed_table.commit(make_df(("replayed", 0)), version=3)

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert len(list((tmp_path / "folded").iterdir())) == 1
    assert_same_rows(
        reopened.read().collect(), [("a", 3), ("b", 4), ("c", 1), (None, 2)]
    )
    assert_same_rows(
        reopened.changed_since(1).select("key", "value").collect(),
        [("c", 1), ("b", 1), ("b", 4)],
    )


def test_failed_commit_leaves_previous_version_readable(spark, table, tmp_path):
    df = table("key string, value int", [("a", 1)])
    KeyedTable(spark, str(tmp_path), ["key"]).commit(df)
    failing_df = df.withColumn("value", raise_error("made-up failure").cast("int"))
    with pytest.raises(PySparkException, match="made-up failure"):
        KeyedTable(spark, str(tmp_path), ["key"]).commit(failing_df)
    (tmp_path / "manifests" / "0000000001.json").write_text('{"version": 1, ')

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert reopened.read().collect() == [("a", 1)]
    reopened.commit(df.withColumn("value", lit(2)))
    assert KeyedTable(spark, str(tmp_path), ["key"]).read().collect() == [("a", 2)]
