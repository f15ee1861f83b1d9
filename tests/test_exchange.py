"""Tests for conforming sales channel tables to a common schema and for the CSV handoff."""

import csv
import math
from collections import Counter
from datetime import datetime

from orderlens.plans.exchange import (
    ORDER_SOURCES,
    conform,
    conform_order_sources,
    exchange_csv_handoff,
)
from orderlens.sources.schemas import ORDER_SCHEMA, TABLE_SCHEMAS
from orderlens.sources.tables import read_dataset
from tests.support import read_rows, write_rows


def test_conform_casts_to_integer_only_when_lossless(table):
    rows = [
        (2.0**63, 2.5, "2024-02-30", 1),
        (-(2.0**63), -3.0, "2024-01-05", 1),
        (math.nan, None, None, 1),
    ]
    conformed_df = conform(
        {
            "shop": table(
                "items_in_cart double, quantity double, order_date string, extra int",
                rows,
            )
        }
    )
    assert conformed_df.drop(
        "source_table", "lossy_columns", "refusals"
    ).dtypes == list(ORDER_SCHEMA.items())
    assert conformed_df.select(
        "quantity", "items_in_cart", "order_date", "product", "lossy_columns"
    ).collect() == [
        (None, None, None, None, ["quantity", "items_in_cart"]),
        (-3, -(2**63), datetime(2024, 1, 5), None, []),
        (None, None, None, None, []),
    ]


def test_every_source_row_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    sources = {name: read_rows(odd_dir, name) for name in ORDER_SOURCES}
    sources["cleaned_orders"][0]["quantity"] = 1.25
    for name, rows in sources.items():
        write_rows(tmp_path, name, rows)
    for _ in range(2):
        rows = conform_order_sources(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
    assert Counter(row.source_table for row in rows) == {
        name: len(source_rows) for name, source_rows in sources.items()
    }

    quarantined_rows = spark.read.parquet(
        str(tmp_path / "out" / "quarantined_orders")
    ).collect()
    fractional_rows = [
        row
        for row in sources["cleaned_orders"]
        if row["quantity"] % 1 or row["items_in_cart"] % 1
    ]
    assert len(quarantined_rows) == len(fractional_rows)
    assert ("quantity", "1.25", "is not exactly a bigint") in [
        row.refusals[0] for row in quarantined_rows
    ]
    loaded_rows = read_dataset(
        spark, str(tmp_path / "out" / "orders"), TABLE_SCHEMAS["raw_orders"]
    ).collect()
    assert len(loaded_rows) == len(rows) - len(quarantined_rows)


def test_csv_round_trip_preserves_values_except_empty_strings_and_nan(
    spark, odd_dir, tmp_path
):
    # Synthetic addresses that exercise CSV parsing edge cases.
    addresses = [
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        "\\",
        '\\"',
        " x ",
        "#",
        "NaN",
        "null",
        "",
        "﻿a",
        "row_id,order_id\n1,2",
    ]
    rows = read_rows(odd_dir, "cleaned_orders")
    for row, address in zip(rows, addresses):
        row |= {
            "shipping_address": address,
            "unit_price": math.nan,
            "order_date": datetime(2024, 3, 10, 2, 30, 0, 7),
        }
    write_rows(tmp_path, "cleaned_orders", rows)
    for _ in range(2):
        loaded_df = exchange_csv_handoff(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [
        tuple(
            None if value == "" or value != value else value for value in row.values()
        )
        for row in rows
    ]
    assert loaded_df.dtypes == list(TABLE_SCHEMAS["cleaned_orders"].items()) and sorted(
        loaded_df.collect()
    ) == sorted(expected)

    [csv_path] = (tmp_path / "out" / "cleaned_orders.csv").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [record["shipping_address"] for record in csv.DictReader(csv_file)][
            : len(addresses)
        ] == addresses
