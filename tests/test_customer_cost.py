"""Tests for the shuffle cost of customer profiling on synthetic orders with key skew, duplicates, ties and nulls."""

import re

import pytest

from orderlens.operators import customers
from orderlens.sources.schemas import TABLE_SCHEMAS, to_ddl
from tests.support import assert_same_rows

ORDERS = [
    *[
        {
            "customer_id": "guest",
            "product": "Lamp",
            "payment_method": "Card",
            "total_price": 2.0,
        }
    ]
    * 30,
    *[
        {"customer_id": "guest", "product": "Mug", "payment_method": method}
        for method in ("Cash", "Wallet")
    ]
    * 20,
    *[
        {"customer_id": "tied", "product": name, "referral_source": "", "is_fraud": 1}
        for name in ("mug", "Mug")
    ],
    *[{"customer_id": "tied", "is_fraud": 0}] * 3,
    {"customer_id": "blank"},
    {"product": "Lamp", "total_price": 5.0},
]


@pytest.fixture(scope="module")
def orders(table):
    schema = TABLE_SCHEMAS["featured_orders"]
    return table(
        to_ddl(schema), [map(order.get, schema) for order in ORDERS]
    ).repartition(3)


def test_category_modes_sum_counts_across_combinations_and_ignore_nulls(orders):
    empty_mode = (None, 0, 0)
    expected = [
        ("blank", empty_mode, empty_mode, empty_mode),
        ("guest", ("Mug", 40, 2), ("Card", 30, 3), empty_mode),
        ("tied", ("Mug", 1, 2), empty_mode, ("", 2, 1)),
    ]
    assert sorted(customers._aggregate_category_modes(orders).collect()) == expected
    assert customers.get_customer_favorites(orders.limit(0)).collect() == []
    profiles_df = customers.Customers.from_orders(orders).table.select(
        "customer_id", "unique_products", "top_product"
    )
    assert_same_rows(
        profiles_df.collect(),
        [("blank", 0, customers.OTHER), ("guest", 2, "Mug"), ("tied", 2, "Mug")],
    )


def test_categories_are_partially_aggregated_before_shuffles_and_exploded_after(
    orders, capsys
):
    customers._aggregate_category_modes(orders).explain()
    shuffle = "Exchange hashpartitioning"
    partial_count = "partial_count(1)"
    plan_steps = re.findall(
        f"Generate|{shuffle}|{re.escape(partial_count)}", capsys.readouterr().out
    )
    assert plan_steps[::-1] == [partial_count, shuffle, shuffle, "Generate"]


def test_means_ignore_nulls_and_reuse_order_count(orders, capsys):
    metrics_df = customers.aggregate_customers(
        orders, ["avg_order_value", "total_orders", "fraud_proxy_rate"]
    )
    expected = [
        ("blank", None, 1, None),
        ("guest", 2.0, 70, None),
        ("tied", None, 5, 0.4),
        (None, 5.0, 1, None),
    ]
    assert_same_rows(metrics_df.collect(), expected)
    metrics_df.explain()
    assert "partial_avg" not in capsys.readouterr().out
