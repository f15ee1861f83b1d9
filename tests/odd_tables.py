"""Generate edge-case versions of the shop tables. All injected text and numbers are synthetic."""

import math
import random

from tests.support import read_rows, write_rows

EDGE_CASE_TEXT = (
    "",
    " ",
    "Other",
    "Unknown",
    "NoCoupon",
    "kettle",
    "KETTLE",
    "it's",
    "a.b",
    "a`b",
    "100%",
    "é",
    "é",
    "😀",
)
EDGE_CASE_DATES = (
    "2024-02-30",
    "2024-02-29",
    "2024-03-10 02:30:00",
    "2024-01-05 24:00:00",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T10:00:00",
    "0000-01-01",
    "",
)
_LINE_TEMPLATE = (
    'A1,2024-01-05,C1,Kettle,{quantity},{price},{address},Cash,Open,,3,"",Search,9.5'
)
EDGE_CASE_LINES = (
    _LINE_TEMPLATE.format(
        quantity="2", price="4.75", address='"1 ""Long"" Road, Town\\"'
    ),
    _LINE_TEMPLATE.format(
        quantity='"-2"', price="-0", address='"' + 'x""' * 20_000 + '"'
    ),
    _LINE_TEMPLATE.format(quantity="2", price="4.75", address='1 "Short" Road'),
    _LINE_TEMPLATE.format(quantity="2", price="4.75", address='"unclosed'),
    _LINE_TEMPLATE.format(quantity="2", price="4.75", address="one,too many"),
    _LINE_TEMPLATE.format(quantity="2.0", price="4.75", address=""),
    _LINE_TEMPLATE.format(quantity="1234567890123456789", price="4.75", address=""),
    _LINE_TEMPLATE.format(quantity="٢", price="4.75", address=""),
    _LINE_TEMPLATE.format(quantity="2", price="4.", address=""),
    _LINE_TEMPLATE.format(quantity="2", price="NaN", address=""),
    "," * 13,
    " ",
)
EDGE_CASE_RULES = (
    {"column_name": "product", "dtype_check": "categorical", "allowed_values": []},
    {
        "column_name": "coupon_code",
        "dtype_check": "string",
        "allowed_values": [None, "it's", ""],
    },
    {"column_name": "Product", "dtype_check": "string"},
    {
        "column_name": "quantity",
        "dtype_check": "Numeric",
        "min_value": 100.0,
        "allowed_values": ["1"],
    },
    {"column_name": "order_id", "dtype_check": "numeric", "max_value": 0.0},
)

_CATEGORICAL_COLUMNS = ("product", "payment_method", "referral_source")
_NUMERIC_COLUMNS = ("quantity", "unit_price", "items_in_cart", "total_price")
_UNVALIDATED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "order_status",
    "coupon_code",
    *_CATEGORICAL_COLUMNS,
    *_NUMERIC_COLUMNS,
)
# Table name -> (unique key column, columns that may be set to null).
_KEY_AND_NULLABLE_COLUMNS = {
    "raw_orders": (None, _UNVALIDATED_COLUMNS),
    "marketplace_orders": ("row_id", _UNVALIDATED_COLUMNS),
    "cleaned_orders": (
        "row_id",
        ("customer_id", "customer_order_count", "order_status", *_CATEGORICAL_COLUMNS),
    ),
    "featured_orders": (
        None,
        ("customer_id", "avg_item_value", "price_per_unit", *_CATEGORICAL_COLUMNS),
    ),
    "order_feed": ("event_id", _UNVALIDATED_COLUMNS),
    "export_lines": ("line_id", ("line_text",)),
    "risk_scores": ("score_id", ("score", "is_fraud")),
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    rng = random.Random(7)
    for table_name, (key_column, nullable_columns) in _KEY_AND_NULLABLE_COLUMNS.items():
        rows = [
            _inject_edge_cases(row, table_name, nullable_columns, rng)
            for row in read_rows(source_dir, table_name)
        ]
        rows += [dict(rows[20]) for _ in range(len(rows) // 2)]
        if table_name == "export_lines":
            rows += [
                {"file_name": "odd.csv", "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(EDGE_CASE_LINES, 2)
            ]
        if key_column:
            rows = [row | {key_column: 3 * i - 100} for i, row in enumerate(rows)]
        if table_name == "order_feed":
            rows += rng.choices(rows, k=50)
        rng.shuffle(rows)
        write_rows(target_dir, table_name, rows[::2])
        write_rows(target_dir, table_name, rows[1::2])

    rules = [
        rule | {"rule_id": -i, "is_nullable": True}
        for i, rule in enumerate(EDGE_CASE_RULES, 1)
    ]
    write_rows(
        target_dir, "column_rules", read_rows(source_dir, "column_rules") + rules
    )
    write_rows(
        target_dir, "campaign_segments", read_rows(source_dir, "campaign_segments")
    )


def _inject_edge_cases(
    row: dict, table_name: str, nullable_columns: tuple[str, ...], rng: random.Random
) -> dict:
    for column in nullable_columns:
        if rng.random() < 0.02:
            row[column] = None
        elif isinstance(row[column], str) and rng.random() < 0.05:
            row[column] = rng.choice(
                EDGE_CASE_DATES if column == "order_date" else EDGE_CASE_TEXT
            )
    if table_name in ("raw_orders", "marketplace_orders"):
        # Inject enough missing values to trigger KNN imputation for both price columns.
        row |= {
            column: math.nan
            for column in ("unit_price", "total_price")
            if rng.random() < 0.35
        }
    return row
