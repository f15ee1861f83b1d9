"""Input table schemas. Timestamps are in the shop's local time, without a time zone."""

from collections.abc import Mapping

from orderlens.functions.columns import quoted
from orderlens.functions.orders import AMOUNT_COLUMNS, OUTLIER_FLAGS

TableSchema = Mapping[str, str]

ORDER_SCHEMA: TableSchema = {
    "order_id": "string",
    "order_date": "timestamp_ntz",
    "customer_id": "string",
    "product": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "shipping_address": "string",
    "payment_method": "string",
    "order_status": "string",
    "tracking_number": "string",
    "items_in_cart": "bigint",
    "coupon_code": "string",
    "referral_source": "string",
    "total_price": "double",
}

PREPARED_ORDER_SCHEMA: TableSchema = {
    **ORDER_SCHEMA,
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    "order_month": "int",
    "order_day_of_week": "int",
    "is_weekend_order": "int",
    "coupon_used": "int",
    "cart_fill_ratio": "double",
    "customer_order_count": "bigint",
    "is_repeat_customer": "int",
    **dict.fromkeys(OUTLIER_FLAGS, "int"),
}


def _drop_columns(schema: TableSchema, *columns: str) -> TableSchema:
    return {
        name: data_type for name, data_type in schema.items() if name not in columns
    }


_SHIPPING_COLUMNS = ("shipping_address", "tracking_number")
_TRAINING_ONLY_COLUMNS = (
    "order_status",
    "coupon_code",
    "customer_order_count",
    "is_repeat_customer",
    *OUTLIER_FLAGS,
)

TABLE_SCHEMAS: Mapping[str, TableSchema] = {
    "raw_orders": {**ORDER_SCHEMA, "order_date": "string"},
    "marketplace_orders": {
        "row_id": "bigint",
        **_drop_columns(ORDER_SCHEMA, *_SHIPPING_COLUMNS),
    },
    "cleaned_orders": {"row_id": "bigint", **PREPARED_ORDER_SCHEMA},
    "featured_orders": {
        **_drop_columns(
            PREPARED_ORDER_SCHEMA, *_SHIPPING_COLUMNS, *_TRAINING_ONLY_COLUMNS
        ),
        "is_fraud": "int",
        "avg_item_value": "double",
        "price_per_unit": "double",
        "is_high_value": "int",
    },
    "order_feed": {"event_id": "bigint", "sent_at": "timestamp_ntz", **ORDER_SCHEMA},
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "risk_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "order_id": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
        "is_fraud": "int",
    },
    "campaign_segments": {
        "customer_id": "string",
        "segment_no": "int",
        "assigned_at": "timestamp_ntz",
    },
    "column_rules": {
        "rule_id": "bigint",
        "column_name": "string",
        "dtype_check": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
        "is_nullable": "boolean",
    },
}


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
