"""DuckDB reference queries for the cleaning job."""

from orderlens.plans.imputation_sql import impute_by_rate_ctes
from orderlens.plans.profiling_sql import monthly_counts_sql
from orderlens.plans.shared_sql import (
    CAPPED_COLUMNS,
    CATEGORICAL_COLUMNS,
    CHECKOUT_FEATURES,
    CONTINUOUS_COLUMNS,
    ONE_HOT_COLUMNS,
    IQR_BOUNDS,
    FREQUENCY_FEATURES,
    NUMERIC_COLUMNS,
    OUTLIER_FLAGS,
    TYPED_RAW_ORDERS,
    render_per_column,
    active_indicators,
    standardized,
    union,
)

PREPARE_ORDERS = f"""
WITH {impute_by_rate_ctes(TYPED_RAW_ORDERS)}
SELECT repaired.* REPLACE ({CAPPED_COLUMNS}, coalesce(coupon_code, 'NoCoupon') AS coupon_code),
       {CHECKOUT_FEATURES}, {FREQUENCY_FEATURES}, {OUTLIER_FLAGS}
FROM repaired, (SELECT {IQR_BOUNDS} FROM repaired)"""

_WITH_PREPARED = f"WITH prepared AS MATERIALIZED ({PREPARE_ORDERS})"

MODEL_READY_ORDERS = f"""
{_WITH_PREPARED}
SELECT order_id, customer_id, {standardized(CONTINUOUS_COLUMNS)}, is_weekend_order, coupon_used, is_repeat_customer,
       {render_per_column("{c}_was_outlier")}, {active_indicators(ONE_HOT_COLUMNS)} AS indicators,
       (SELECT {render_per_column("count(DISTINCT {c})", ONE_HOT_COLUMNS, " + ")} FROM prepared)::INT AS n_indicators
FROM prepared"""


def _failure_counts_sql(
    check_name: str, failure_condition: str, columns: tuple[str, ...]
) -> str:
    return union(
        f"""SELECT '{{c}}' AS column_name, '{check_name}' AS check_name, count(*) FILTER ({{c}} {failure_condition}) AS n_failed,
                   count(*) AS n_checked FROM prepared""",
        columns,
    )


_UNIT_INTERVAL_COLUMNS = ("coupon_used", "is_weekend_order", "cart_fill_ratio")
VALIDATE_PREPARED_ORDERS = f"""
{_WITH_PREPARED}
SELECT * FROM ({_failure_counts_sql("nullability", "IS NULL", ("order_id", "order_date", *NUMERIC_COLUMNS, *_UNIT_INTERVAL_COLUMNS))}
               UNION ALL {_failure_counts_sql("min_bound", "< 0", (*NUMERIC_COLUMNS, *_UNIT_INTERVAL_COLUMNS))}
               UNION ALL {_failure_counts_sql("max_bound", "> 1", _UNIT_INTERVAL_COLUMNS)})
WHERE n_failed > 0"""

_CATEGORY_SHARES = union(
    """SELECT '{c}' AS report_section, {c} AS item_name, 100 * count(*) / sum(count(*)) OVER () AS item_value
       FROM prepared WHERE {c} IS NOT NULL GROUP BY {c}""",
    CATEGORICAL_COLUMNS,
)
ORDER_INSIGHTS_REPORT = f"""
{_WITH_PREPARED}
{_CATEGORY_SHARES}
UNION ALL SELECT 'month', strftime(month_start, '%Y-%m'), n_orders FROM ({monthly_counts_sql("prepared")})
UNION ALL SELECT 'kpi', 'weekend_pct', 100 * sum(is_weekend_order) / count(*) FROM prepared
UNION ALL SELECT 'kpi', 'coupon_pct', 100 * sum(coupon_used) / count(*) FROM prepared
UNION ALL SELECT 'kpi', 'repeat_pct', 100 * sum(is_repeat_customer) / count(*) FROM prepared
UNION ALL SELECT 'kpi', 'avg_order_value', avg(total_price) FROM prepared
UNION ALL SELECT 'kpi', 'avg_cart_fill_ratio', avg(cart_fill_ratio) FROM prepared"""
