"""Reference batch queries in DuckDB SQL that define the expected results of the order streams."""

from orderlens.plans.shared_sql import (
    CAPPED_COLUMNS,
    CHECKOUT_FEATURES,
    DISTINCT_EVENTS,
    IQR_BOUNDS,
    IS_PROBLEM,
    LATEST_VERSIONS,
    OUTLIER_FLAGS,
    TYPED_RAW_ORDERS,
    render_per_column,
)

STREAM_PREPARE_ORDERS = f"""
WITH fitted AS (SELECT {IQR_BOUNDS}, {render_per_column("quantile_cont({c}, 0.5) AS {c}_median")} FROM {TYPED_RAW_ORDERS})
SELECT event_id, order_id, {CAPPED_COLUMNS}, coalesce(coupon_code, 'NoCoupon') AS coupon_code,
       {CHECKOUT_FEATURES}, {OUTLIER_FLAGS}
FROM (SELECT * REPLACE ({render_per_column("coalesce({c}, {c}_median) AS {c}")}) FROM {DISTINCT_EVENTS}, fitted)"""

STREAM_MONTHLY_KPIS = f"""
SELECT last_day(order_date) AS month_end, count(*) AS n_orders,
       100 * count(*) FILTER (isodow(order_date) >= 6) / count(*) AS weekend_pct,
       100 * count(coupon_code) / count(*) AS coupon_pct, 100 * sum({IS_PROBLEM}) / count(*) AS problem_pct,
       avg(total_price) AS avg_order_value
FROM {LATEST_VERSIONS}
WHERE order_date IS NOT NULL
GROUP BY month_end"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS total_orders, (count(*) > 1)::INT AS is_repeat_customer,
       coalesce(sum(total_price), 0) AS total_spend, avg(total_price) AS avg_order_value,
       count(coupon_code) / count(*) AS coupon_usage_rate, avg({IS_PROBLEM}) AS fraud_proxy_rate,
       count(DISTINCT product) AS unique_products,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {LATEST_VERSIONS}
WHERE customer_id IS NOT NULL
GROUP BY customer_id"""
