"""Expected results of the incremental merges, as full rebuilds in DuckDB SQL."""

from orderlens.plans.customers_sql import days_between
from orderlens.plans.shared_sql import (
    DISTINCT_EVENTS,
    IS_LATEST,
    IS_PROBLEM,
    LATEST_VERSIONS,
)

_LABELED = f"order_id, customer_id, order_status, total_price, {IS_PROBLEM} AS is_fraud"
UPSERT_ORDER_LABELS = f"""
WITH starting AS (
    SELECT {_LABELED} FROM cleaned_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1),
latest AS (SELECT {_LABELED}, event_id FROM {LATEST_VERSIONS})
SELECT latest.* EXCLUDE (event_id), IF(starting.order_id IS NULL, 'inserted', 'updated') AS change_kind,
       event_id AS last_event_id, coalesce(starting.is_fraud <> latest.is_fraud, false) AS label_changed
FROM latest LEFT JOIN starting USING (order_id)
UNION ALL
SELECT *, 'kept', NULL, false FROM starting ANTI JOIN latest USING (order_id)"""

REFRESH_CUSTOMER_FEATURES = f"""
WITH latest AS (
    SELECT * FROM {DISTINCT_EVENTS}
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_price IS NOT NULL
    QUALIFY {IS_LATEST}),
merged AS (
    SELECT customer_id, order_date, total_price, coupon_used, is_fraud
    FROM featured_orders ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT customer_id, order_date, total_price, (coupon_code IS NOT NULL)::INT, {IS_PROBLEM} FROM latest)
SELECT customer_id, count(*) AS total_orders, sum(total_price) AS total_spend, avg(total_price) AS avg_order_value,
       coalesce(stddev_samp(total_price), 0) AS std_order_value, avg(coupon_used) AS coupon_usage_rate,
       avg(is_fraud) AS fraud_proxy_rate,
       {days_between("max(order_date)", "(SELECT max(order_date) FROM merged)")} + 1 AS recency_days,
       {days_between("min(order_date)", "max(order_date)")} AS tenure_days
FROM merged
WHERE customer_id IS NOT NULL
GROUP BY customer_id"""
