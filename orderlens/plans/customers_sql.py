"""DuckDB reference queries for customer profiles and segments. The silhouette is all-pairs, so keep its input small."""

from orderlens.operators.customers import NUMERIC_FEATURES, PROFILE_FEATURES
from orderlens.operators.personas import PERSONAS, WEEKEND_ADVICE
from orderlens.plans.shared_sql import (
    render_per_column,
    percentage,
    rounded,
    rounded_mean,
    standardized,
    union,
)


def days_between(start: str, end: str) -> str:
    """Return a SQL expression for the number of complete 24-hour periods between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


_PREFERENCE_COUNTS = union(
    """SELECT customer_id, '{c}' AS column_name, {c} AS preferred_value, count({c}) AS n_orders
       FROM featured_orders WHERE customer_id IS NOT NULL GROUP BY customer_id, {c}""",
    ("product", "payment_method", "referral_source"),
)
CUSTOMER_PREFERENCES = f"""
WITH favorites AS (
    SELECT * FROM ({_PREFERENCE_COUNTS})
    QUALIFY row_number() OVER (PARTITION BY customer_id, column_name ORDER BY n_orders DESC, preferred_value) = 1),
popular AS (
    SELECT column_name, preferred_value FROM favorites WHERE preferred_value IS NOT NULL
    GROUP BY column_name, preferred_value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, preferred_value) <= 5)
SELECT favorites.*, coalesce(popular.preferred_value, 'Other') AS kept_value
FROM favorites LEFT JOIN popular USING (column_name, preferred_value)"""

CUSTOMER_FEATURES = f"""
WITH measured AS (
    SELECT customer_id, count(*) AS total_orders, sum(total_price) AS total_spend,
           avg(total_price) AS avg_order_value, coalesce(stddev_samp(total_price), 0) AS std_order_value,
           avg(quantity) AS avg_quantity, avg(unit_price) AS avg_unit_price, avg(items_in_cart) AS avg_items_in_cart,
           avg(cart_fill_ratio) AS avg_cart_fill_ratio, avg(price_per_unit) AS avg_price_per_unit,
           avg(avg_item_value) AS avg_item_value, avg(coupon_used) AS coupon_usage_rate,
           avg(is_weekend_order) AS weekend_order_rate, avg(is_high_value) AS high_value_order_rate,
           avg(is_fraud) AS fraud_proxy_rate, count(DISTINCT product) AS unique_products,
           count(DISTINCT payment_method) AS unique_payment_methods, avg(order_month) AS avg_order_month,
           avg(order_day_of_week) AS avg_order_day_of_week,
           {days_between("max(order_date)", "(SELECT max(order_date) FROM featured_orders)")} + 1 AS recency_days,
           {days_between("min(order_date)", "max(order_date)")} AS tenure_days,
           (count(*) > 1)::INT AS is_repeat_customer
    FROM featured_orders GROUP BY customer_id),
kept AS (
    SELECT customer_id, max(kept_value) FILTER (column_name = 'product') AS top_product,
           max(kept_value) FILTER (column_name = 'payment_method') AS top_payment,
           max(kept_value) FILTER (column_name = 'referral_source') AS top_referral
    FROM ({CUSTOMER_PREFERENCES}) GROUP BY customer_id)
SELECT * FROM measured JOIN kept USING (customer_id)"""

_FEATURE_STATS = union(
    f"""SELECT '{{c}}' AS feature, count({{c}}) AS n_values, avg({{c}}) AS mean_value, stddev_samp({{c}}) AS std_value,
               min({{c}})::DOUBLE AS min_value, max({{c}})::DOUBLE AS max_value,
               list_max(map_values(histogram({rounded("{c}", 6)}))) / count({{c}}) AS top_share
        FROM profiles""",
    NUMERIC_FEATURES,
)
CUSTOMER_FEATURE_PROFILE = f"""
WITH profiles AS MATERIALIZED ({CUSTOMER_FEATURES})
SELECT *, feature NOT IN ('total_orders', 'is_repeat_customer', 'tenure_days', 'std_order_value') AS is_clustered
FROM ({_FEATURE_STATS})"""

_SEGMENTED_CUSTOMERS = f"""(
    SELECT * FROM ({CUSTOMER_FEATURES}) JOIN campaign_segments USING (customer_id) WHERE segment_no IS NOT NULL)"""

SEGMENT_PROFILES = f"""
SELECT segment_no, count(*) AS n_customers, {percentage("count(*)", "sum(count(*)) OVER ()", 1)} AS pct_of_customers,
       {render_per_column(rounded_mean("{c}", 2) + " AS {c}", PROFILE_FEATURES)}
FROM {_SEGMENTED_CUSTOMERS}
GROUP BY segment_no"""

_MEASURES = ("avg_order_value", "coupon_usage_rate", "weekend_order_rate")
_IS_HIGH = render_per_column(
    "{c}::DECIMAL(18, 2) * count(*) OVER () >= sum({c}::DECIMAL(18, 2)) OVER () AS high_{no}",
    _MEASURES,
)
_RECOMMENDATION_CASES = " ".join(
    f"WHEN '{name}' THEN '{recommendation}'"
    for name, recommendation in PERSONAS.values()
)
SEGMENT_PERSONAS = f"""
SELECT segment_no, n_customers, pct_of_customers, {render_per_column("{c}", _MEASURES)},
       CASE WHEN high_0 AND high_1 THEN 'Deal-Seeking High Spenders'
            WHEN high_0 THEN 'Full-Price Big Spenders'
            WHEN high_1 THEN 'Budget-Conscious Deal Hunters'
            ELSE 'Low-Engagement Browsers' END AS persona_name,
       high_2 AS is_weekend_heavy,
       CASE persona_name {_RECOMMENDATION_CASES} END || IF(high_2, '{WEEKEND_ADVICE}', '') AS recommended_action
FROM (SELECT *, {_IS_HIGH} FROM ({SEGMENT_PROFILES}))"""

SEGMENT_SILHOUETTE = f"""
WITH points AS MATERIALIZED (SELECT customer_id, segment_no, {standardized(PROFILE_FEATURES)} FROM {_SEGMENTED_CUSTOMERS}),
reach AS (
    SELECT own.customer_id, own.segment_no = other.segment_no AS is_own,
           avg(sqrt({render_per_column("pow(own.{c} - other.{c}, 2)", PROFILE_FEATURES, " + ")})) AS distance
    FROM points own JOIN points other ON own.customer_id <> other.customer_id
    GROUP BY own.customer_id, own.segment_no, other.segment_no),
sides AS (
    SELECT customer_id, max(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM reach GROUP BY customer_id),
scored AS (
    SELECT segment_no, IF(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM points LEFT JOIN sides USING (customer_id))
SELECT segment_no, count(*) AS n_customers, avg(silhouette) AS mean_silhouette,
       (SELECT avg(silhouette) FROM scored) AS overall_silhouette
FROM scored
GROUP BY segment_no"""
