"""DuckDB reference queries for the feature tables."""

from orderlens.plans.shared_sql import (
    CHECKOUT_FEATURES,
    CONTINUOUS_COLUMNS,
    DISTINCT_EVENTS,
    ONE_HOT_COLUMNS,
    FREQUENCY_FEATURES,
    IS_PROBLEM,
    NUMERIC_COLUMNS,
    TYPED_RAW_ORDERS,
    render_per_column,
    safe_ratio,
    rounded,
    rounded_mean,
    active_indicators,
    standardized,
    union,
)

MODEL_CATEGORICAL_COLUMNS = ("product", "payment_method", "referral_source")
_RISK_FEATURES = (
    "avg_item_value",
    "items_per_order",
    "is_high_value",
    "price_per_unit",
    "has_discount",
)
MODEL_NUMERIC_COLUMNS = (
    *NUMERIC_COLUMNS,
    "order_month",
    "order_day_of_week",
    "is_weekend_order",
    "coupon_used",
    "cart_fill_ratio",
    "customer_order_count",
    "is_repeat_customer",
    *(f"{column}_was_outlier" for column in NUMERIC_COLUMNS),
    *_RISK_FEATURES,
)
_SCALE_DIVISOR = "IF(min({c}) = max({c}), 1, stddev_pop({c}))"

ENGINEER_ORDER_FEATURES = f"""
SELECT order_id, customer_id, order_date, {CHECKOUT_FEATURES}, {FREQUENCY_FEATURES} FROM {TYPED_RAW_ORDERS}"""

_ORDERS_WITH_FEATURES = f"""(
    SELECT *, {IS_PROBLEM} AS is_fraud,
           {safe_ratio("total_price", "items_in_cart")} AS avg_item_value,
           {safe_ratio("items_in_cart", "quantity + 1")} AS items_per_order,
           (total_price > quantile_cont(total_price, 0.95) OVER ())::INT AS is_high_value,
           {safe_ratio("total_price", "quantity")} AS price_per_unit,
           coupon_used AS has_discount
    FROM cleaned_orders)"""

FRAUD_ORDER_FEATURES = f"""
SELECT row_id, order_id, is_fraud, {render_per_column("{c}", _RISK_FEATURES)}, is_weekend_order * is_fraud AS weekend_fraud
FROM {_ORDERS_WITH_FEATURES}"""

FRAUD_FEATURE_MATRIX = f"""
SELECT row_id, is_fraud, {render_per_column("coalesce({c}, 0)::DOUBLE AS {c}", MODEL_NUMERIC_COLUMNS)},
       {active_indicators(MODEL_CATEGORICAL_COLUMNS)} AS indicators,
       (SELECT 20 + {render_per_column("count(DISTINCT {c})", MODEL_CATEGORICAL_COLUMNS, " + ")} FROM cleaned_orders)::INT AS n_features
FROM {_ORDERS_WITH_FEATURES}"""

ONE_HOT_ENCODE_ORDERS = f"""
WITH cells AS (
    SELECT row_id, indicator, dense_rank() OVER (ORDER BY column_no, indicator) - 1 AS place
    FROM ({union("SELECT row_id, {no} AS column_no, '{c}_' || {c} AS indicator FROM cleaned_orders", ONE_HOT_COLUMNS)})
    WHERE indicator IS NOT NULL),
listed AS (
    SELECT row_id, list(indicator ORDER BY place) AS indicators, list(place ORDER BY place) AS positions
    FROM cells GROUP BY row_id)
SELECT row_id, coalesce(indicators, []) AS indicators, coalesce(positions, []) AS positions,
       (SELECT count(DISTINCT place) FROM cells)::INT AS n_indicators
FROM cleaned_orders LEFT JOIN listed USING (row_id)"""

STANDARDIZE_ORDERS = f"""
SELECT row_id, {standardized(CONTINUOUS_COLUMNS)}, is_weekend_order, coupon_used, is_repeat_customer FROM cleaned_orders"""

SCALING_LOG = union(
    f"""SELECT '{{c}}' AS column_name, count({{c}}) AS n_values, {rounded_mean("{c}", 4)} AS pre_scale_mean,
               {rounded("stddev_samp({c})", 4)} AS pre_scale_std, {_SCALE_DIVISOR} AS scale_divisor
        FROM cleaned_orders""",
    CONTINUOUS_COLUMNS,
)

_FITTED_INDICATOR_NAMES = render_per_column(
    "CASE WHEN {c} IN (SELECT {c} FROM cleaned_orders) THEN '{c}_' || {c} END",
    ONE_HOT_COLUMNS,
)
_SCALED_FEATURES = render_per_column(
    f"({{c}} - (SELECT avg({{c}}) FROM cleaned_orders)) / (SELECT {_SCALE_DIVISOR} FROM cleaned_orders) AS {{c}}"
)
TRANSFORM_NEW_ORDERS = f"""
SELECT event_id, {_SCALED_FEATURES}, list_filter([{_FITTED_INDICATOR_NAMES}], lambda item: item IS NOT NULL) AS indicators,
       (list_count([{render_per_column("{c}", ONE_HOT_COLUMNS)}]) - list_count([{_FITTED_INDICATOR_NAMES}]))::INT AS n_unseen
FROM (SELECT * REPLACE (coalesce(coupon_code, 'NoCoupon') AS coupon_code) FROM {DISTINCT_EVENTS})"""

_CORRELATION_COLUMNS = (*NUMERIC_COLUMNS, "cart_fill_ratio", "customer_order_count")
_WITH_PAIRS = f"""
WITH features(column_no, feature) AS (VALUES {render_per_column("({no}, '{c}')", _CORRELATION_COLUMNS)}),
cells AS ({union("SELECT row_id, {no} AS column_no, {c} AS x FROM cleaned_orders WHERE {c} IS NOT NULL", _CORRELATION_COLUMNS)}),
measured AS (
    SELECT a.column_no AS a_no, b.column_no AS b_no, count(*) AS n_pairs,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN IF(a_no = b_no, 1, corr(a.x, b.x)) END AS pearson
    FROM cells a JOIN cells b USING (row_id) GROUP BY 1, 2),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.column_no AS a_no, b.column_no AS b_no,
           coalesce(n_pairs, 0) AS n_pairs, pearson
    FROM features a CROSS JOIN features b LEFT JOIN measured ON a_no = a.column_no AND b_no = b.column_no)"""

CORRELATION_MATRIX = f"{_WITH_PAIRS} SELECT feature_a, feature_b, n_pairs, pearson AS correlation FROM pairs"

COLLINEAR_PAIRS = f"""
{_WITH_PAIRS}
SELECT feature_a, feature_b, {rounded("abs(pearson)", 3)} AS correlation,
       (row_number() OVER (ORDER BY correlation DESC, a_no, b_no))::INT AS pair_rank
FROM pairs
WHERE a_no < b_no AND abs(pearson) > 0.8"""
