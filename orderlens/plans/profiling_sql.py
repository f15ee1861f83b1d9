"""The profiling reports in DuckDB SQL."""

from orderlens.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    IS_PROBLEM,
    PADDED_RAW_CELLS,
    NAN_TO_NULL_COLUMNS,
    TYPED_RAW_ORDERS,
    render_per_column,
    percentage,
    rounded_mean,
    union,
)
from orderlens.sources.schemas import TABLE_SCHEMAS


def monthly_counts_sql(orders: str) -> str:
    """Build a query returning ``month_start`` and ``n_orders`` for every month from the first order to the last."""
    return f"""
    WITH dated AS (SELECT date_trunc('month', order_date) AS month_start FROM {orders} WHERE order_date IS NOT NULL)
    SELECT month_start, count(dated.month_start) AS n_orders
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
          FROM dated)
    LEFT JOIN dated USING (month_start)
    GROUP BY month_start"""


_COLUMN_COUNTS = union(
    """SELECT {no} AS column_no, '{c}' AS column_name, (SELECT typeof(min({c})) FROM raw_orders) AS stored_type,
              count(*) AS n_rows, count(*) - count({c}) AS n_missing, count(DISTINCT {c}) AS n_unique FROM typed""",
    tuple(TABLE_SCHEMAS["raw_orders"]),
)
DATASET_OVERVIEW = f"""
WITH typed AS {TYPED_RAW_ORDERS}
SELECT column_name,
       IF(column_name = 'order_date', 'timestamp', replace(lower(stored_type), 'varchar', 'string')) AS data_type,
       n_missing, {percentage("n_missing", "n_rows", 2)} AS pct_missing, n_unique,
       (row_number() OVER (ORDER BY pct_missing DESC, column_no))::INT AS report_rank
FROM ({_COLUMN_COUNTS})"""

_MISSING_COLUMN_NAMES = render_per_column(
    "CASE WHEN {c} IS NULL THEN '{c}' END", tuple(TABLE_SCHEMAS["marketplace_orders"])
)
MISSING_VALUE_PATTERNS = f"""
SELECT concat_ws(',', {_MISSING_COLUMN_NAMES}) AS missing_columns, list_count([{_MISSING_COLUMN_NAMES}])::INT AS n_missing_columns,
       count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct_rows
FROM (SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM marketplace_orders)
GROUP BY 1, 2"""

NUMERIC_DESCRIBE = f"""
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM ({PADDED_RAW_CELLS})
GROUP BY column_name"""

CATEGORY_MIX = f"""
SELECT column_name, category, count(*) AS n_rows,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY column_name)", 1)} AS pct,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS mix_rank
FROM ({union("SELECT '{c}' AS column_name, {c} AS category FROM cleaned_orders", CATEGORICAL_COLUMNS)})
WHERE category IS NOT NULL
GROUP BY column_name, category"""

MONTHLY_ORDER_VOLUME = f"SELECT last_day(month_start) AS month_end, n_orders FROM ({monthly_counts_sql(TYPED_RAW_ORDERS)})"

ORDER_KPIS = f"""
SELECT count(*) AS n_orders,
       {percentage("count_if(is_weekend_order = 1)", "count(*)", 1)} AS weekend_pct,
       {percentage("count_if(coupon_used = 1)", "count(*)", 1)} AS coupon_pct,
       {percentage("count_if(is_repeat_customer = 1)", "count(*)", 1)} AS repeat_pct,
       {rounded_mean("total_price", 2)} AS avg_order_value,
       {rounded_mean("cart_fill_ratio", 2)} AS avg_cart_fill_ratio
FROM cleaned_orders"""

ORDERS_PER_CUSTOMER = f"""
SELECT total_orders, count(*) AS n_customers, {percentage("count(*)", "sum(count(*)) OVER ()", 1)} AS pct_of_customers
FROM (SELECT count(*) AS total_orders FROM featured_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY total_orders"""

CLASS_BALANCE = f"""
SELECT is_fraud, ['Legitimate (0)', 'Fraud-proxy (1)'][is_fraud + 1] AS class_label, count(*) AS n_rows,
       {percentage("count(*)", "sum(count(*)) OVER ()", 2)} AS pct
FROM (SELECT {IS_PROBLEM} AS is_fraud FROM cleaned_orders)
GROUP BY is_fraud"""

PROBLEM_RATE_BY_WEEKEND = f"""
SELECT is_weekend_order, CASE is_weekend_order WHEN 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS n_orders, sum({IS_PROBLEM})::BIGINT AS n_problem, 100 * n_problem / n_orders AS problem_pct
FROM cleaned_orders
GROUP BY is_weekend_order"""

PRICE_HISTOGRAMS = f"""
WITH prices AS ({union("SELECT '{c}' AS column_name, {c} AS x FROM cleaned_orders", ("unit_price", "total_price"))}),
ranges AS (
    SELECT column_name, min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM prices GROUP BY column_name),
hits AS (
    SELECT column_name, least(floor((x - lo) / (hi - lo) * 30), 29)::INT AS bin_no, count(*) AS n_rows
    FROM prices JOIN ranges USING (column_name) GROUP BY 1, 2)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN hits USING (column_name, bin_no)"""
