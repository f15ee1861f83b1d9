"""DuckDB SQL fragments shared by the ``_sql`` modules."""

NUMERIC_COLUMNS = ("quantity", "unit_price", "items_in_cart", "total_price")
CONTINUOUS_COLUMNS = (
    *NUMERIC_COLUMNS,
    "cart_fill_ratio",
    "customer_order_count",
    "order_month",
    "order_day_of_week",
)
CATEGORICAL_COLUMNS = ("product", "payment_method", "order_status", "referral_source")
ONE_HOT_COLUMNS = (*CATEGORICAL_COLUMNS, "coupon_code")


def render_per_column(
    template: str, columns: tuple[str, ...] = NUMERIC_COLUMNS, separator: str = ", "
) -> str:
    """Render ``template`` for each column, substituting its name for ``{c}`` and its index for ``{no}``."""
    return separator.join(
        template.format(c=column, no=index) for index, column in enumerate(columns)
    )


def union(template: str, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> str:
    """Render one query per column and combine them with ``UNION ALL``."""
    return render_per_column(template, columns, "\nUNION ALL ")


def rounded(expr: str, digits: int) -> str:
    """Build SQL that rounds ``expr`` half to even."""
    return f"round_even(({expr}) * 1e{digits}, 0) / 1e{digits}"


def rounded_mean(column: str, digits: int) -> str:
    """Build SQL for a column's mean, rounded half to even. The decimal cast stops floating-point error breaking ties."""
    return f"round_even((avg({column}) * 1e{digits})::DECIMAL(18, 6)::DOUBLE, 0) / 1e{digits}"


def percentage(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for ``numerator`` as a rounded percentage of ``denominator``."""
    return f"round_even(({numerator}) * 1e{digits + 2} / nullif({denominator}, 0), 0) / 1e{digits}"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio feature rounded to 3 decimals, or null if the denominator is zero."""
    return rounded(f"{numerator} / nullif({denominator}, 0)", 3)


def active_indicators(columns: tuple[str, ...]) -> str:
    """Build SQL that lists the names of a row's one-hot indicators that are set to 1."""
    names = render_per_column("'{c}_' || {c}", columns)
    return f"list_filter([{names}], lambda item: item IS NOT NULL)"


def standardized(columns: tuple[str, ...]) -> str:
    """Build SQL that scales the columns to zero mean and unit population variance, preserving their names."""
    return render_per_column(
        """CASE WHEN min({c}) OVER () = max({c}) OVER () THEN ({c} - {c})::DOUBLE
                ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}""",
        columns,
    )


NAN_TO_NULL_COLUMNS = render_per_column(
    "IF(isnan({c}::DOUBLE), NULL, {c}::DOUBLE) AS {c}"
)
PARSED_DATE = """
CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
          AND NOT starts_with(order_date, '0000')
     THEN try_strptime(order_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""
IS_PROBLEM = "coalesce(order_status IN ('Returned', 'Cancelled'), false)::INT"

TYPED_RAW_ORDERS = f"(SELECT * REPLACE ({PARSED_DATE} AS order_date, {NAN_TO_NULL_COLUMNS}) FROM raw_orders)"
RAW_CELLS = union(
    "SELECT '{c}' AS column_name, IF(isnan({c}::DOUBLE), NULL, {c}::DOUBLE) AS x FROM raw_orders"
)
# Add one null row per column so that every column appears in a report even when the table is empty.
PADDED_RAW_CELLS = f"""{RAW_CELLS} UNION ALL {union("SELECT '{c}', NULL")}"""
DISTINCT_EVENTS = f"(SELECT DISTINCT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM order_feed)"
IS_LATEST = (
    "row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, event_id DESC) = 1"
)
LATEST_VERSIONS = (
    f"(SELECT * FROM {DISTINCT_EVENTS} WHERE order_id IS NOT NULL QUALIFY {IS_LATEST})"
)

CHECKOUT_FEATURES = f"""
month(order_date)::INT AS order_month,
(isodow(order_date) - 1)::INT AS order_day_of_week,
coalesce(isodow(order_date) >= 6, false)::INT AS is_weekend_order,
(coupon_code IS NOT NULL)::INT AS coupon_used,
{safe_ratio("quantity", "items_in_cart")} AS cart_fill_ratio"""
FREQUENCY_FEATURES = """
nullif(count(customer_id) OVER (PARTITION BY customer_id), 0) AS customer_order_count,
(count(customer_id) OVER (PARTITION BY customer_id) > 1)::INT AS is_repeat_customer"""

IQR_BOUNDS = render_per_column(
    """quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS {c}_low,
       quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS {c}_high"""
)
CAPPED_COLUMNS = render_per_column(
    "CASE WHEN {c} < {c}_low THEN {c}_low WHEN {c} > {c}_high THEN {c}_high ELSE {c} END AS {c}"
)
OUTLIER_FLAGS = render_per_column(
    "coalesce({c} < {c}_low OR {c} > {c}_high, false)::INT AS {c}_was_outlier"
)
