"""DuckDB reference queries for imputation. The nearest-neighbor search is brute force, so keep the input small."""

from orderlens.plans.shared_sql import (
    NUMERIC_COLUMNS,
    NAN_TO_NULL_COLUMNS,
    render_per_column,
    percentage,
    rounded,
    union,
)

_CATEGORICAL_COLUMNS = ("order_status", "payment_method", "referral_source")
_MARKETPLACE = f"(SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM marketplace_orders)"

_NO_FILL = "NULL"
_MEDIAN = "(SELECT quantile_cont({c}, 0.5) FROM {rows} HAVING 5 * (count(*) - count({c})) <= count(*))"
_PRODUCT_MODE = """(SELECT {c} FROM {rows} peer WHERE peer.product = visited.product AND {c} IS NOT NULL
                    GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"""


def _imputation_ctes(source: str, fill_templates: dict[str, str]) -> str:
    """Build CTEs that impute the columns sequentially. They define ``<column>_gaps`` and end in ``survivors``."""
    ctes = [
        f"step_0 AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source})"
    ]
    for index, (column, template) in enumerate(fill_templates.items()):
        ctes.append(
            f"""
        {column}_gaps AS (SELECT count(*) AS n_rows, count(*) - count({column}) AS n_missing FROM step_{index}),
        step_{index + 1} AS MATERIALIZED (
            SELECT * REPLACE (coalesce({column}, {template.format(c=column, rows=f"step_{index}")}) AS {column})
            FROM step_{index} visited
            WHERE {column} IS NOT NULL OR (SELECT 20 * n_missing >= n_rows FROM {column}_gaps))"""
        )
    return f"{', '.join(ctes)}, survivors AS (SELECT * FROM step_{len(fill_templates)})"


_KNN_CELLS = union(
    "SELECT row_no, {no} AS column_no, {c} AS x FROM step_4 WHERE (SELECT 5 * n_missing > n_rows FROM {c}_gaps)"
)
_KNN_IMPUTED_COLUMNS = render_per_column(
    """coalesce({c}, (SELECT avg(x) FROM donors WHERE donors.row_no = survivors.row_no AND column_no = {no}),
                (SELECT avg({c}) FROM step_4)) AS {c}"""
)
_KNN_IMPUTATION_CTES = f"""
cells AS MATERIALIZED ({_KNN_CELLS}),
distances AS (
    SELECT own.row_no, other.row_no AS donor_no, {rounded("avg(pow(own.x - other.x, 2))", 6)} AS distance
    FROM cells own JOIN cells other USING (column_no)
    WHERE own.x IS NOT NULL AND other.x IS NOT NULL AND own.row_no IN (SELECT row_no FROM cells WHERE x IS NULL)
    GROUP BY 1, 2),
donors AS MATERIALIZED (
    SELECT gap.row_no, gap.column_no, donor.x
    FROM cells gap JOIN distances USING (row_no)
    JOIN cells donor ON donor.row_no = donor_no AND donor.column_no = gap.column_no
    WHERE gap.x IS NULL AND donor.x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gap.row_no, gap.column_no ORDER BY distance, donor.x) <= 5),
repaired AS MATERIALIZED (SELECT * EXCLUDE (row_no) REPLACE ({_KNN_IMPUTED_COLUMNS}) FROM survivors)"""


def impute_by_rate_ctes(source: str, categorical_columns: tuple[str, ...] = ()) -> str:
    """Build CTEs that impute the numeric columns, then ``categorical_columns``, by missing rate, ending in ``repaired``."""
    fill_templates = dict.fromkeys(NUMERIC_COLUMNS, _MEDIAN) | dict.fromkeys(
        categorical_columns, _PRODUCT_MODE
    )
    return f"{_imputation_ctes(source, fill_templates)}, {_KNN_IMPUTATION_CTES}"


IMPUTATION_LOG = f"""
WITH {_imputation_ctes(_MARKETPLACE, dict.fromkeys((*NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS), _NO_FILL))},
lines AS (
    SELECT column_name, n_rows, n_missing,
           CASE WHEN 20 * n_missing < n_rows THEN 'drop_rows'
                WHEN column_name IN {_CATEGORICAL_COLUMNS} THEN 'subgroup_conditional_mode'
                WHEN 5 * n_missing <= n_rows THEN 'global_median'
                ELSE 'knn_imputation' END AS strategy
    FROM ({union("SELECT '{c}' AS column_name, * FROM {c}_gaps", (*NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS))})
    WHERE n_missing > 0
    UNION ALL SELECT '__rows__', count(*), NULL, 'info' FROM survivors HAVING count(*) < (SELECT count(*) FROM step_0)
    UNION ALL SELECT 'coupon_code', count(*), count(*) - count(coupon_code), 'domain_sentinel_override' FROM survivors)
SELECT column_name, n_rows, n_missing, {percentage("n_missing", "n_rows", 2)} AS pct_missing, strategy,
       CASE strategy
           WHEN 'drop_rows' THEN 'Gaps are rare, so their rows were removed.'
           WHEN 'global_median' THEN 'Gaps took the median of the remaining rows, which outliers do not move.'
           WHEN 'knn_imputation' THEN 'Too many gaps for one constant; each took the mean of its nearest rows.'
           WHEN 'subgroup_conditional_mode' THEN 'Gaps took the commonest value of their group.'
           WHEN 'info' THEN n_rows || ' of ' || (SELECT count(*) FROM step_0) || ' rows remain.'
           ELSE 'A gap has a meaning of its own here, so it became a named value and was not estimated.'
       END AS note
FROM lines"""

IMPUTE_NUMBERS_BY_RATE = f"WITH {impute_by_rate_ctes(_MARKETPLACE)} SELECT row_id, {render_per_column('{c}')} FROM repaired"

IMPUTE_ORDERS_BY_RATE = f"""
WITH {impute_by_rate_ctes(_MARKETPLACE, _CATEGORICAL_COLUMNS)}
SELECT * REPLACE (coalesce(coupon_code, 'NoCoupon') AS coupon_code), (coupon_code IS NOT NULL)::INT AS coupon_used
FROM repaired"""

IMPUTE_CATEGORIES_BY_RATE = f"""
WITH {_imputation_ctes("marketplace_orders", dict.fromkeys(_CATEGORICAL_COLUMNS, "'Unknown'"))}
SELECT row_id, order_status, payment_method, referral_source, coalesce(coupon_code, 'NoCoupon') AS coupon_code,
       (coupon_code IS NOT NULL)::INT AS coupon_used
FROM survivors"""

IMPUTE_GROUP_MODE = f"""
WITH usual AS (
    SELECT *, {_PRODUCT_MODE.format(c="payment_method", rows="marketplace_orders")} AS usual_payment,
              {_PRODUCT_MODE.format(c="referral_source", rows="marketplace_orders")} AS usual_referral
    FROM marketplace_orders visited)
SELECT row_id, product, coalesce(payment_method, usual_payment) AS payment_method,
       coalesce(referral_source, usual_referral) AS referral_source,
       (payment_method IS NULL AND usual_payment IS NOT NULL)::INT
           + (referral_source IS NULL AND usual_referral IS NOT NULL)::INT AS n_filled
FROM usual"""

IMPUTE_MEAN_MEDIAN = f"""
SELECT row_id, unit_price IS NULL AS was_missing, coalesce(unit_price, avg(unit_price) OVER ()) AS mean_filled,
       coalesce(unit_price, quantile_cont(unit_price, 0.5) OVER ()) AS median_filled
FROM {_MARKETPLACE}"""

_DISTANCE = render_per_column(
    "coalesce(pow(gap.{c} - donor.{c}, 2), 0)",
    ("quantity", "items_in_cart", "total_price"),
    " + ",
)
IMPUTE_KNN = f"""
WITH typed AS {_MARKETPLACE},
ranked AS (
    SELECT gap.row_id, donor.row_id AS donor_id, donor.unit_price,
           row_number() OVER (PARTITION BY gap.row_id ORDER BY {rounded(_DISTANCE, 6)}, donor.row_id) AS place
    FROM typed gap, typed donor
    WHERE gap.unit_price IS NULL AND coalesce(gap.quantity, gap.items_in_cart, gap.total_price) IS NOT NULL
      AND {render_per_column("donor.{c} IS NOT NULL", separator=" AND ")}
    QUALIFY place <= 5),
found AS (SELECT row_id, avg(unit_price) AS estimate, list(donor_id ORDER BY place) AS ids FROM ranked GROUP BY row_id)
SELECT row_id, coalesce(estimate, (SELECT avg(unit_price) FROM typed)) AS filled_price,
       coalesce(ids, []) AS donor_row_ids
FROM typed LEFT JOIN found USING (row_id)
WHERE unit_price IS NULL"""
