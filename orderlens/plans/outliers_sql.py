"""The outlier reports in DuckDB SQL."""

from orderlens.plans.shared_sql import (
    CAPPED_COLUMNS,
    IQR_BOUNDS,
    OUTLIER_FLAGS,
    PADDED_RAW_CELLS,
    TYPED_RAW_ORDERS,
    percentage,
)

_WITH_IQR_BOUNDS = f"""
WITH cells AS ({PADDED_RAW_CELLS}),
quartiles AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY 1),
fenced AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM cells JOIN quartiles USING (column_name))"""

OUTLIER_REPORT = f"""
{_WITH_IQR_BOUNDS}
SELECT column_name, q1, q3, iqr, lower_bound, upper_bound,
       count(*) FILTER (x < lower_bound OR x > upper_bound) AS n_outliers,
       {percentage("n_outliers", "(SELECT count(*) FROM raw_orders)", 2)} AS pct_outliers
FROM fenced
GROUP BY column_name, q1, q3, iqr, lower_bound, upper_bound"""

WINSORIZE_ORDERS = f"""
WITH typed AS {TYPED_RAW_ORDERS}
SELECT order_id, {CAPPED_COLUMNS}, {OUTLIER_FLAGS} FROM typed, (SELECT {IQR_BOUNDS} FROM typed)"""

BOX_PLOT_SUMMARY = f"""
{_WITH_IQR_BOUNDS}
SELECT column_name, stage, count(x) AS n_values, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT column_name, 'before' AS stage, x FROM fenced
      UNION ALL
      SELECT column_name, 'after',
             CASE WHEN x < lower_bound THEN lower_bound WHEN x > upper_bound THEN upper_bound ELSE x END
      FROM fenced)
GROUP BY column_name, stage"""
