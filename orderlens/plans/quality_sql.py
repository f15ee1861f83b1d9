"""Data quality checks for incoming data in DuckDB SQL."""

from orderlens.plans.shared_sql import (
    NUMERIC_COLUMNS,
    PARSED_DATE,
    NAN_TO_NULL_COLUMNS,
    RAW_CELLS,
    render_per_column,
    union,
)
from orderlens.sources.schemas import ORDER_SCHEMA

_COLUMNS = tuple(ORDER_SCHEMA)
_TEXT_COLUMNS = tuple(
    column for column in ORDER_SCHEMA if column not in NUMERIC_COLUMNS
)
_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(ORDER_SCHEMA))
_UNQUOTED_FIELDS = render_per_column(
    """nullif(IF(parts.{c}[1] = '"', replace(parts.{c}[2:-2], '""', '"'), parts.{c}), '') AS {c}""",
    _COLUMNS,
)

INGEST_ORDER_EXPORTS = f"""
WITH split AS (
    SELECT line_id, file_name, regexp_full_match(line_text, '{_LINE_PATTERN}') AS fits,
           regexp_extract(line_text, '^{_LINE_PATTERN}$', {list(ORDER_SCHEMA)}) AS parts
    FROM export_lines
    WHERE line_no <> 1 AND line_text <> ''),
judged AS (
    SELECT *, CASE WHEN NOT fits THEN 'bad_layout'
                   WHEN NOT regexp_full_match(quantity, '-?[0-9]{{1,18}}')
                     OR NOT regexp_full_match(items_in_cart, '-?[0-9]{{1,18}}')
                     OR NOT regexp_full_match(unit_price, '-?[0-9]{{1,18}}([.][0-9]+)?')
                     OR NOT regexp_full_match(total_price, '-?[0-9]{{1,18}}([.][0-9]+)?') THEN 'bad_number'
              END AS reject_reason
    FROM (SELECT line_id, file_name, fits, {_UNQUOTED_FIELDS} FROM split))
SELECT * REPLACE ({PARSED_DATE} AS order_date, quantity::BIGINT AS quantity, unit_price::DOUBLE AS unit_price,
                  items_in_cart::BIGINT AS items_in_cart, total_price::DOUBLE AS total_price)
FROM (SELECT line_id, file_name, reject_reason, {render_per_column("IF(reject_reason IS NULL, {c}, NULL) AS {c}", _COLUMNS)}
      FROM judged)"""

_NUMERIC_CELLS = f"SELECT *, NULL::VARCHAR AS wording FROM ({RAW_CELLS})"
_WITH_CELLS_AND_RULES = f"""
WITH cells AS ({_NUMERIC_CELLS} UNION ALL {union("SELECT '{c}', NULL, {c} FROM raw_orders", _TEXT_COLUMNS)}),
ruled AS (
    SELECT *, wording IS NOT NULL AND allowed_values IS NOT NULL
              AND NOT coalesce(list_contains(allowed_values, wording), false) AS is_unexpected
    FROM cells JOIN column_rules USING (column_name))"""

VALIDATE_COLUMN_RULES = f"""
{_WITH_CELLS_AND_RULES},
breaches AS (
    SELECT rule_id, column_name, unnest([
        CASE WHEN NOT is_nullable AND x IS NULL AND wording IS NULL THEN 'nullability' END,
        CASE WHEN dtype_check = 'numeric' AND x < min_value THEN 'min_bound' END,
        CASE WHEN dtype_check = 'numeric' AND x > max_value THEN 'max_bound' END,
        CASE WHEN is_unexpected THEN 'allowed_values' END]) AS check_name
    FROM ruled)
SELECT rule_id, check_name, column_name, count(*) AS n_failed FROM breaches WHERE check_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT rule_id, 'presence', column_name, NULL FROM column_rules WHERE column_name NOT IN {_COLUMNS}
UNION ALL
SELECT rule_id, 'dtype', column_name, NULL FROM column_rules
WHERE dtype_check = 'datetime' AND column_name IN {_COLUMNS}
   OR dtype_check = 'numeric' AND column_name IN {_TEXT_COLUMNS}"""

UNEXPECTED_CATEGORY_VALUES = f"""
{_WITH_CELLS_AND_RULES}
SELECT rule_id, wording AS bad_value, column_name, count(*) AS n_rows,
       row_number() OVER (PARTITION BY rule_id ORDER BY wording) AS value_rank
FROM ruled
WHERE is_unexpected
GROUP BY rule_id, wording, column_name"""

_NULL_CHECK = "CASE WHEN {c} IS NULL THEN '{c}:nullability' END"
_NUMBER_CHECKS = render_per_column(
    _NULL_CHECK + ", CASE WHEN {c} < 0 THEN '{c}:min_bound' END",
    ("quantity", "unit_price", "total_price", "items_in_cart"),
)
FAILED_CHECKS = f"""
list_filter([{render_per_column(_NULL_CHECK, ("order_id", "order_date"))}, {_NUMBER_CHECKS}], lambda item: item IS NOT NULL)"""

QUARANTINE_INVALID_ORDERS = f"""
SELECT order_id, date_text AS order_date, customer_id, failed_checks
FROM (SELECT *, {FAILED_CHECKS} AS failed_checks
      FROM (SELECT * REPLACE ({PARSED_DATE} AS order_date, {NAN_TO_NULL_COLUMNS}), order_date AS date_text FROM raw_orders))
WHERE len(failed_checks) > 0"""
