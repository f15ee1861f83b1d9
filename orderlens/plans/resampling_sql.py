"""Minority-class nearest neighbors in DuckDB SQL. The query compares all pairs, so keep the input small."""

from orderlens.plans.features_sql import FRAUD_FEATURE_MATRIX, MODEL_NUMERIC_COLUMNS
from orderlens.plans.shared_sql import rounded, union

MINORITY_NEIGHBORS = f"""
WITH matrix AS MATERIALIZED ({FRAUD_FEATURE_MATRIX}),
cells AS (
    {union("SELECT row_id, is_fraud, '{c}' AS feature, {c} AS x FROM matrix", MODEL_NUMERIC_COLUMNS)}
    UNION ALL
    SELECT row_id, is_fraud, feature, list_contains(indicators, feature)::DOUBLE
    FROM matrix, (SELECT DISTINCT unnest(indicators) AS feature FROM matrix)),
scales AS (SELECT feature, avg(x) AS center, stddev_pop(x) AS spread FROM cells GROUP BY 1 HAVING min(x) < max(x)),
minority AS (
    SELECT row_id, list((x - center) / spread ORDER BY feature) AS coordinates
    FROM cells JOIN scales USING (feature)
    WHERE is_fraud = (SELECT (2 * sum(is_fraud) <= count(*))::INT FROM matrix)
    GROUP BY row_id),
pairs AS (
    SELECT own.row_id, other.row_id AS neighbor_row_id,
           {rounded("pow(list_distance(own.coordinates, other.coordinates), 2)", 6)} AS squared_distance
    FROM minority own JOIN minority other ON own.row_id <> other.row_id)
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY squared_distance, neighbor_row_id))::INT AS neighbor_rank,
       neighbor_row_id, squared_distance
FROM pairs
QUALIFY neighbor_rank <= 7"""
