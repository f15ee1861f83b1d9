"""DuckDB reference queries for the classification metrics."""

_VALID_SCORES = (
    "(SELECT * FROM risk_scores WHERE score IS NOT NULL AND is_fraud IN (0, 1))"
)

CONFUSION_MATRIX = f"""
SELECT model_name, actual, predicted, count(*) FILTER (is_fraud = actual AND (score > 0.5)::INT = predicted) AS n_rows
FROM {_VALID_SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
GROUP BY model_name, actual, predicted"""

# The number of concordant pairs is derived from the positives' mid-ranks (the Mann-Whitney U statistic).
_MODEL_STATS = f"""(
    SELECT model_name, count(*) FILTER (is_fraud = 1) AS n_positive, count(*) FILTER (is_fraud = 0) AS n_negative,
           count(DISTINCT score) AS n_distinct_scores,
           count(*) FILTER (score > 0.5) AS n_flagged, count(*) FILTER (score > 0.5 AND is_fraud = 1) AS tp,
           sum(is_fraud * mid_rank) - n_positive * (n_positive + 1) / 2 AS wins
    FROM (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
                    + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
          FROM {_VALID_SCORES})
    GROUP BY model_name)"""

EXACT_ROC_AUC = f"""
SELECT model_name, n_positive, n_negative, n_distinct_scores, wins / nullif(n_positive * n_negative, 0) AS roc_auc
FROM {_MODEL_STATS}"""

MODEL_COMPARISON = f"""
SELECT model_name, n_positive + n_negative AS n_rows,
       coalesce(round_even(1000 * tp / nullif(n_flagged, 0), 0) / 1000, 0) AS precision_score,
       coalesce(round_even(1000 * tp / nullif(n_positive, 0), 0) / 1000, 0) AS recall_score,
       coalesce(round_even(2000 * tp / nullif(n_flagged + n_positive, 0), 0) / 1000, 0) AS f1_score,
       round_even(1000 * wins / nullif(n_positive * n_negative, 0), 0) / 1000 AS roc_auc,
       row_number() OVER (ORDER BY recall_score DESC, model_name) = 1 AS is_best
FROM {_MODEL_STATS}"""

_WITH_CURVE_POINTS = f"""
WITH thresholds AS (
    SELECT DISTINCT model_name, dense_rank() OVER downward AS point_no, score AS threshold,
           (sum(is_fraud) OVER downward)::BIGINT AS tp, (sum(1 - is_fraud) OVER downward)::BIGINT AS fp
    FROM {_VALID_SCORES}
    WINDOW downward AS (PARTITION BY model_name ORDER BY score DESC)),
points AS (SELECT * FROM thresholds UNION SELECT model_name, 0, NULL, 0, 0 FROM thresholds)"""

ROC_CURVE = f"""
{_WITH_CURVE_POINTS}
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
          fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr
FROM points"""

PRECISION_RECALL_CURVE = f"""
{_WITH_CURVE_POINTS}
SELECT model_name, point_no, threshold, tp + fp AS n_flagged, coalesce(tp / nullif(tp + fp, 0), 1) AS precision_score,
       coalesce(tp / nullif(max(tp) OVER (PARTITION BY model_name), 0), 0) AS recall_score
FROM points"""
