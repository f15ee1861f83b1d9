"""Reference batch queries in DuckDB SQL that define the expected results of the monitoring streams."""

from orderlens.plans.quality_sql import FAILED_CHECKS, INGEST_ORDER_EXPORTS
from orderlens.plans.shared_sql import DISTINCT_EVENTS

STREAM_ORDER_EXPORTS = f"""
SELECT export_lines.file_name, count(*) AS n_lines, count(*) - count(parsed.line_id) AS n_skipped,
       count(parsed.line_id) - count(reject_reason) AS n_accepted,
       count(*) FILTER (reject_reason = 'bad_layout') AS n_bad_layout,
       count(*) FILTER (reject_reason = 'bad_number') AS n_bad_number,
       n_accepted - count(order_date) AS n_without_date,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM export_lines LEFT JOIN ({INGEST_ORDER_EXPORTS}) parsed USING (line_id)
GROUP BY export_lines.file_name"""

STREAM_CONTRACT_FAILURES = f"""
WITH checked AS (
    SELECT sent_at::DATE AS sent_day, count(*) OVER (PARTITION BY sent_at::DATE) AS n_events,
           {FAILED_CHECKS} AS failed_checks
    FROM {DISTINCT_EVENTS})
SELECT sent_day, split_part(failure, ':', 1) AS column_name, split_part(failure, ':', 2) AS check_name,
       count(*) AS n_failed, n_events
FROM (SELECT sent_day, n_events, unnest(failed_checks) AS failure FROM checked)
GROUP BY ALL"""

STREAM_MODEL_METRICS = """
WITH counted AS (
    SELECT model_name, scored_at::DATE AS score_day, count(*) AS n_rows,
           count(*) FILTER (is_fraud = 1 AND score > 0.5) AS tp, count(*) FILTER (is_fraud = 0 AND score > 0.5) AS fp,
           count(*) FILTER (is_fraud = 0 AND score <= 0.5) AS tn, count(*) FILTER (is_fraud = 1 AND score <= 0.5) AS fn
    FROM risk_scores GROUP BY 1, 2)
SELECT model_name, score_day, n_rows - tp - fp - tn - fn AS n_skipped, tp, fp, tn, fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM counted"""
