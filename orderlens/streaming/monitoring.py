"""Streaming metrics: export line counts per file, daily data contract violations, and daily model performance."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.columns import alias_columns, stack
from orderlens.operators import evaluation
from orderlens.operators.joins import filter_by_keys
from orderlens.operators.rules import SOURCE_RULES, Check, checks_for, set_aside
from orderlens.session import run_concurrently
from orderlens.sources import exports
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.streaming.runner import (
    append_batch,
    read_or_empty,
    deduplicate_events,
    for_each_batch,
    start,
    state_on_disk,
    stream_table,
)


def start_order_exports(
    lines: DataFrame, out: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends lines to ``orders`` or ``rejected_lines`` and updates ``load_report`` per file."""
    report_table = _load_report_table(out)

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        metrics = _outcomes_by_file(parsed)
        run_concurrently(
            out.spark,
            lambda: append_batch(
                out, "orders", exports.accepted_orders(parsed), batch_id
            ),
            lambda: append_batch(
                out, "rejected_lines", exports.rejected_lines(parsed), batch_id
            ),
            lambda: _merge_batch_metrics(
                report_table,
                metrics,
                batch_id,
                {"first_order_date": F.min, "last_order_date": F.max},
            ),
        )

    return start(
        for_each_batch(exports.parse_lines(lines), process_batch),
        out,
        "order_exports",
        interval,
    )


def stream_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all available export lines and return the load report, with line counts by outcome for each file."""
    out = OutputFolder(spark, output_dir, "export-stream")
    lines = stream_table(spark, data_dir, "export_lines")
    start_order_exports(lines, out).awaitTermination()
    return read_or_empty(
        _load_report_table(out), like=_outcomes_by_file(exports.parse_lines(lines))
    )


def start_contract_failures(
    events: DataFrame, out: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends source rule violations to ``quarantined_events`` and updates ``daily_breaches``."""
    violations_table = _daily_violations_table(out)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = _violations_by_day(batch)
        run_concurrently(
            out.spark,
            lambda: append_batch(
                out, "quarantined_events", set_aside(batch, SOURCE_RULES)[1], batch_id
            ),
            lambda: _merge_batch_metrics(violations_table, metrics, batch_id, {}),
        )

    with state_on_disk(out.spark):
        return start(
            for_each_batch(deduplicate_events(events), process_batch),
            out,
            "contract_failures",
            interval,
        )


def stream_contract_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all available events and return the nonzero failure counts per day and check."""
    out = OutputFolder(spark, output_dir, "contract-stream")
    events = stream_table(spark, data_dir, "order_feed")
    start_contract_failures(events, out).awaitTermination()
    checks = checks_for(events.schema, SOURCE_RULES)
    check_rows = [
        (check.rule.column_name, check.name, col(_counter_name(check)))
        for check in checks
    ]
    unpivot_expr = stack(check_rows, "column_name, check_name, n_failed")
    daily_violations = read_or_empty(
        _daily_violations_table(out), like=_violations_by_day(events)
    )
    return daily_violations.select("sent_day", unpivot_expr, "n_events").filter(
        "n_failed > 0"
    )


def start_model_metrics(
    scores: DataFrame, out: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``daily_model_metrics``. Its state is five counters per model and day."""
    writer = for_each_batch(
        _metrics_by_day(scores), _daily_model_metrics_table(out).commit
    )
    return start(writer.outputMode("update"), out, "model_metrics", interval)


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available scores and return each model's daily precision, recall and F1 for drift monitoring."""
    out = OutputFolder(spark, output_dir, "metrics-stream")
    scores = stream_table(spark, data_dir, "risk_scores")
    start_model_metrics(scores, out).awaitTermination()
    return read_or_empty(_daily_model_metrics_table(out), like=_metrics_by_day(scores))


def _outcomes_by_file(parsed: DataFrame) -> DataFrame:
    outcome = col("outcome")
    aggregates = {
        "n_lines": count("*"),
        **{f"n_{kind}": count_if(outcome == kind) for kind in exports.OUTCOMES},
        "n_without_date": count_if(
            (outcome == exports.ACCEPTED) & isnull("order_date")
        ),
        "first_order_date": F.min("order_date"),
        "last_order_date": F.max("order_date"),
    }
    return parsed.groupBy("file_name").agg(*alias_columns(aggregates))


def _violations_by_day(events: DataFrame) -> DataFrame:
    counters = {
        _counter_name(check): count_if(check.breach)
        for check in checks_for(events.schema, SOURCE_RULES)
    }
    return events.groupBy(to_date("sent_at").alias("sent_day")).agg(
        *alias_columns({"n_events": count("*"), **counters})
    )


def _metrics_by_day(scores: DataFrame) -> DataFrame:
    counters = {
        "n_skipped": count("*") - count_if(evaluation.has_score_and_label()),
        **evaluation.confusion_aggregates(),
    }
    counts = scores.groupBy("model_name", to_date("scored_at").alias("score_day")).agg(
        *alias_columns(counters)
    )
    return evaluation.with_class_metrics(counts)


def _merge_batch_metrics(
    table: KeyedTable,
    metrics: DataFrame,
    batch_id: int,
    agg_overrides: Mapping[str, Callable],
) -> None:
    """Merge a batch's metrics into the table. Columns are summed unless ``agg_overrides`` gives another aggregate."""
    if table.exists:
        existing = filter_by_keys(table.read(around=metrics), metrics, table.keys)
        aggregates = {
            name: agg_overrides.get(name, F.sum)(name)
            for name in metrics.columns
            if name not in table.keys
        }
        metrics = (
            existing.unionByName(metrics)
            .groupBy(*table.keys)
            .agg(*alias_columns(aggregates))
        )
    table.commit(metrics, batch_id)


def _counter_name(check: Check) -> str:
    return f"{check.rule.column_name}_{check.name}"


def _load_report_table(out: OutputFolder) -> KeyedTable:
    return KeyedTable(out.spark, out.path("load_report"), ["file_name"])


def _daily_violations_table(out: OutputFolder) -> KeyedTable:
    return KeyedTable(out.spark, out.path("daily_breaches"), ["sent_day"])


def _daily_model_metrics_table(out: OutputFolder) -> KeyedTable:
    return KeyedTable(
        out.spark, out.path("daily_model_metrics"), ["model_name", "score_day"]
    )
