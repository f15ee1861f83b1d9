"""Streams and scheduled merges end up where a full rebuild does, however the input is cut, repeated or interrupted."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from orderlens.plans import incremental
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import table_path
from orderlens.streaming import monitoring, orders
from orderlens.streaming.runner import stream_table
from tests.support import assert_same_rows, read_rows, run_sql, write_rows
from tests.test_against_sql import REFERENCE_SQL

# Each job with the table that arrives in pieces, and the table that is there from the start.
JOBS = {
    monitoring.stream_order_exports: ("export_lines", None),
    monitoring.stream_contract_failures: ("order_feed", None),
    monitoring.stream_model_metrics: ("risk_scores", None),
    orders.stream_prepare_orders: ("order_feed", "raw_orders"),
    orders.stream_monthly_kpis: ("order_feed", None),
    orders.stream_customer_totals: ("order_feed", None),
    incremental.upsert_order_labels: ("order_feed", "cleaned_orders"),
    incremental.refresh_customer_features: ("order_feed", "featured_orders"),
}


def delete_last_commit(log: Path) -> None:
    """Leave a commit log as a crash just before its last entry would."""
    last = max(log.glob("[0-9]*"), key=lambda entry: int(entry.stem))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Per job, its folder and its result after no delivery and then two, in random order and with a crash between."""

    def run(job, folder):
        arriving, standing = JOBS[job]
        if standing:
            shutil.copytree(
                table_path(odd_dir, standing), table_path(str(folder), standing)
            )
        rows = read_rows(odd_dir, arriving)
        random.Random(1).shuffle(rows)
        Path(table_path(str(folder), arriving)).mkdir()
        before_any = job(spark, str(folder), str(folder / "out"))
        assert before_any.isEmpty() == job.__name__.startswith("stream")
        write_rows(folder, arriving, rows[::2])
        assert job(spark, str(folder), str(folder / "out")).dtypes == before_any.dtypes
        for log in folder.glob("out/checkpoints/*/commits"):
            delete_last_commit(log)
        sent_again = rows[:60] if arriving == "order_feed" else []
        write_rows(folder, arriving, rows[1::2] + sent_again)
        return folder, job(spark, str(folder), str(folder / "out")).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp("updates"))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_the_result_equals_a_full_rebuild(runs, job):
    folder, rows = runs[job].result()
    assert_same_rows(rows, run_sql(folder, REFERENCE_SQL[job]).fetchall())


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.__name__.startswith("stream")]
)
def test_a_fresh_checkpoint_over_old_outputs_is_refused_before_any_write(
    spark, runs, job, tmp_path
):
    folder, _ = runs[job].result()
    out = shutil.copytree(
        folder / "out", tmp_path / "out", ignore=shutil.ignore_patterns("checkpoints")
    )
    before = {path: path.stat().st_mtime_ns for path in out.rglob("*")}
    with pytest.raises(ValueError, match="another checkpoint"):
        job(spark, str(folder), str(out))
    assert {path: path.stat().st_mtime_ns for path in out.rglob("*")} == before


def test_a_replayed_batch_doubles_no_loaded_line(spark, runs):
    folder, report = runs[monitoring.stream_order_exports].result()
    accepted, rejected = (
        spark.read.parquet(str(folder / "out" / name))
        for name in ("orders", "rejected_lines")
    )
    assert accepted.count() == sum(row.n_accepted for row in report)
    assert rejected.count() == sum(
        row.n_bad_layout + row.n_bad_number for row in report
    )


def test_the_quarantine_holds_each_failing_event_once(spark, runs):
    folder, report = runs[monitoring.stream_contract_failures].result()
    events = spark.read.parquet(str(folder / "out" / "quarantined_events")).collect()
    assert len({event.event_id for event in events}) == len(events)
    assert sum(len(event.failed_checks) for event in events) == sum(
        row.n_failed for row in report
    )


def test_a_running_stream_takes_in_files_as_they_land(spark, odd_dir, tmp_path):
    scores = read_rows(odd_dir, "risk_scores")
    out = OutputFolder(spark, str(tmp_path / "out"), "metrics")
    write_rows(tmp_path, "risk_scores", scores[:100])
    query = monitoring.start_model_metrics(
        stream_table(spark, str(tmp_path), "risk_scores"), out, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(tmp_path, "risk_scores", scores[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    current = KeyedTable(
        spark, out.path("daily_model_metrics"), ["model_name", "score_day"]
    ).read()
    assert_same_rows(
        current.collect(),
        run_sql(tmp_path, REFERENCE_SQL[monitoring.stream_model_metrics]).fetchall(),
    )


def test_a_customer_whose_order_moves_away_is_removed_even_after_a_crash_between_commits(
    spark, tmp_path
):
    def deliver(*versions):
        fields = ("event_id", "sent_at", "customer_id", "total_price")
        write_rows(
            tmp_path,
            "order_feed",
            [dict(zip(fields, version), order_id="A") for version in versions],
        )
        totals = orders.stream_customer_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return totals.select("customer_id", "total_spend").collect()

    assert deliver((1, datetime(2025, 7, 1), "first", 10.0)) == [("first", 10.0)]
    assert deliver((2, datetime(2025, 7, 1), "second", 20.0)) == [("second", 20.0)]
    delete_last_commit(tmp_path / "out" / "customer_totals" / "manifests")
    delete_last_commit(tmp_path / "out" / "checkpoints" / "customer_totals" / "commits")
    assert deliver((3, datetime(2025, 6, 30), "late", 30.0)) == [("second", 20.0)]
