"""Over many batches the merged tables stay equal to a full rebuild, and a small batch stays cheap."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlens.plans import incremental
from orderlens.sources import keyed
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.tables import table_path
from orderlens.sources.upserts import merge_latest, refresh_summary, refresh_totals
from orderlens.streaming import orders
from tests.support import assert_same_rows, read_rows, run_sql, write_rows
from tests.test_against_sql import REFERENCE_SQL
from tests.test_updates import delete_last_commit

N_BATCHES = 20
# Each job with the table that it commits last.
JOBS = {
    orders.stream_monthly_kpis: "monthly_kpis",
    orders.stream_customer_totals: "customer_totals",
    orders.stream_fraud_scores: "current_scores",
    incremental.upsert_order_labels: "labeled_orders",
    incremental.refresh_customer_features: "customers",
}


@pytest.fixture(scope="module", autouse=True)
def small_files():
    """Files of a few rows and one file per batch make tiny tables fold, sort and prune as large ones do."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed, "FILE_BYTES", 12_000)
        patch.setattr(
            orders, "stream_table", partial(orders.stream_table, files_per_batch=1)
        )
        yield


@pytest.fixture(scope="module")
def runs(spark, tiny_dir, tmp_path_factory):
    events = read_rows(tiny_dir, "order_feed")
    session = spark.newSession()
    random.Random(2).shuffle(events)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def run(job, folder):
        for name in ("cleaned_orders", "featured_orders"):
            shutil.copy(table_path(tiny_dir, name), folder)
        for batch in range(N_BATCHES):
            write_rows(folder, "order_feed", events[batch::N_BATCHES])
            if job.__module__ == incremental.__name__ or batch in (11, N_BATCHES - 1):
                result = job(session, str(folder), str(folder / "out"))
            if batch == 11:
                for log in [
                    folder / "out" / JOBS[job] / "manifests",
                    *folder.glob("out/checkpoints/*/commits"),
                ]:
                    delete_last_commit(log)
        assert len(list(folder.glob(f"out/{JOBS[job]}/manifests/*.json"))) >= N_BATCHES
        return result.collect()

    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp("batches"))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_twenty_batches_and_a_crash_end_where_a_full_rebuild_does(
    spark, tiny_dir, runs, job
):
    expected = (
        run_sql(tiny_dir, REFERENCE_SQL[job]).fetchall()
        if job in REFERENCE_SQL
        else job(spark, tiny_dir).collect()
    )
    assert_same_rows(runs[job].result(), expected)


def test_a_small_batch_neither_reads_nor_rewrites_most_stored_orders(
    spark, tmp_path, monkeypatch
):
    keys = "order_id", "customer", "month"
    stored, customers, months = (
        KeyedTable(spark, str(tmp_path / key), [key]) for key in keys
    )

    def deliver(ids, version):
        columns = (
            "id AS order_id",
            "pmod(hash(id), 3000) AS customer",
            "id % 3 AS month",
            "1L AS event_id",
        )
        merge_latest(
            stored,
            ids.selectExpr(
                *columns,
                f"{version} AS sent_at",
                f"abs(hash(id)) * {version}L AS price",
            ),
        )
        refresh_summary(
            customers,
            stored,
            lambda rows: rows.groupBy("customer").agg(F.sum("price").alias("spend")),
        )
        refresh_totals(months, stored, {"spend": col("price")})

    def parquet_files(places):
        return {
            file
            for place in map(Path, places)
            for file in [place, *place.rglob("*.parquet")]
            if file.is_file()
        }

    deliver(spark.range(20_000), version=1)
    before = parquet_files([tmp_path])
    opened = []
    plain_rows = KeyedTable._rows
    monkeypatch.setattr(
        KeyedTable,
        "_rows",
        lambda *given: opened.extend(given[-1]) or plain_rows(*given),
    )
    deliver(spark.range(777, 778), version=2)
    n_stored = sum(
        file.stat().st_size
        for file in parquet_files([tmp_path / "order_id" / "folded"])
    )
    for touched in (parquet_files(opened), parquet_files([tmp_path]) - before):
        assert sum(file.stat().st_size for file in touched) < n_stored / 5

    assert_same_rows(
        months.read().collect(), stored.read().groupBy("month").sum("price").collect()
    )
    assert_same_rows(
        customers.read().collect(),
        stored.read().groupBy("customer").sum("price").collect(),
    )
