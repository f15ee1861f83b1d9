"""Helpers for Spark session setup, checkpointing, partitioning and concurrent jobs."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs dozens of query plans. These three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CHECKPOINT_SETUP_LOCK = threading.Lock()
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("orderlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory from ``spark.checkpoint.dir``, which all executors must share.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="orderlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for a single run of ``job_name``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/orderlens/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it takes one task and no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def repartition_if_needed(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores if ``source_df`` (by default ``df`` itself) has few input splits.

    Use this before expensive per-row work: a file is often a single row group, which would otherwise be processed by
    one task. A source with more splits than cores is never shuffled.
    """
    source_df = df if source_df is None else source_df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = source_df.rdd.getNumPartitions()
    if n_splits > n_cores:
        return df
    n_busy_cores = min(n_splits, len(source_df.inputFiles()) or n_splits)
    return df.repartition(n_cores) if 2 * n_busy_cores <= n_cores else df


def coalesce_to_core_multiple(df: DataFrame, n_tasks: float) -> DataFrame:
    """Coalesce a materialized DataFrame to ``n_tasks`` partitions, rounded up to a multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(math.ceil(n_tasks / n_cores), 1) * n_cores)


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about ``n_bytes`` for this thread's jobs, unless the session config sets its own limit."""
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, str(n_bytes))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to ``max_workers`` at a time, and return the results in order."""
    with ThreadPoolExecutor(max_workers=max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
