"""Helpers for starting file streams and writing their micro-batches with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens.session import create_local_df
from orderlens.sources import files
from orderlens.sources.keyed import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.schemas import TABLE_SCHEMAS, to_ddl
from orderlens.sources.tables import table_path

FILES_PER_BATCH = 1_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_LOCK = threading.Lock()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table declared in ``TABLE_SCHEMAS`` as a file stream."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``, however late duplicates arrive. Start the query within ``state_on_disk``.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a heavily duplicated event would
    skew one task. Duplicates within each Arrow batch are therefore dropped first.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])
            for batch in batches
        )

    return events.mapInArrow(drop_local_duplicates, events.schema).dropDuplicates(
        ["event_id"]
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for queries started in this context, unless the session sets its own provider."""
    with _STATE_STORE_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
        spark.conf.set(_STATE_STORE_SETTING, configured_provider or _DISK_STATE_STORE)
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE_SETTING)


def start(
    writer: DataStreamWriter, out: OutputFolder, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint in the output folder.

    Batch IDs are only meaningful within the checkpoint that assigned them. The query ID is therefore stored with the
    outputs, and a missing or mismatched checkpoint raises ``ValueError`` before anything is written.
    """
    checkpoint_dir = out.path(f"checkpoints/{name}")
    marker_path = out.path(f"{name}_stream.json")
    marker = files.read_json(out.spark, marker_path)
    if marker and marker["id"] != (
        files.read_json(out.spark, f"{checkpoint_dir}/metadata") or {}
    ).get("id"):
        raise ValueError(
            f"The outputs in {out.root} belong to another checkpoint. Restore it, or use a new folder."
        )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    if not marker:
        files.write_json(out.spark, marker_path, {"id": query.id})
    return query


def read_or_empty(table: KeyedTable, like: DataFrame) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame with the schema of ``like`` before the first batch."""
    return (
        table.read()
        if table.exists
        else create_local_df(table.spark, [], to_ddl(dict(like.dtypes)))
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, persisted so that it is computed only once.

    The batch is materialized even if ``handler`` skips it as a replay, because stateful operators commit their state
    only when executed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.count()
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(process_batch)


def append_batch(out: OutputFolder, table: str, df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently by writing it to its own partition, which a replay overwrites."""
    df.write.mode("overwrite").parquet(out.path(f"{table}/batch_id={batch_id}"))
