"""Corpus sharding by Hilbert clustering on metadata columns, in pure Spark SQL.

Each shard covers a narrow range of the chosen dimensions, so filters on any of them can skip most files using min/max
statistics. The layout is planned on a materialized projection without text (``outline``); documents are shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    expr,
    from_json,
    get,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlens.functions.columns import column, literal_array
from orderlens.llm.hilbert import hilbert_index
from orderlens.llm.runs import Runs, count_at_most
from orderlens.operators.ranking import running_totals
from orderlens.session import run_concurrently, materialize

DIMENSIONS = ("source", "lang", "n_chars")
# Per-record overhead on top of the text: an ID and a length.
RECORD_OVERHEAD_BYTES = 16
MAX_BITS = 16


@dataclass(frozen=True)
class ShardLayout:
    """The shard and slot assignment for each row of a documents table."""

    docs: DataFrame
    dimensions: Sequence[str]
    outline: DataFrame
    key: Column
    runs: Runs
    first_positions: list[int]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        n_shards: int,
        dimensions: Sequence[str] = DIMENSIONS,
        balance: str = "rows",
        bits: int = 8,
    ) -> "ShardLayout":
        """Order the rows by Hilbert index and split them into ``n_shards`` contiguous ranges.

        ``dimensions`` are string, numeric or temporal columns. Each is bucketed by exact quantiles into ``2**bits``
        cells, with nulls in the lowest. Rows within a cell are ordered by text and ID hashes to co-locate equal texts.
        With ``balance="rows"``, shard row counts differ by at most one; with ``"bytes"``, each shard deviates from the
        mean size by at most the largest document. Null text counts as zero bytes. Duplicate rows get distinct slots,
        and small inputs may leave some shards empty.
        """
        if balance not in ("rows", "bytes") or n_shards < 1 or not 0 < bits <= MAX_BITS:
            raise ValueError(
                f"Balance 'rows' or 'bytes' over at least one shard, with 1 to {MAX_BITS} bits."
            )
        outline = materialize(_with_sharding_columns(docs, dimensions).drop("row"))
        quantile_jobs = [
            partial(_quantile_cell, outline, f"axis_{i}", 2**bits)
            for i in range(len(dimensions))
        ]
        curve_index = hilbert_index(
            run_concurrently(docs.sparkSession, *quantile_jobs), bits
        )
        key = array(
            lit(0).cast("bigint"), curve_index, "text_crc32", xxhash64("doc_id")
        )
        outline = materialize(outline.withColumn("key", key))
        runs = Runs.fit(outline, ["rows", "size"])

        n_rows, n_bytes = outline.agg(count("*"), F.sum("size")).first()
        if balance == "rows" or not n_rows:
            first_positions = [
                -(-shard * n_rows // n_shards) for shard in range(n_shards)
            ]
        else:
            shard = expr(
                f"CAST(size_before + size DIV 2 AS DECIMAL(20)) * {n_shards} DIV {n_bytes}"
            )
            shard_starts = dict(
                runs.accumulate(outline).groupBy(shard).min("rows_before").collect()
            )
            first_positions = [n_rows] * (n_shards + 1)
            for shard_id in reversed(range(n_shards)):
                first_positions[shard_id] = shard_starts.get(
                    shard_id, first_positions[shard_id + 1]
                )
        return cls(docs, dimensions, outline, key, runs, first_positions[:n_shards])

    def assignments(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and ``slot`` without reading text."""
        sharded = self._place(self.outline)
        return sharded.selectExpr(
            "doc_id", "size", "text_crc32", "key[1] AS curve_index", "shard", "slot"
        )

    def documents(self) -> DataFrame:
        """Return the documents in Hilbert order, adding or overwriting the ``shard`` and ``slot`` columns."""
        sharded = self._place(
            _with_sharding_columns(self.docs, self.dimensions).withColumn(
                "key", self.key
            )
        )
        return sharded.withColumn("row", col("row").dropFields("shard", "slot")).select(
            "row.*", "shard", "slot"
        )

    def manifest(self) -> DataFrame:
        """Return row and byte counts per non-empty shard, with ``<dimension>_min`` and ``_max`` for data skipping."""
        min_max_cols = [
            agg_fn(f"axis_{i}").alias(f"{name}_{suffix}")
            for i, name in enumerate(self.dimensions)
            for suffix, agg_fn in (("min", F.min), ("max", F.max))
        ]
        totals = count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
        return self._place(self.outline).groupBy("shard").agg(*totals, *min_max_cols)

    def write(self, path: str) -> None:
        """Write the documents to a new directory as Parquet, partitioned by ``shard``."""
        self.documents().sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)

    def _place(self, df: DataFrame) -> DataFrame:
        shard_starts = literal_array(self.first_positions, "array<bigint>")
        position = col("rows_before")
        shard = count_at_most(position, shard_starts, len(self.first_positions)) - 1
        sharded = self.runs.accumulate(df).withColumn("shard", shard)
        return sharded.withColumn("slot", position - get(shard_starts, "shard"))


def _with_sharding_columns(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    text_bytes = coalesce("text", lit("")).cast("binary")
    return docs.select(
        struct("*").alias("row"),
        "doc_id",
        lit(1).alias("rows"),
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *(column(name).alias(f"axis_{i}") for i, name in enumerate(dimensions)),
    )


def _quantile_cell(outline: DataFrame, axis: str, n_cells: int) -> Column:
    """Map ``axis`` values to quantile cells. A value that spans several cells appears as a boundary once per cell."""
    counts = outline.filter(col(axis).isNotNull()).groupBy(axis).count()
    n_spanned = (
        f"upto * {n_cells} DIV upto_total - (upto - count) * {n_cells} DIV upto_total"
    )
    cumulative_counts = running_totals(counts, [], [axis], {"upto": "count"})
    bounds = cumulative_counts.selectExpr(
        f"explode(array_repeat({axis}, CAST({n_spanned} AS INT))) AS value"
    )
    bounds_json = bounds.agg(
        to_json(F.slice(sort_array(collect_list("value")), 1, n_cells - 1))
    ).first()[0]
    return count_at_most(
        col(axis),
        from_json(lit(bounds_json), ArrayType(outline.schema[axis].dataType)),
        n_cells - 1,
    )
