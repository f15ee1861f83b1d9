"""NumPy utilities for array columns: Arrow conversion, per-group moments and distributed sums."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from orderlens.functions.numbers import SUMMATION_TOLERANCE
from orderlens.operators.encoding import FeatureEncoding

_SUM_FAN_IN = 32
_TASKS_PER_PARTITION = 4
_MAX_WAVES = 32


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array. ``width`` is only required for an empty column."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build a list array that assigns each value to its row in ``row_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts)[1:], strict=True))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def summary(column_name: str, *metrics: str) -> Column:
    """Aggregate element-wise statistics of an array column into a struct with one vector per metric."""
    return Summarizer.metrics(*metrics).summary(array_to_vector(col(column_name)))


class Moments(NamedTuple):
    """Element-wise mean, population variance, min and max of vectors. A constant feature has variance exactly 0."""

    size: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def aggregate(column_name: str) -> Column:
        """Build the aggregate expression whose result is parsed by ``from_aggregate``."""
        return summary(column_name, "count", "mean", "variance", "min", "max")

    @classmethod
    def from_aggregate(cls, aggregate: Sequence) -> "Moments":
        size, *vectors = aggregate
        mean, sample_variance, low, high = (vector.toArray() for vector in vectors)
        return cls(
            size, mean, sample_variance * (size - 1) / size, low, high
        )._without_noise()

    @classmethod
    def of(cls, df: DataFrame, column_name: str, width: int) -> "Moments":
        """Compute the moments of an array column over the entire DataFrame, which may be empty."""
        groups = (
            df.groupBy(F.size(column_name)).agg(cls.aggregate(column_name)).collect()
        )
        return cls.pooled(
            [cls.from_aggregate(aggregate) for _, aggregate in groups], width
        )

    @classmethod
    def pooled(cls, partials: Sequence["Moments"], width: int) -> "Moments":
        """Merge per-group moments into the moments of the combined data."""
        if not partials:
            return cls(0, *np.zeros((4, width)))
        sizes, means, variances, lows, highs = map(
            np.array, zip(*partials, strict=True)
        )
        mean = np.average(means, axis=0, weights=sizes)
        variance = np.average(variances + (means - mean) ** 2, axis=0, weights=sizes)
        return cls(
            int(sizes.sum()), mean, variance, lows.min(axis=0), highs.max(axis=0)
        )._without_noise()

    @property
    def divisor(self) -> np.ndarray:
        """The standardization divisor: the population standard deviation, or 1 for a constant feature."""
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def _without_noise(self) -> "Moments":
        """Remove floating-point noise from constant features so that standardization does not amplify it."""
        is_varying = ~np.isclose(
            self.low, self.high, rtol=SUMMATION_TOLERANCE, atol=0.0
        )
        return self._replace(
            mean=np.where(is_varying, self.mean, self.low),
            variance=self.variance * is_varying,
        )


def moments_by_group(
    df: DataFrame, group_key: Column, column_name: str, encoding: FeatureEncoding
) -> dict[int, Moments]:
    """Compute the moments of the expanded vectors per integer ``group_key``, from a column of compact vectors.

    Rows are pre-aggregated map-side, so only one row per task and group is shuffled.
    """

    def serialize_moments(moments_by_key: dict[int, Moments]) -> pa.Table:
        serialized = [
            np.hstack(moments).tobytes() for moments in moments_by_key.values()
        ]
        return pa.table(
            {
                "key": pa.array(list(moments_by_key), pa.int64()),
                "moments": pa.array(serialized, pa.binary()),
            }
        )

    def deserialize_moments(serialized: bytes) -> Moments:
        values = np.frombuffer(serialized)
        return Moments(int(values[0]), *values[1:].reshape(4, encoding.width))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_key = {}
        for batch in filter(len, batches):
            compact_vectors = to_matrix(batch[column_name])
            for key, row_indices in group_indices_by_key(
                batch["key"].to_numpy()
            ).items():
                moments = _compact_vector_moments(
                    compact_vectors[row_indices], encoding
                )
                moments_by_key[key] = (
                    Moments.pooled([moments_by_key[key], moments], encoding.width)
                    if key in moments_by_key
                    else moments
                )
        yield from serialize_moments(moments_by_key).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        partial_moments = [
            deserialize_moments(serialized)
            for serialized in sorted(partials["moments"].to_pylist())
        ]
        return serialize_moments(
            {
                partials["key"][0].as_py(): Moments.pooled(
                    partial_moments, encoding.width
                )
            }
        )

    schema = "key bigint, moments binary"
    partials_df = df.select(group_key.alias("key"), column_name).mapInArrow(
        aggregate_partition, schema
    )
    return {
        key: deserialize_moments(serialized)
        for key, serialized in partials_df.groupBy("key")
        .applyInArrow(merge_partials, schema)
        .collect()
    }


def _compact_vector_moments(
    compact_vectors: np.ndarray, encoding: FeatureEncoding
) -> Moments:
    """Compute moments without expanding the vectors, deriving one-hot statistics from category frequencies."""
    numeric = compact_vectors[:, : encoding.n_numbers].T.copy()
    stats = [
        (
            numeric.mean(axis=1),
            numeric.var(axis=1),
            numeric.min(axis=1),
            numeric.max(axis=1),
        )
    ]
    for index, cardinality in enumerate(encoding.sizes, encoding.n_numbers):
        frequencies = np.bincount(
            compact_vectors[:, index].astype(int), minlength=cardinality + 1
        )[1:] / len(compact_vectors)
        stats.append(
            (
                frequencies,
                frequencies * (1 - frequencies),
                np.floor(frequencies),
                np.ceil(frequencies),
            )
        )
    return Moments(len(compact_vectors), *np.hstack(stats))


def apply_per_task(
    df: DataFrame, n_tasks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``task`` (an ID below ``n_tasks``), assigning tasks to partitions round-robin.

    The tasks are compute-heavy but small in bytes, so adaptive query execution must not coalesce their partitions. A
    partition holds one task in memory at a time, so the partition count scales with cores rather than data size.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = min(math.ceil(n_tasks / n_cores / _TASKS_PER_PARTITION) + 1, _MAX_WAVES)
    n_partitions = max(min(n_tasks, n_waves * n_cores), 1)
    assigned_df = df.withColumn("_partition", (col("task") % n_partitions).cast("int"))
    return (
        assigned_df.repartitionById(n_partitions, "_partition")
        .groupBy("_partition", "task")
        .applyInArrow(func, schema)
    )


class ArraySumAggregator:
    """Scans a materialized DataFrame, accumulating one array per partition and summing them by tree aggregation."""

    def __init__(self, df: DataFrame):
        self._table = df
        self._n_partitions = df.rdd.getNumPartitions()

    def scan(
        self,
        accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Call ``accumulate(batch, totals)`` on every batch and return the grand totals, summed in deterministic order."""

        def serialize_partial(partition_id: int, totals: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {"part": [partition_id], "totals": [totals.tobytes()]}
            )

        def sum_partials(partials: pa.Table) -> np.ndarray:
            arrays = (
                np.frombuffer(totals.as_buffer()).reshape(shape)
                for totals in partials.sort_by("part")["totals"]
            )
            return sum(arrays, np.zeros(shape))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape)
            for batch in batches:
                accumulate(batch, totals)
            yield serialize_partial(TaskContext.get().partitionId(), totals)

        def merge_partials(partials: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    serialize_partial(
                        partials["part"][0].as_py() // _SUM_FAN_IN,
                        sum_partials(partials),
                    )
                ]
            )

        schema = "part bigint, totals binary"
        partials_df = self._table.mapInArrow(sum_partition, schema)
        n_partials = self._n_partitions
        while n_partials > _SUM_FAN_IN:
            partials_df = partials_df.groupBy(
                floor(col("part") / _SUM_FAN_IN)
            ).applyInArrow(merge_partials, schema)
            n_partials = math.ceil(n_partials / _SUM_FAN_IN)
        return sum_partials(partials_df.toArrow())
