"""Test helpers: table I/O, result comparison, and brute-force reference implementations of the numeric operators."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.features_sql import (
    FRAUD_FEATURE_MATRIX,
    MODEL_CATEGORICAL_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
)
from orderlens.session import run_concurrently
from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.sources.tables import table_path

# The full random forest grid takes minutes and is tested once. Tests of the surrounding jobs use this smaller grid.
SMALL_FOREST_GRID = {
    "class_weight": ("none",),
    "max_depth": (6, 10),
    "n_trees": (20,),
    "k_neighbors": (3,),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_rows(data_dir: str | Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append a Parquet file to a table, using an atomic rename so that streaming readers never see a partial file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_pending")
    (table_dir / "_pending").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL against the tables present in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection.execute(sql)


def feature_matrix(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Build the features and labels without Spark, indexed by ``row_id``."""
    pdf = run_sql(data_dir, FRAUD_FEATURE_MATRIX).df().set_index("row_id")
    indicators = (
        pd.get_dummies(pdf.indicators.explode(), dtype=float).groupby(level=0).sum()
    )
    indicator_columns = [
        name
        for category in MODEL_CATEGORICAL_COLUMNS
        for name in sorted(indicators)
        if name.startswith(category)
    ]
    return (
        pdf[list(MODEL_NUMERIC_COLUMNS)].join(indicators[indicator_columns]),
        pdf.is_fraud,
    )


def fetch_all(
    spark: SparkSession, **queries: Callable[[], DataFrame]
) -> dict[str, pd.DataFrame]:
    """Run slow queries concurrently and return pandas DataFrames keyed by query name."""
    results = run_concurrently(
        spark,
        *(
            lambda query=query: query().toArrow().to_pandas()
            for query in queries.values()
        ),
    )
    return dict(zip(queries, results, strict=True))


def values(df: DataFrame, column: str) -> list:
    """Collect a column into a list, preserving row order."""
    return [row[column] for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} differs from {expected_row}"


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([((other_points - point) ** 2).sum(axis=1) for point in points])


def reference_knn_impute(matrix: np.ndarray) -> np.ndarray:
    """Impute each NaN with the mean of the five nearest rows where that column is present; ties prefer smaller values."""
    imputed = matrix.copy()
    for row in np.flatnonzero(np.isnan(matrix).any(axis=1)):
        distances = (
            np.ma.masked_invalid((matrix - matrix[row]) ** 2)
            .mean(axis=1)
            .filled(np.nan)
            .round(9)
        )
        for column in np.flatnonzero(np.isnan(matrix[row])):
            donor_mask = ~np.isnan(distances + matrix[:, column])
            donor_values = matrix[donor_mask, column]
            imputed[row, column] = donor_values[
                np.lexsort([donor_values, distances[donor_mask]])[:5]
            ].mean()
    return imputed


def standardize_matrix(matrix: np.ndarray) -> np.ndarray:
    return (matrix - matrix.mean(axis=0)) / np.where(
        np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1
    )


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's Euclidean silhouette coefficient directly from the definition."""
    scores = []
    for distances, label in zip(
        np.sqrt(squared_distances(points, points)), labels, strict=True
    ):
        intra_distances = distances[labels == label]
        a = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in np.unique(labels)
            if other_label != label
        )
        scores.append(
            (b - a) / max(a, b) if len(intra_distances) > 1 and max(a, b) > 0 else 0.0
        )
    return np.array(scores)


def best_wcss(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over ten random restarts of Lloyd's algorithm."""
    rng, wcss_per_run = np.random.default_rng(k), []
    for _ in range(10):
        centers = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            labels = squared_distances(centers, points).argmin(axis=0)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        wcss_per_run.append(squared_distances(centers, points).min(axis=0).sum())
    return min(wcss_per_run)


def _sort_key(row: tuple) -> tuple[list, list]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [round(value, 5) for value in row if isinstance(value, float)]


def _same_value(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
