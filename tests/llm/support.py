"""Synthetic corpora and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "12 34",
    "x",
    "Two WORDS",
    "naïve É 漢字 🙂 a\0b",
]
EDGE_CASE_TEXTS += ["w" * 70_000, "la di " * 100_000]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "rows",
    "run",
    "node",
    "group",
    "found",
    "guess",
    "kept",
    "origin",
    "weight",
]
CONFLICTING_COLUMNS += ["number", "expected", "copies", "_salt", "digest", "a.b"]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def write_corpus(output_dir: Path, template_dir: str, **rows: list[dict]) -> str:
    """Write Parquet tables using the schemas of the same-named tables in ``template_dir``."""
    for name, records in rows.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, *parameters: object
) -> None:
    """Assert that ``result`` matches the DuckDB query's output on the columns the query returns."""
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.execute(sql, parameters)
    assert_same_rows(
        result.select(*(name for name, *_ in expected.description)).collect(),
        expected.fetchall(),
    )
