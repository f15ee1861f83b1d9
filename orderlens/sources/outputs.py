"""The output directory for a job's datasets, reports and fitted parameters."""

import dataclasses
import typing
from collections.abc import Mapping
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import run_concurrently, new_run_dir
from orderlens.sources import files

Fitted = TypeVar("Fitted")


class OutputFolder:
    """Named Parquet tables and fitted parameters under one root path.

    The path defaults to a new run directory under the checkpoint directory. Publishing an existing name overwrites
    only that table.
    """

    def __init__(self, spark: SparkSession, path: str | None, job_name: str):
        self.spark = spark
        self.root = (path or new_run_dir(spark, job_name)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back so that downstream steps don't recompute it."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        output_dfs = run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )
        return dict(zip(tables, output_dfs, strict=True))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def save(self, name: str, fitted: Any) -> None:
        """Save a dataclass of fitted parameters as ``<name>.json``."""
        files.write_json(
            self.spark, self.path(f"{name}.json"), dataclasses.asdict(fitted)
        )

    def has_saved(self, name: str) -> bool:
        return files.read_json(self.spark, self.path(f"{name}.json")) is not None

    def load(self, name: str, target_type: type[Fitted]) -> Fitted:
        """Load a dataclass written by ``save``."""
        content = files.read_json(self.spark, self.path(f"{name}.json"))
        if content is None:
            raise FileNotFoundError(f"No complete {name}.json in {self.root}")
        return _deserialize(target_type, content)


def _deserialize(target_type: Any, content: Any) -> Any:
    if not dataclasses.is_dataclass(target_type):
        return content
    field_types = typing.get_type_hints(target_type)
    return target_type(
        **{
            name: _deserialize(field_types[name], value)
            for name, value in content.items()
        }
    )
