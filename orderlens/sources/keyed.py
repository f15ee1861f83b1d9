"""A Parquet table that supports upserts and deletes by key, for clusters without a transactional table format."""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from orderlens.functions.columns import count_leading
from orderlens.operators.joins import filter_by_keys, prefilter_by_keys
from orderlens.operators.ranking import top_n_per_group
from orderlens.sources import files

MAX_LAYERS = 8
FILE_BYTES = 32 * 2**20


class _Layer(NamedTuple):
    """A directory of Parquet files, range-partitioned by key if it is larger than ``FILE_BYTES``."""

    name: str
    n_bytes: int


class _Manifest(NamedTuple):
    """Metadata for one table version. Layers are ordered oldest first; the newest containing a key takes precedence."""

    version: int
    previous: int
    schema: dict[str, Any]
    layers: list[_Layer]


class KeyedTable:
    """A merge-on-read table made of change layers, each in its own directory and immutable once committed.

    A version is committed once its manifest is fully written, so a failed write leaves the previous version readable.
    An update writes only the rows it changes. A layer is compacted only once the newer layers add up to its size, and
    large layers are sorted by key so that lookups can skip files.

    Only one writer at a time is supported. Old data is never deleted here: use the storage's retention policy to clean
    up directories that recent manifests no longer reference.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        hint = files.read_json(spark, f"{path}/latest.json")
        paths = (
            map(self._place, hint["versions"])
            if hint
            else files.glob_paths(spark, f"{path}/manifests/*.json")[::-1]
        )
        self._latest = next(filter(None, map(self._manifest, paths)), None)

    @property
    def exists(self) -> bool:
        return self._latest is not None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return self._latest.version if self._latest else -1

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the latest version of the table.

        ``around`` is a materialized DataFrame of values to look up in the first key column, used for data skipping. If
        it is given, rows with other values may be missing or stale.
        """
        if not self.exists:
            raise FileNotFoundError(f"{self.path} has no committed version")
        lookup_keys_df = None if around is None else around.select(self.keys[0])
        merged_df = self._decisive(self._latest, self._latest.layers, lookup_keys_df)
        return merged_df.filter("NOT _is_removed").drop("_is_removed", "_version")

    def changed_since(self, version: int) -> DataFrame:
        """Return all rows added or removed after ``version``, with ``_is_removed`` and ``_version`` columns."""
        manifest, change_paths = self._latest, []
        while manifest and manifest.version > version:
            change_paths.append(f"{self.path}/changes/{manifest.version}")
            manifest = self._manifest(self._place(manifest.previous))
        return self._rows(self._latest, change_paths)

    def commit(
        self,
        rows: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Commit a version that deletes the keys in ``removed`` and then upserts ``rows``.

        Only the first commit may contain duplicate keys. Recommitting a version is a no-op, so a stream can pass its
        batch ID and replay safely.
        """
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        changes_df = rows.withColumn("_is_removed", lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.withColumn("_is_removed", lit(True)), allowMissingColumns=True
            )
        new_layer = self._write(
            changes_df.withColumn("_version", lit(version).cast("bigint")),
            f"changes/{version}",
        )
        schema, layers = (
            self._latest[2:] if self._latest else (rows.schema.jsonValue(), [])
        )
        manifest = self._folded(
            _Manifest(version, self.version, schema, [*layers, new_layer])
        )
        # The hint saves readers a directory listing. It includes the previous version in case the manifest write fails.
        files.write_json(
            self.spark,
            f"{self.path}/latest.json",
            {"versions": [version, self.version]},
        )
        files.write_json(self.spark, self._place(version), manifest._asdict())
        self._latest = manifest

    def _folded(self, manifest: _Manifest) -> _Manifest:
        """Run size-tiered compaction if there are too many layers or the newest is large, and return the manifest."""
        layers = manifest.layers
        sizes = [layer.n_bytes for layer in manifest.layers]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 1,
        )
        if sizes[-1] <= FILE_BYTES and (
            len(layers) <= MAX_LAYERS or start == len(layers) - 1
        ):
            return manifest
        merged_df = self._decisive(manifest, layers[start:])
        n_files = math.ceil(sum(sizes[start:]) / FILE_BYTES)
        merged_df = (
            merged_df if start else merged_df.filter("NOT _is_removed")
        ).repartitionByRange(n_files, *self.keys)
        compacted_layer = self._write(
            merged_df.sortWithinPartitions(*self.keys), f"folded/{manifest.version}"
        )

        key = struct(self.keys[0])
        layer_path = f"{self.path}/{compacted_layer.name}"
        by_file = self._rows(manifest, [layer_path]).groupBy(
            col("_metadata.file_name").alias("name")
        )
        ranges_df = by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        sorted_ranges = sort_array(collect_list(struct("low", "high", "name")))
        bounds = (
            to_json(sorted_ranges[bound]).alias(bound) for bound in ("low", "high")
        )
        range_index = ranges_df.agg(
            sorted_ranges["name"].alias("names"), *bounds
        ).first()
        files.write_json(self.spark, f"{layer_path}/_ranges.json", range_index.asDict())
        return manifest._replace(layers=[*layers[:start], compacted_layer])

    def _write(self, rows: DataFrame, name: str) -> _Layer:
        """Write a layer. Overwriting is safe because existing files can only come from an uncommitted attempt."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        return _Layer(
            name, files.fingerprint(self.spark, f"{self.path}/{name}")["bytes"]
        )

    def _decisive(
        self,
        manifest: _Manifest,
        layers: Sequence[_Layer],
        around: DataFrame | None = None,
    ) -> DataFrame:
        """Merge layers into the latest row or tombstone for each key.

        The base layer may contain duplicate keys, so it is anti-joined rather than deduplicated.
        """

        def read_layers(selected_layers: Sequence[_Layer]) -> DataFrame:
            df = self._rows(
                manifest,
                [
                    path
                    for layer in selected_layers
                    for path in self._files(layer, around)
                ],
            )
            is_small = all(layer.n_bytes <= FILE_BYTES for layer in selected_layers)
            return df if around is None or is_small else prefilter_by_keys(df, around)

        n_base_layers = int(layers[0] == manifest.layers[0])
        if len(layers) == n_base_layers:
            return read_layers(layers)
        changes_df = read_layers(layers[n_base_layers:])
        latest_df = top_n_per_group(
            changes_df, self.keys, [desc("_version"), "_is_removed"]
        )
        return filter_by_keys(
            read_layers(layers[:n_base_layers]), changes_df, self.keys, "left_anti"
        ).union(latest_df)

    def _files(self, layer: _Layer, around: DataFrame | None) -> list[str]:
        """Return the layer's directory, or only the files whose key range covers a value in ``around``."""
        layer_path = f"{self.path}/{layer.name}"
        if around is None or layer.n_bytes <= FILE_BYTES:
            return [layer_path]
        ranges = files.read_json(self.spark, f"{layer_path}/_ranges.json")
        key = struct(self.keys[0])
        lows, highs = (
            from_json(lit(ranges[bound]), ArrayType(around.schema))
            for bound in ("low", "high")
        )
        start = count_leading(highs, lambda high: high < key, len(ranges["names"]))
        end = count_leading(lows, lambda low: low <= key, len(ranges["names"]))
        spans = around.select(start, end).distinct().collect()
        return [
            f"{layer_path}/{name}"
            for name in {
                name for span in spans for name in ranges["names"][slice(*span)]
            }
        ]

    def _rows(self, manifest: _Manifest, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add("_is_removed", "boolean")
            .add("_version", "long")
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _manifest(self, place: str) -> _Manifest | None:
        content = files.read_json(self.spark, place)
        return content and _Manifest(
            **content | {"layers": [_Layer(*layer) for layer in content["layers"]]}
        )

    def _place(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"
