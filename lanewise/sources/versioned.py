"""A Parquet table that writes each version to a new directory, so an interrupted job cannot corrupt it.

The incremental jobs need atomic overwrites and upserts, which plain Parquet lacks. To use a table format such as
Delta Lake or Iceberg, only this class needs to be replaced.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from lanewise.errors import InputError
from lanewise.functions.columns import quoted
from lanewise.operators.totals import union_by_name
from lanewise.sources.date_partitions import (
    PARTITION_COLUMN,
    PREVIOUS_PARTITION_COLUMN,
    is_partitioned_by_date,
    add_partition_metadata,
    drop_replaced_rows,
)
from lanewise.sources.files import Location
from lanewise.sources.outputs import write_parquet

MAX_LAYERS = 32
_LAYER_NAME_PATTERN = re.compile(r"v(\d+)-(\d+)")


class _Layer(NamedTuple):
    """Rows written by versions ``first`` through ``last``; a layer starting at version 0 is a full snapshot."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"v{self.first:08d}-{self.last:08d}"


class VersionedTable:
    """A merge-on-read table in which each numbered version is a full snapshot or a delta.

    A version is committed once its directory has a ``_SUCCESS`` marker; until then, readers see the previous
    version. Rewriting a version overwrites it, so retries are idempotent. Concurrent writers are not
    supported. ``key`` is the primary key and is required only for upserts. Facts read from a
    date-partitioned table keep their partitioning.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.key = list(key)
        self._written: set[_Layer] = set()

    def is_started(self) -> bool:
        """Return whether any version directory exists, committed or not."""
        return any(map(_LAYER_NAME_PATTERN.fullmatch, self.root.names()))

    def version(self, max_version: int | None = None) -> int | None:
        """Return the latest committed version at or before ``max_version``, or None if there is none."""
        layers = self._layers(max_version)
        return layers[0].last if layers else None

    def read(self, max_version: int | None = None) -> DataFrame:
        """Read the table as of ``max_version``, defaulting to the latest version."""
        layers = self._layers(max_version)
        if not layers or layers[-1].first:
            raise InputError(
                f"'{self.root.path}' is incomplete: no version of it has been finished"
            )
        return self._overlay(layers)

    def replace(self, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a full snapshot and return the written rows."""
        return self._write(_Layer(0, version), rows)

    def upsert(self, version: int, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the written rows."""
        is_first_version = self.version(version - 1) is None
        return self._write(_Layer(0 if is_first_version else version, version), rows)

    def upsert_folder(self, version: int, staging_dir: Location) -> None:
        """Upsert the Parquet data staged by this run by moving its directory into the table."""
        target = self.root / _Layer(version, version).name
        if target.exists():
            self.upsert(version, self.spark.read.parquet(staging_dir.path))
        else:
            staging_dir.move_to(target)
            target.mark_complete()

    def compact(self, max_version: int | None = None) -> None:
        """Compact the newest layers into one when a read would need more than ``MAX_LAYERS`` layers.

        An older layer is included only if it is no larger than the newer layers combined, so a large table
        is not rewritten for a few small changes.
        """
        layers = self._layers(max_version)
        if len(layers) <= MAX_LAYERS:
            return
        sizes = [(self.root / layer.name).size() for layer in layers]
        merge_count = 2
        while merge_count < len(layers) and sizes[merge_count] <= sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        self._write(
            _Layer(layers[merge_count - 1].first, layers[0].last),
            self._overlay(layers[:merge_count]),
        )

    def forget_before(self, version: int) -> None:
        """Delete the layers written by this instance that are needed only by versions before ``version``."""
        obsolete = {layer for layer in self._written if layer.last <= version} - set(
            self._layers(version)
        )
        for layer in obsolete:
            (self.root / layer.name).remove_own()
        self._written -= obsolete

    def superseded(self, kept_versions: int = 1) -> list[str]:
        """Return the paths of layers, from any run, that the latest ``kept_versions`` versions do not need."""
        if kept_versions < 1:
            raise InputError("at least one version must be kept")
        committed_versions = {
            layer.last
            for layer in self._present()
            if (self.root / layer.name).is_complete()
        }
        min_version = min(sorted(committed_versions)[-kept_versions:], default=-1)
        obsolete = {
            layer for layer in self._present() if layer.last <= min_version
        } - set(self._layers(min_version))
        return [(self.root / layer.name).path for layer in sorted(obsolete)]

    def _write(self, layer: _Layer, rows: DataFrame) -> DataFrame:
        path = (self.root / layer.name).path
        if layer.first == 0 and is_partitioned_by_date(rows):
            written_df = write_parquet(
                rows.hint("rebalance", PARTITION_COLUMN),
                path,
                partition_by=[PARTITION_COLUMN],
            )
        else:
            written_df = write_parquet(rows, path)
        self._written.add(layer)
        return written_df

    def _present(self) -> list[_Layer]:
        matches = filter(None, map(_LAYER_NAME_PATTERN.fullmatch, self.root.names()))
        return [_Layer(int(match[1]), int(match[2])) for match in matches]

    def _layers(self, max_version: int | None) -> list[_Layer]:
        """Return the fewest committed layers needed to reconstruct a version, newest first."""
        required_layers = []
        for layer in sorted(
            self._present(), key=lambda layer: (-layer.last, layer.first)
        ):
            if (max_version is None or layer.last <= max_version) and (
                self.root / layer.name
            ).is_complete():
                required_layers.append(layer)
                max_version = layer.first - 1
        return required_layers

    def _overlay(self, layers: list[_Layer]) -> DataFrame:
        """Merge layers into the latest row per key. The base snapshot, usually most of the data, is only filtered."""
        *newer_layers, oldest_layer = layers
        if oldest_layer.first:
            return self._newest(self._changes(layers))
        base_dir = self.root / oldest_layer.name
        base_df = add_partition_metadata(
            self.spark.read.parquet(base_dir.path), base_dir
        )
        if not newer_layers:
            return base_df
        changes_df = self._changes(newer_layers)
        merged_df = union_by_name(
            drop_replaced_rows(base_df, changes_df, self.key), self._newest(changes_df)
        )
        return merged_df.selectExpr(*map(quoted, base_df.columns))

    def _changes(self, layers: list[_Layer]) -> DataFrame:
        layer_dfs = [
            self.spark.read.parquet((self.root / layer.name).path) for layer in layers
        ]
        changes_df = union_by_name(
            *(df.withColumn("_age", lit(age)) for age, df in enumerate(layer_dfs))
        )
        return (
            changes_df
            if all(PREVIOUS_PARTITION_COLUMN in df.columns for df in layer_dfs)
            else changes_df.drop(PREVIOUS_PARTITION_COLUMN)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key, keeping the earliest one's previous partition to locate the old row."""
        window = Window.partitionBy(*self.key)
        if PREVIOUS_PARTITION_COLUMN in changes_df.columns:
            changes_df = changes_df.withColumn(
                PREVIOUS_PARTITION_COLUMN,
                max_by(PREVIOUS_PARTITION_COLUMN, "_age").over(window),
            )
        return (
            changes_df.withColumn("_age", col("_age") - F.min("_age").over(window))
            .filter("_age = 0")
            .drop("_age")
        )
