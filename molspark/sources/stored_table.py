"""Parquet tables with atomic commits, backed by versioned manifests.

Plain Parquet cannot be overwritten or appended to safely: a job that fails mid-commit leaves
partial output. Here each write goes to its own directory, and a small versioned manifest, published
last, lists the directories that make up the table. Files are never deleted, so concurrent readers
are safe too; a retention policy can remove directories that the latest manifest does not reference.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from molspark.functions.keys import floor_divide
from molspark.sources import files

# Metadata committed with a write: JSON values, or aggregate expressions over the written rows.
Properties = Mapping[str, Any] | None
_GROUP_COLUMN = "part_group"


class StoredTable:
    """A snapshot of a table at construction time, plus the changes made through this instance.

    Rows are sorted by their *part*, the integer partition column ``partition_by``, and then by
    ``key``. Each partition directory holds ``parts_per_folder`` parts, which keeps file listing
    fast for large tables. The first write sets this layout. If two jobs write concurrently, the
    second to commit fails and leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        parts_per_folder: int = 256,
    ):
        self.spark, self.path = spark, str(path)
        self.version = self._newest_version()
        self._manifest = {"folders": [], "properties": {}}
        if self.exists:
            self._manifest = files.read_json(spark, self._manifest_path(self.version))
        self.key = self._manifest.get("key", list(key))
        self.partition_by = self._manifest.get("partition_by", partition_by)
        self.parts_per_folder = self._manifest.get("parts_per_folder", parts_per_folder)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        return self._manifest["properties"]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(self._manifest["schema"])

    @property
    def n_folders(self) -> int:
        """The number of data directories that a read has to merge."""
        return len(self._manifest["folders"])

    def read(
        self,
        version_column: str | None = None,
        parts: Sequence[int] | None = None,
        after_version: int = 0,
    ) -> DataFrame:
        """Return the current rows, optionally with the commit version that wrote each.

        ``parts`` and ``after_version`` filter the rows and prune the directories that are scanned.
        """
        version_columns = (
            [col("_version").alias(version_column)] if version_column else []
        )
        columns = [*self.schema.fieldNames(), *version_columns]
        folders = [
            folder
            for folder in self._manifest["folders"]
            if folder["version"] > after_version
        ]
        rows = self._read_folders(
            [folder for folder in folders if not folder["upsert"]]
        )
        if upsert_folders := [folder for folder in folders if folder["upsert"]]:
            rows = self._apply_upserts(rows, upsert_folders)
        if parts is not None:
            groups = {part // self.parts_per_folder for part in parts}
            rows = rows.where(
                col(_GROUP_COLUMN).isin(groups) & col(self.partition_by).isin([*parts])
            )
        return rows.select(columns)

    def truncate(self, schema: StructType, properties: Properties = None) -> None:
        """Remove all rows and reset the table's schema and properties."""
        self._publish(self._empty_manifest(schema), properties)

    def replace(self, rows: DataFrame, properties: Properties = None) -> None:
        """Atomically overwrite the table with the given rows and properties."""
        rows = self._complete(rows)
        self._commit(self._empty_manifest(rows.schema), rows, properties)

    def append(self, rows: DataFrame, properties: Properties = None) -> None:
        """Append rows, filling missing columns with null. Their keys must not already exist."""
        if self.exists:
            self._commit(self._manifest, self._conform(rows), properties)
        else:
            self.replace(rows, properties)

    def upsert(
        self,
        rows: DataFrame,
        properties: Properties = None,
        delete: Column | None = None,
    ) -> None:
        """Insert or update rows by key, and delete the keys of rows that match ``delete``.

        Uses merge-on-read: only the given rows are written, regardless of table size.
        """
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        if self.exists:
            changes = self._conform(rows, is_deleted.alias("_deleted"))
            self._commit(self._manifest, changes, properties, upsert=True)
        else:
            self.replace(rows.where(~is_deleted), properties)

    def note(self, properties: Properties) -> None:
        """Update properties in a metadata-only commit. This is a no-op if they are unchanged."""
        if any(
            self.properties.get(name) != value
            for name, value in (properties or {}).items()
        ):
            self._publish(self._manifest, properties)

    def compact(self) -> None:
        """Rewrite the table into one data directory, so that reads have nothing to merge."""
        sort_columns = [self.partition_by, *self.key] if self.partition_by else self.key
        rows = (
            self.read().repartitionByRange(*sort_columns)
            if sort_columns
            else self.read()
        )
        self.replace(rows, self.properties)

    def _complete(self, rows: DataFrame) -> DataFrame:
        """Subclass hook: add derived columns."""
        return rows

    def _layout_notes(self) -> dict[str, Any]:
        """Subclass hook: return the table properties that ``_complete`` depends on."""
        return {}

    def _conform(self, rows: DataFrame, *extra_columns: Column) -> DataFrame:
        missing_fields = (
            field for field in self.schema if field.name not in rows.columns
        )
        rows = rows.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        return self._complete(rows).select(*self.schema.fieldNames(), *extra_columns)

    def _empty_manifest(self, schema: StructType) -> dict:
        return {
            "schema": schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
            "parts_per_folder": self.parts_per_folder,
            "folders": [],
            "properties": self._layout_notes(),
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, as versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit(
        self,
        base_manifest: dict,
        rows: DataFrame,
        properties: Properties,
        upsert: bool = False,
    ) -> None:
        version, properties = self.version + 1, dict(properties or {})
        folder_name = f"write={version}-{uuid.uuid4().hex[:8]}"
        aggregates = [
            value.alias(key)
            for key, value in properties.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        sort_columns = self.key
        if aggregates:
            rows = rows.observe(observation, *aggregates)
        if self.partition_by:
            rows = rows.withColumn(
                _GROUP_COLUMN, floor_divide(self.partition_by, self.parts_per_folder)
            )
            sort_columns = [_GROUP_COLUMN, self.partition_by, *self.key]
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)
        rows.write.parquet(
            f"{self.path}/{folder_name}",
            partitionBy=self.partition_by and _GROUP_COLUMN,
        )
        folders = [
            *base_manifest["folders"],
            {"name": folder_name, "version": version, "upsert": upsert},
        ]
        self._publish(
            base_manifest | {"folders": folders},
            properties | (observation.get if aggregates else {}),
        )

    def _publish(self, base_manifest: dict, properties: Properties) -> None:
        manifest = base_manifest | {
            "properties": {**base_manifest["properties"], **(properties or {})}
        }
        files.publish_json(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version, self._manifest = self.version + 1, manifest

    def _read_folders(self, folders: list[dict]) -> DataFrame:
        schema = (
            self.schema.add("_deleted", "boolean")
            .add("write", "string")
            .add(_GROUP_COLUMN, "long")
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{folder['name']}" for folder in folders))
            .withColumn("_version", substring_index("write", "-", 1).cast("int"))
        )

    def _apply_upserts(self, rows: DataFrame, upsert_folders: list[dict]) -> DataFrame:
        changes = self._read_folders(upsert_folders)
        if len(upsert_folders) > 1:
            latest_change = max_by(struct(*changes.columns), "_version").alias("newest")
            changes = changes.groupBy(*self.key).agg(latest_change).select("newest.*")
        join_conditions = [
            col(f"old.{name}") == col(f"new.{name}") for name in self.key
        ]
        join_conditions.append(col("old._version") < col("new._version"))
        unchanged_rows = rows.alias("old").join(
            changes.alias("new"), join_conditions, "left_anti"
        )
        return unchanged_rows.unionByName(changes.where(~col("_deleted")))


def read_any_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, falling back to plain Parquet if there is no manifest."""
    table = StoredTable(spark, path)
    return table.read() if table.exists else spark.read.parquet(str(path))
