"""A versioned store of Parquet tables with atomic commits.

Data files are immutable. A job writes a new table version to its own directory and then commits
a small, sequentially numbered catalog file that maps each table name to its data directories.
Readers always see a consistent catalog snapshot, and a job that fails before committing leaves
the tables unchanged. Swaps, backups and rollbacks are metadata-only operations.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from furlong.operators.latest import first_per_key
from furlong.operators.merge import upsert
from furlong.sources import files
from furlong.sources.buckets import BucketSpec
from furlong.sources.scratch import ScratchFolder

COMMIT_ATTEMPTS = 10
MAX_PATCHES = 8
PATCH_SHARE_FOR_REWRITE = 0.25

PARTITION_COLUMN = "partition"


class MissingTableError(LookupError):
    """Raised when a required table or column is missing."""


class IncompleteLoadError(RuntimeError):
    """Raised when a copied table's row count does not match its source."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories and its schema as JSON.

    If ``key`` is set, directories after the first are patches that are upserted on read.
    ``buckets`` is the bucketing spec of a version that has a single directory.
    """

    parts: tuple[str, ...]
    schema: str
    key: tuple[str, ...] = ()
    buckets: BucketSpec | None = None


class TableStore:
    """Named tables and metadata under one root directory. Supports one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, files.UniquePath] = {}
        self._guard = threading.RLock()
        self._catalog: dict[str, dict] = {"tables": {}, "notes": {}}
        file_names = files.list_names(spark, f"{self.root}/catalog")
        commit_ids = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self._next_commit = max(commit_ids, default=0)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the shared checkpoint directory, for running a job on a copy."""
        return cls(spark, ScratchFolder(spark, label).path)

    def __contains__(self, name: str) -> bool:
        return name in self._current()["tables"]

    def names(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(self._current()["tables"])

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed alongside the tables, such as a cutoff."""
        return self._current()["notes"].get(name, default)

    def version(self, name: str) -> TableVersion:
        """Return the current version of a table."""
        entry = self._current()["tables"].get(name)
        if entry is None:
            raise MissingTableError(f"{self.root} has no table {name}")
        buckets = entry.get("buckets") and BucketSpec(*entry["buckets"])
        return TableVersion(
            tuple(entry["parts"]), entry["schema"], tuple(entry["key"]), buckets
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self.load(self.version(name))

    def read_or(self, name: str, fallback: DataFrame) -> DataFrame:
        """Read a table's current snapshot, or return ``fallback`` if the table does not exist."""
        return self.read(name) if name in self else fallback

    def load(
        self, version: TableVersion, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a committed or uncommitted version, optionally pruned to the given partitions."""
        if not version.key or len(version.parts) == 1:
            return self._scan(version, version.parts, partitions)
        base_df = self._scan(version, version.parts[:1], partitions)
        return upsert(base_df, self._patches(version, partitions), version.key)

    def stored_bytes(self, version: TableVersion) -> int:
        """Return the total size of a version's files in bytes."""
        return sum(
            files.stored_bytes(self.spark, self.path_of(part)) for part in version.parts
        )

    def path_of(self, part: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.root}/data/{part}"

    def new_folder(self, label: str) -> files.UniquePath:
        """Allocate a unique data directory."""
        folder = files.UniquePath(self.spark, f"{self.root}/data", label)
        self._made[folder.name] = folder
        return folder

    def write(
        self, name: str, rows: DataFrame, partition_expr: Column | None = None
    ) -> TableVersion:
        """Write a full new version of a table without committing it.

        If given, ``partition_expr`` is an integer expression used to partition the output.
        """
        folder = self.new_folder(name)
        if partition_expr is None:
            rows.write.parquet(folder.path)
        else:
            rebalanced_df = rows.withColumn(PARTITION_COLUMN, partition_expr).hint(
                "rebalance", PARTITION_COLUMN
            )
            rebalanced_df.write.partitionBy(PARTITION_COLUMN).parquet(folder.path)
        return TableVersion((folder.name,), rows.schema.json())

    def write_bucketed(
        self, name: str, rows: DataFrame, buckets: BucketSpec
    ) -> TableVersion:
        """Like :meth:`write`, but bucketed, for a table read by bucket key and never appended to."""
        folder = self.new_folder(name)
        buckets.write(rows, folder.path)
        return TableVersion((folder.name,), rows.schema.json(), buckets=buckets)

    def appended(self, name: str, increment: TableVersion) -> TableVersion:
        """Return an uncommitted version of the table with ``increment`` appended."""
        existing_parts = self.version(name).parts if name in self else ()
        return replace(increment, parts=existing_parts + increment.parts)

    def patched(
        self,
        name: str,
        patch: TableVersion,
        key: Sequence[str],
        partition_expr: Column | None = None,
    ) -> TableVersion:
        """Return an uncommitted version of the table with ``patch`` upserted.

        Patches are merged on read, so write cost scales with the patch rather than the table.
        Above ``MAX_PATCHES`` they are compacted into one patch, or into the base table once they
        reach ``PATCH_SHARE_FOR_REWRITE`` of the total size.
        """
        version = replace(self.appended(name, patch), key=tuple(key))
        base_parts = version.parts[:1]
        patch_parts = version.parts[1:]
        if len(patch_parts) <= MAX_PATCHES:
            return version
        patch_bytes = self.stored_bytes(replace(version, parts=patch_parts))
        if patch_bytes < self.stored_bytes(version) * PATCH_SHARE_FOR_REWRITE:
            compacted = self.write(name, self._patches(version), partition_expr)
            return replace(version, parts=base_parts + compacted.parts)
        return replace(
            version, parts=self.write(name, self.load(version), partition_expr).parts
        )

    def commit(
        self,
        tables: Mapping[str, TableVersion | None],
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit table versions and metadata. A value of None removes the entry."""
        entries = {
            name: version and asdict(version) for name, version in tables.items()
        }
        with self._guard:
            for _ in range(COMMIT_ATTEMPTS):
                current = self._current()
                catalog = {
                    "tables": _drop_none_values(current["tables"] | entries),
                    "notes": _drop_none_values(current["notes"] | dict(metadata or {})),
                }
                catalog_json = json.dumps(catalog, indent=1)
                # If a concurrent job claimed this commit id first, retry on top of its commit.
                with suppress(FileExistsError):
                    files.publish_text(
                        self.spark,
                        f"{self.root}/catalog",
                        self._next_file(),
                        catalog_json,
                    )
                    return
        raise OSError(f"could not commit to {self.root}")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, commit it and return the stored data."""
        version = self.write(name, rows)
        self.commit({name: version})
        return self.load(version)

    def unreferenced(self) -> list[str]:
        """List data directories that the catalog does not reference, for an operator to expire."""
        referenced_parts = self._used_parts()
        parts = files.list_names(self.spark, f"{self.root}/data")
        return [self.path_of(part) for part in parts if part not in referenced_parts]

    def release(self, version: TableVersion) -> None:
        """Delete a version's unreferenced directories if this instance wrote them.

        Files from other runs are never deleted, because another reader may still be using them.
        """
        for part in set(version.parts) - self._used_parts():
            if part in self._made:
                self._made.pop(part).remove()

    def _used_parts(self) -> set[str]:
        catalog = self._current()
        metadata_refs = {
            value for value in catalog["notes"].values() if isinstance(value, str)
        }
        return metadata_refs.union(
            *(entry["parts"] for entry in catalog["tables"].values())
        )

    def _next_file(self) -> str:
        return f"{self._next_commit:010d}.json"

    def _current(self) -> dict[str, dict]:
        with self._guard:
            while files.exists(
                self.spark, path := f"{self.root}/catalog/{self._next_file()}"
            ):
                self._catalog = json.loads(files.read_text(self.spark, path))
                self._next_commit += 1
            return self._catalog

    def _scan(
        self,
        version: TableVersion,
        parts: Sequence[str],
        partitions: Collection[int] | None,
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(version.schema))
        if version.buckets and len(version.parts) == 1:
            return version.buckets.read(self.spark, self.path_of(parts[0]), schema)
        internal_columns = (
            [] if PARTITION_COLUMN in schema.names else [PARTITION_COLUMN]
        )
        if partitions is not None:
            # Declare the column explicitly: an empty part has no directories for partition discovery.
            schema = schema.add(PARTITION_COLUMN, "long")
        scans = [
            self.spark.read.schema(schema).parquet(self.path_of(part)) for part in parts
        ]
        if partitions is not None:
            scans = [df.filter(_partition_filter(partitions)) for df in scans]
        return reduce(DataFrame.union, (df.drop(*internal_columns) for df in scans))

    def _patches(
        self, version: TableVersion, partitions: Collection[int] | None = None
    ) -> DataFrame:
        patch_dfs = (
            self._scan(version, [part], partitions).withColumn(
                "_patch", lit(patch_index)
            )
            for patch_index, part in enumerate(version.parts[1:])
        )
        combined_df = reduce(DataFrame.unionByName, patch_dfs)
        return first_per_key(combined_df, version.key, desc("_patch")).drop("_patch")


def _partition_filter(partitions: Collection[int]) -> Column:
    """Build a partition predicate. Contiguous ranges can be huge, so they use a bounds check."""
    partition_col = col(PARTITION_COLUMN)
    if isinstance(partitions, range) and partitions.step == 1:
        return (partition_col >= partitions.start) & (partition_col < partitions.stop)
    return partition_col.isin(list(partitions)) | (
        partition_col.isNull() & lit(None in partitions)
    )


def _drop_none_values(entries: Mapping[str, Any]) -> dict[str, Any]:
    return {name: entry for name, entry in entries.items() if entry is not None}
