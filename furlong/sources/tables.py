"""Readers for the raw racing tables, stored in a plain directory or in the data lake."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from furlong.operators.skew import Skew
from furlong.sources import files
from furlong.sources.schemas import RACES, RESULTS, SCHEMAS, declared_schema
from furlong.sources.store import MissingTableError, TableStore

MAX_BROADCAST_BYTES = 4 * 1024 * 1024


class RacingTables(ABC):
    """The raw tables for one job run. Skew profiles are cached for the lifetime of the instance."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._skews: dict[str, Skew] = {}

    @abstractmethod
    def __contains__(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with exactly its declared schema."""

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that copy or profile it."""

    @abstractmethod
    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, adding a broadcast hint if it is small enough on disk."""
        df = self.read(name)
        return broadcast(df) if self.stored_bytes(name) <= MAX_BROADCAST_BYTES else df

    def require(self, *names: str) -> None:
        """Raise if a table or column is missing. A missing column would otherwise read as null."""
        for name in names:
            if name not in self:
                raise MissingTableError(f"required table {name} is missing")
            missing = sorted(set(SCHEMAS[name]) - set(self.as_stored(name).columns))
            if missing:
                raise MissingTableError(
                    f"table {name} lacks the columns {', '.join(missing)}"
                )

    def skew_of(self, name: str) -> Skew:
        """Return the skew profile of a table."""
        if name not in self._skews:
            self._skews[name] = Skew(
                self.read(name), self.read(RACES), self.stored_bytes(name)
            )
        return self._skews[name]

    @property
    def skew(self) -> Skew:
        """The skew profile of the results table, which also applies to data derived from it."""
        return self.skew_of(RESULTS)


class FolderTables(RacingTables):
    """Tables stored in one directory as ``<name>.parquet``, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(declared_schema(name)).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stored_bytes(self, name: str) -> int:
        return files.stored_bytes(self.spark, self.path(name))


class LakeTables(RacingTables):
    """Tables ingested into a store. Columns widened to double during ingestion are cast back.

    Tables missing from the store fall back to ``source``, if given. Downstream jobs therefore see
    the tables that upstream jobs rewrote, without having to copy the unchanged ones.
    """

    def __init__(self, lake: TableStore, source: RacingTables | None = None) -> None:
        super().__init__(lake.spark)
        self._lake = lake
        self._source = source

    def __contains__(self, name: str) -> bool:
        return name in self._source if self._is_elsewhere(name) else name in self._lake

    def read(self, name: str) -> DataFrame:
        df = self.as_stored(name)
        stored_types = dict(df.dtypes)
        fields = SCHEMAS[name].items()
        return df.select(
            *(
                _cast_to_declared_type(column, stored_types.get(column), dtype)
                for column, dtype in fields
            )
        )

    def as_stored(self, name: str) -> DataFrame:
        return (
            self._source.as_stored(name)
            if self._is_elsewhere(name)
            else self._lake.read(name)
        )

    def stored_bytes(self, name: str) -> int:
        if self._is_elsewhere(name):
            return self._source.stored_bytes(name)
        return self._lake.stored_bytes(self._lake.version(name))

    def _is_elsewhere(self, name: str) -> bool:
        return self._source is not None and name not in self._lake


def read_working_table(tables: RacingTables, store: TableStore, name: str) -> DataFrame:
    """Read the table a job should modify from the store, falling back to the source."""
    return store.read(name) if name in store else tables.as_stored(name)


def _cast_to_declared_type(
    name: str, stored_type: str | None, declared_type: str
) -> Column:
    value = col(name) if stored_type else lit(None)
    if stored_type == "double" and declared_type == "string":
        int_value = value.try_cast("bigint")
        value = when(int_value == value, int_value.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast(declared_type).alias(name)
