"""Read source tables from a database and load output tables into one over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from furlong.sources.schemas import RACES, SCHEMAS

JDBC_BATCH_SIZE = 30_000

# Candidate partition columns for parallel reads, in order of preference.
PARTITION_COLUMNS = ("id", "race_id", "meeting_id")


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. Its driver JAR must be on Spark's classpath.

    The URL may contain credentials, so it is excluded from ``repr``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        """Read a raw table, in parallel by key range if it has a partition column."""
        reader = self.spark.read.option("fetchsize", JDBC_BATCH_SIZE)
        partition_column = next(
            (name for name in PARTITION_COLUMNS if name in SCHEMAS[table]), None
        )
        if partition_column is None:
            return reader.jdbc(self.url, table)
        if partition_column == "race_id":
            return reader.jdbc(self.url, table, predicates=self._race_ranges())
        bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}) bounds"
        min_key, max_key = self.spark.read.jdbc(self.url, bounds_query).first()
        return reader.jdbc(
            self.url,
            table,
            partition_column,
            min_key or 0,
            (max_key or 0) + 1,
            self.connections,
        )

    def load(self, df: DataFrame, table: str) -> None:
        """Write a DataFrame to a new table, failing if the table already exists.

        Parallel connections cannot share a transaction, so a live table is never written in place:
        load a staging table, then rename it in the database.
        """
        options = {"batchsize": JDBC_BATCH_SIZE, "numPartitions": self.connections}
        df.write.options(**options).jdbc(self.url, table, mode="errorifexists")

    def _race_ranges(self) -> list[str]:
        """Build predicates that split the string ``race_id`` into ranges with equal race counts."""
        ntile_select = (
            f"SELECT race_id, ntile({self.connections}) OVER (ORDER BY race_id) AS tile"
        )
        query = f"(SELECT tile, min(race_id) AS low FROM ({ntile_select} FROM {RACES}) t GROUP BY tile) s"
        boundaries = [
            bound
            for _, bound in sorted(self.spark.read.jdbc(self.url, query).collect())[1:]
        ]
        quoted_boundaries = [
            "'" + bound.replace("'", "''") + "'" for bound in boundaries
        ]
        lower_predicates = [
            "1 = 1",
            *(f"race_id >= {literal}" for literal in quoted_boundaries),
        ]
        upper_predicates = [
            *(
                f"(race_id < {literal} OR race_id IS NULL)"
                for literal in quoted_boundaries
            ),
            "1 = 1",
        ]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]
