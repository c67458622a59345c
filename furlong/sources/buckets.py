"""Bucketed Parquet storage that lets joins and window functions avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from furlong.sources.files import qualify_path


class BucketSpec(NamedTuple):
    """The bucketing column and the number of buckets."""

    key: str
    number: int

    def write(
        self, rows: DataFrame, path: str, *sort_columns: str, passes: int = 1, **options
    ) -> None:
        """Write to a new folder, sorting each bucket by the key and then by ``sort_columns``.

        With multiple ``passes``, each one rescans the input and shuffles only a subset of buckets.
        """
        spark = rows.sparkSession
        assigned_pass = pmod(F.hash(self.key), self.number) % passes
        options["path"] = qualify_path(spark, path)
        with _temporary_table_name(spark) as table_name:
            for pass_index in range(passes):
                batch_df = (
                    rows.filter(assigned_pass == pass_index) if passes > 1 else rows
                )
                writer = batch_df.repartition(self.number, self.key).write
                writer = writer.bucketBy(self.number, self.key).sortBy(
                    self.key, *sort_columns
                )
                writer.saveAsTable(table_name, "parquet", "append", **options)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with this bucket spec."""
        with _temporary_table_name(spark) as table_name:
            location = (
                qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
            )
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {self.number} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table, but a resolved DataFrame stays usable after the drop.
    """
    table_name = f"furlong_stage_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
