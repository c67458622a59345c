"""Data lake inventory reports: table sizes, column completeness and row previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, substring

from furlong.functions.arithmetic import percentage
from furlong.operators.profile import non_null_counts, stack
from furlong.sources.schemas import RACES, RESULTS, SCHEMAS, SECTIONALS, TRAINING
from furlong.sources.tables import FolderTables, RacingTables

PREVIEW_ROWS = 100
PREVIEW_CHARACTERS = 50
PREVIEWED_RESULT_COLUMNS = (
    "id",
    "race_id",
    "horse_name",
    "jockey",
    "trainer",
    "finish_status",
    "position",
    "win_odds",
)


def compute_table_sizes(tables: RacingTables, table_names: Iterable[str]) -> DataFrame:
    """Return each table's row and column counts, plus a ``total`` row with their sums."""

    def compute_size(name: str) -> DataFrame:
        df = tables.as_stored(name)
        return df.agg(
            lit(name).alias("name"),
            count("*").alias("rows"),
            lit(len(df.columns)).alias("columns"),
        )

    rollup_df = (
        stack(map(compute_size, table_names)).rollup("name").sum("rows", "columns")
    )
    return rollup_df.select(
        coalesce("name", lit("total")).alias("table_name"),
        col("sum(rows)").alias("row_count"),
        col("sum(columns)").cast("int").alias("column_count"),
    )


def compute_completeness(tables: RacingTables, table_names: Iterable[str]) -> DataFrame:
    """Return the non-null count and percentage for every column of each table."""
    return stack(
        non_null_counts(tables.as_stored(name)).select(
            lit(name).alias("table_name"),
            "column_name",
            "total_rows",
            col("non_null").alias("populated"),
            percentage(col("non_null"), col("total_rows"), 2).alias("pct"),
        )
        for name in table_names
    )


def preview(df: DataFrame) -> DataFrame:
    """Return the first rows by the first column, with truncated strings and the total row count."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    truncated_columns = {
        name: substring(name, 1, PREVIEW_CHARACTERS) for name in string_columns
    }
    head_df = df.orderBy(df.columns[0]).limit(PREVIEW_ROWS)
    return head_df.withColumns(
        truncated_columns | {"total_rows": lit(df.count()).cast("bigint")}
    )


def lake_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size of every raw table to help detect incomplete loads."""
    return compute_table_sizes(FolderTables(spark, folder), SCHEMAS)


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report column completeness for the training table and its main sources.

    A drop indicates a broken scraper.
    """
    return compute_completeness(
        FolderTables(spark, folder), (TRAINING, RESULTS, RACES, SECTIONALS)
    )


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first 100 rows of the raw results table."""
    return preview(
        FolderTables(spark, folder).read(RESULTS).select(*PREVIEWED_RESULT_COLUMNS)
    )
