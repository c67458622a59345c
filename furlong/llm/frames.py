"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

from furlong.session import shuffle_partitions
from furlong.sources.scratch import ScratchFolder

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"

PARTITIONS_PER_NARROW_FILE = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def reduce_output_partitions(rows: DataFrame) -> DataFrame:
    """Reduce the partition count of a DataFrame that is much smaller than the corpus.

    Shuffle partitions are sized for full texts. Writing and reopening one small file per task
    would cost more than computing the rows.
    """
    spark = rows.sparkSession
    num_partitions = shuffle_partitions(spark)
    num_files = max(
        num_partitions // PARTITIONS_PER_NARROW_FILE,
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_files) if num_files < num_partitions else rows


def stage_narrow(scratch: ScratchFolder, rows: DataFrame) -> DataFrame:
    """Stage a DataFrame that is much smaller than the corpus, limiting the number of files."""
    return scratch.stage(reduce_output_partitions(rows))


def row_key(*extra_cols: Column) -> list[Column]:
    """Return two non-null key columns that identify documents even with null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("row_id"),
        xxhash64(doc_id, "text", *extra_cols).alias("row_hash"),
    ]


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with internal columns."""
    return struct("*").alias("row")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining narrow per-document results back to the documents.

    The results grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    """
    return df.hint("shuffle_hash")


def exclude_rows(
    docs: DataFrame, excluded: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on :func:`row_key`, preserving all columns."""
    keyed = docs.select(*row_key(*extra_cols), row_struct())
    return keyed.join(
        hint_shuffle_hash(excluded.select(ROW_KEY)), ROW_KEY, "left_anti"
    ).select("row.*")


def clean_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 sequences replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table, salting the join key with a hash of ``salt_by`` to reduce skew.

    Lookup rows are replicated only for the salts their key uses, so rare keys cost nothing extra.
    """
    num_salts = lit(4 * shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), num_salts))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def array_literal(value: object, data_type: str) -> Column:
    """Encode a large array as a single literal to avoid one expression node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for each element in a lambda that references it.
    """
    return transform(array(value), lambda x: func(x))[0]
