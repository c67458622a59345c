"""Select the first or latest rows per group without shuffling the whole group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from furlong.functions.racing import RUN_KEY, RUN_ORDER
from furlong.functions.rules import Columns, alias_columns
from furlong.operators.skew import Skew, repartition_by_keys
from furlong.session import shuffle_partitions

PARTITIONS_PER_SALT = 256


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group in the given sort order.

    Spark also applies the limit before the shuffle, so each input partition emits at most one row
    per group, regardless of the number of duplicates.
    """
    return _top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def deduplicate_runners(rows: DataFrame, skew: Skew, row_id: str) -> DataFrame:
    """Keep the row with the lowest ``row_id`` per race and horse, using tasks of bounded size.

    The output is partitioned by race unless ``race_id`` is skewed. If ``horse_slug`` is skewed too,
    one runner may have too many duplicates for a single task, so a salted deduplication runs first.
    """
    if not (skew.partitions and skew.splits("race_id")):
        return first_per_key(skew.gathered(rows, "race_id"), RUN_KEY, row_id)

    def deduplicate(candidates: DataFrame, *keys: str) -> DataFrame:
        return first_per_key(
            repartition_by_keys(candidates, skew.partitions, *keys), keys, row_id
        )

    if skew.splits("horse_slug"):
        is_hot = skew.is_hot("race_id") & skew.is_hot("horse_slug")
        salt = when(is_hot, pmod(xxhash64(row_id), lit(skew.finer.partitions)))
        rows = deduplicate(rows.withColumn("_salt", salt), *RUN_KEY, "_salt").drop(
            "_salt"
        )
    return deduplicate(rows, *RUN_KEY)


def latest_runs(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the latest ``limit`` runs of each group, numbered from 1 in a ``recency`` column.

    Each input partition emits at most ``limit`` rows per group. With enough partitions even that
    can overload one task, so a salted top-N pass runs first.
    """
    num_salts = math.ceil(shuffle_partitions(rows.sparkSession) / PARTITIONS_PER_SALT)
    if num_salts > 1:
        salted_df = rows.withColumn("_salt", pmod(xxhash64(*RUN_ORDER), lit(num_salts)))
        rows = _top_n_per_key(
            salted_df, [*keys, "_salt"], _latest_first_order(), limit, "recency"
        ).drop("_salt")
    return _top_n_per_key(rows, keys, _latest_first_order(), limit, "recency")


def is_recent_run(limit: int) -> Column:
    """Match the latest ``limit`` runs, for the ``recent`` aggregates of :func:`aggregate_runs`."""
    return col("recency") <= limit


def aggregate_runs(
    rows: DataFrame, skew: Skew, key: str, career: Columns, recent: Columns, limit: int
) -> DataFrame:
    """Return one row per non-null key, with aggregates over all its runs and over its latest runs.

    Each ``recent`` aggregate must use :func:`is_recent_run` to filter to at most ``limit`` runs.
    """
    rows = rows.filter(col(key).isNotNull())
    if skew.splits(key):
        recent_stats = (
            latest_runs(rows, [key], limit).groupBy(key).agg(*alias_columns(recent))
        )
        return (
            rows.groupBy(key).agg(*alias_columns(career)).join(recent_stats, key)
            if career
            else recent_stats
        )
    recency = F.row_number().over(
        Window.partitionBy(key).orderBy(*_latest_first_order())
    )
    return (
        rows.withColumn("recency", recency)
        .groupBy(key)
        .agg(*alias_columns(career | recent))
    )


def _latest_first_order() -> list[Column]:
    return [desc(name) for name in RUN_ORDER]


def _top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)
