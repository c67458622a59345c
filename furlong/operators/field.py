"""Per-race aggregates and rankings for comparing a runner with the rest of its field."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from furlong.functions.rules import Columns, alias_columns
from furlong.operators.skew import Skew, prepare_for_skew_join
from furlong.sources.scratch import ScratchFolder


def with_race_aggregates(df: DataFrame, skew: Skew, aggregates: Columns) -> DataFrame:
    """Add race-level aggregates to every row.

    Uses a window to avoid a second pass. If any race is too large for one task, the aggregates
    are computed separately and added with a salted join.
    """
    if skew.splits("race_id"):
        return skew.join(
            df, df.groupBy("race_id").agg(*alias_columns(aggregates)), "race_id"
        )
    race_window = Window.partitionBy("race_id")
    return df.withColumns(
        {name: expr.over(race_window) for name, expr in aggregates.items()}
    )


def join_runner_aggregates(
    df: DataFrame, skew: Skew, agg_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregate with one row per race and runner.

    Unless ``race_id`` is skewed, the aggregate is repartitioned by race to match the usual
    partitioning of the runs.
    """
    agg_df = (
        prepare_for_skew_join(agg_df)
        if skew.splits("race_id")
        else skew.gathered(agg_df, "race_id")
    )
    return df.join(agg_df, list(join_keys), "left")


def with_field_size(df: DataFrame, skew: Skew) -> DataFrame:
    """Add ``total_runners``, the number of rows in the row's race."""
    return with_race_aggregates(df, skew, {"total_runners": count("*")})


def with_preceding_row_counts(
    df: DataFrame, skew: Skew, sort_orders: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """For each named sort order, count the rows in the race that sort strictly before each row.

    A sort order is a numeric column followed by any tie-breakers, all ascending and non-null.
    """
    if not skew.splits("race_id"):
        race_window = Window.partitionBy("race_id")
        ranks = {
            name: F.rank().over(race_window.orderBy(*order))
            for name, order in sort_orders.items()
        }
        return df.withColumns(
            {name: rank.cast("bigint") - 1 for name, rank in ranks.items()}
        )

    # Each sort order scans the input two more times, so materialise it to avoid recomputation.
    result = df = ScratchFolder(df.sparkSession, "ranks").stage(df)
    for name, order in sort_orders.items():
        result = result.withColumn("_value", _sort_key(order))
        preceding_counts = prepare_for_skew_join(_count_preceding_rows(df, order, name))
        result = result.join(preceding_counts, ["race_id", "_value"], "left")
    return result.drop("_value")


def _sort_key(order: Sequence[Column]) -> Column:
    return struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(order))
    )


def _count_preceding_rows(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Rank a skewed race in two stages: by integer bucket, then by distinct value in the bucket."""
    value_counts = df.groupBy("race_id", _sort_key(order).alias("_value")).count()
    value_counts = value_counts.withColumn("_band", floor("_value.part_0"))
    bucket_window = Window.partitionBy("race_id").orderBy("_band")
    value_window = Window.partitionBy("race_id", "_band").orderBy("_value")
    bucket_offsets = (
        value_counts.groupBy("race_id", "_band")
        .agg(F.sum("count").alias("size"))
        .withColumn("offset", F.sum("size").over(bucket_window) - col("size"))
    )
    preceding_count = col("offset") + F.sum("count").over(value_window) - col("count")
    return value_counts.join(bucket_offsets, ["race_id", "_band"]).select(
        "race_id", "_value", preceding_count.alias(output_col)
    )
