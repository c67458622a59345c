"""All-time track and distance benchmarks for historical analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, when

from furlong.features.timing import MIN_BENCHMARK_TIMES, speed_figure, with_finish_time
from furlong.functions.aggregates import GROUP
from furlong.functions.arithmetic import fill_null, ratio
from furlong.functions.racing import RUN_KEY, placed, won
from furlong.sources.tables import FolderTables
from furlong.sources.views import base_runs, runs


def track_barrier_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each track's inner, middle and outer barrier win rates with the mean of the three."""
    barrier_stats_df = (
        runs(FolderTables(spark, folder))
        .filter(col("barrier").isNotNull())
        .groupBy("track_name", "barrier_position")
        .agg(
            count("*").alias("starts"),
            count_if(won()).alias("wins"),
            GROUP.rate(won()).alias("win_rate"),
        )
    )
    win_rate = col("win_rate")
    track_avg_rate = col("track_avg_rate")
    barrier_stats_df = barrier_stats_df.withColumn(
        "track_avg_rate", avg(win_rate).over(Window.partitionBy("track_name"))
    )
    return barrier_stats_df.withColumns(
        {
            "barrier_advantage": win_rate - track_avg_rate,
            "barrier_effectiveness": ratio(win_rate, track_avg_rate, default=1),
        }
    )


def benchmark_speed_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each timed run's speed figure against all placegetters at its distance.

    Using an all-time benchmark makes the figures comparable across eras.
    """
    tables = FolderTables(spark, folder)
    finish_time = col("raw_time_seconds")
    timed_runs_df = with_finish_time(base_runs(tables), tables).filter(finish_time > 0)
    benchmarks_df = (
        timed_runs_df.filter(placed())
        .groupBy("race_distance")
        .agg(
            count("*").alias("times"),
            avg(finish_time).alias("mean"),
            when(
                F.min(finish_time) < F.max(finish_time), stddev_samp(finish_time)
            ).alias("deviation"),
        )
    )
    figure = speed_figure(finish_time, col("mean"), col("deviation"))
    return tables.skew.join(timed_runs_df, benchmarks_df, "race_distance").select(
        *RUN_KEY,
        finish_time,
        fill_null("times", 0).alias("benchmark_runs"),
        when(col("times") > MIN_BENCHMARK_TIMES, figure).alias("speed_figure"),
    )
