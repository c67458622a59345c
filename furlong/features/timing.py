"""Timing features: speed figures, sectional times, mid-race margins and gate breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, min_by, when

from furlong.features.pace import with_timing
from furlong.functions.aggregates import Aggregates
from furlong.functions.arithmetic import fill_null, ratio
from furlong.functions.racing import HORSE_LOCATION_KEY, RUN_KEY, RUN_ORDER, placed
from furlong.functions.rules import Columns
from furlong.operators.field import with_race_aggregates, join_runner_aggregates
from furlong.operators.history import History, compute_run_features, with_history
from furlong.operators.skew import Skew
from furlong.sources.schemas import SECTIONALS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import RUNNER_NUMBER_KEY, margins, base_runs, runs

# A timing row with a finish position above this means the horse was eased out of the race.
LAST_TIMED_FINISH = 20

MIN_BENCHMARK_TIMES = 10

# Typical values, subtracted before computing a standard deviation for numerical stability.
TYPICAL_METRES_PER_SECOND = 16.5
TYPICAL_400M_SECONDS = 24

# Inputs to the speed, pace and style features, after joining timing rows and finish times.
TIMED_RUN_COLUMNS = (
    *RUN_ORDER,
    *("result_id", "location", "race_distance", "total_runners", "final_position"),
    *("position_800m", "position_400m", "raw_time_seconds", "timed_finish_position"),
    *("timed_position_200m", "timed_position_400m", "timed_position_800m"),
    *("timed_sectional_400m", "timed_sectional_800m", "timed_cumulative_800m"),
)


def with_finish_time(df: DataFrame, tables: RacingTables) -> DataFrame:
    """Add ``raw_time_seconds`` by joining sectionals on race and exact horse name.

    Duplicate names within a race resolve to the lowest saddlecloth number.
    """
    finish_times = (
        tables.read(SECTIONALS)
        .filter(col("finish_time").isNotNull())
        .groupBy("race_id", "horse_name")
        .agg(min_by("finish_time", "horse_number").alias("raw_time_seconds"))
    )
    return join_runner_aggregates(
        df, tables.skew, finish_times, ["race_id", "horse_name"]
    )


def with_margins(df: DataFrame, tables: RacingTables) -> DataFrame:
    """Add the lengths behind the leader with 400 and 800 m to go."""
    return join_runner_aggregates(df, tables.skew, margins(tables), RUNNER_NUMBER_KEY)


def is_timed() -> Column:
    """Return whether the run has a timing row showing that the horse was not eased out."""
    return col("timed_finish_position") <= LAST_TIMED_FINISH


def with_field_pace(df: DataFrame, skew: Skew) -> DataFrame:
    """Add ``field_first_400m``, the mean time of the race's timed runs over the first 400 m."""
    first_400m = when(is_timed(), col("timed_sectional_400m"))
    return with_race_aggregates(df, skew, {"field_first_400m": avg(first_400m)})


def speed_figure(time: Column, mean: Column, stddev: Column) -> Column:
    """Score a time as 100 at the benchmark mean, plus 10 per standard deviation faster."""
    return 100 - ratio(time - mean, stddev) * 10


def figure_of_this_run(history: History) -> Columns:
    """Compute the run's speed figure against placegetters in prior races at the same distance."""
    prior = history.of("race_distance")
    finish_time = col("raw_time_seconds")
    par_time = floor(fill_null("race_distance", 0) / TYPICAL_METRES_PER_SECOND)
    # Times are whole milliseconds, so converting to that unit keeps the sums exact.
    over_par_ms = when(finish_time > 0, F.round((finish_time - par_time) * 1000, 6))
    benchmark = when(placed(), over_par_ms)
    has_enough_samples = prior.count(benchmark.isNotNull()) >= MIN_BENCHMARK_TIMES
    figure = speed_figure(over_par_ms, prior.mean(benchmark), prior.stddev(benchmark))
    return {"speed_figure": when(has_enough_samples, figure)}


def prior_speed_figures(history: History) -> Columns:
    """Compute the mean and maximum of the horse's prior speed figures at the same location."""
    prior = history.of(*HORSE_LOCATION_KEY)
    figure = col("speed_figure")
    return {
        "avg_speed_figure": prior.mean(figure),
        "best_speed_figure": prior.max(figure),
    }


def sectional_profile(aggs: Aggregates, condition: Column) -> Columns:
    """Aggregate a horse's sectionals for the first 800 m over rows matching ``condition``."""
    first = col("timed_sectional_400m")
    second = col("timed_sectional_800m")

    def filtered_mean(value: Column) -> Column:
        return aggs.mean(when(condition, value))

    return {
        "avg_pos_200m": filtered_mean(col("timed_position_200m")),
        "avg_sectional_400m": filtered_mean(first),
        "avg_sectional_800m": filtered_mean(second),
        "avg_cumulative_800m": filtered_mean(col("timed_cumulative_800m")),
        "sectional_time_consistency": aggs.stddev(
            when(condition, first - TYPICAL_400M_SECONDS)
        ),
        "early_vs_mid_pace_change": filtered_mean(second - first),
        "historical_speed_vs_field": filtered_mean(col("field_first_400m") - first),
    }


def sectional_times(history: History) -> Columns:
    """Compute the horse's sectional profile from prior runs timed past 800 m, at any location."""
    return sectional_profile(history.of("horse_slug"), _timed_past_800m())


def margins_and_break(history: History) -> Columns:
    """Compute the horse's historical margin, deceleration and gate break features."""
    prior = history.of("horse_slug")
    first = col("timed_sectional_400m")
    second = col("timed_sectional_800m")
    first_call = coalesce("timed_position_200m", "timed_position_400m")
    # Normalised position: 0 for the first horse out of the gates and 1 for the last.
    gate_break = when(is_timed(), ratio(first_call - 1, col("total_runners") - 1))

    def timed_mean(value: Column) -> Column:
        return prior.mean(when(is_timed(), value))

    return {
        "hist_margin_400m_avg": timed_mean(col("margin_400m")),
        "hist_margin_800m_avg": timed_mean(col("margin_800m")),
        "hist_margin_gain_800_to_400": timed_mean(
            col("margin_800m") - col("margin_400m")
        ),
        "hist_deceleration_ratio": timed_mean(ratio(second, when(first > 0, first))),
        "hist_break_bias": prior.mean(gate_break),
        "hist_break_consistency": prior.stddev(gate_break),
    }


def speed_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each timed run's point-in-time speed figure and the horse's prior figures.

    The prior figures are null for runs that have no figure of their own to compare against.
    """
    tables = FolderTables(spark, folder)
    timed_df = with_finish_time(runs(tables), tables).filter(
        col("raw_time_seconds") > 0
    )
    input_cols = (
        "result_id",
        "location",
        "race_distance",
        "final_position",
        "raw_time_seconds",
    )
    timed_df = ScratchFolder(spark, "timed-runs").stage(
        timed_df.select(*RUN_ORDER, *input_cols)
    )
    rated_df = with_history(timed_df, tables.skew, figure_of_this_run)

    def mask_prior_figures(history: History) -> Columns:
        has_figure = col("speed_figure").isNotNull()
        return {
            name: when(has_figure, value)
            for name, value in prior_speed_figures(history).items()
        }

    keep_cols = [*RUN_KEY, "raw_time_seconds", "speed_figure"]
    return compute_run_features(
        rated_df, tables.skew, mask_prior_figures, keep=keep_cols
    )


def sectional_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the horse's historical sectional features for each run timed past 800 m."""
    tables = FolderTables(spark, folder)
    timed_df = with_field_pace(
        with_timing(base_runs(tables), tables).filter(is_timed()), tables.skew
    )
    return compute_run_features(
        timed_df.filter(_timed_past_800m()), tables.skew, sectional_times
    )


def margin_and_break_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the horse's historical mid-race margin and gate break features for each timed run."""
    tables = FolderTables(spark, folder)
    timed_df = with_timing(base_runs(tables), tables).filter(is_timed())
    return compute_run_features(
        with_margins(timed_df, tables), tables.skew, margins_and_break
    )


def _timed_past_800m() -> Column:
    return is_timed() & col("timed_position_800m").isNotNull()
