"""Post-race metrics for each run. They leak the outcome, so never use them to predict that race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from furlong.features.pace import with_timed_calls
from furlong.features.style import usual_style
from furlong.features.timing import (
    TIMED_RUN_COLUMNS,
    figure_of_this_run,
    with_finish_time,
)
from furlong.functions.arithmetic import ratio
from furlong.functions.racing import RUN_KEY, null_if_placeholder
from furlong.functions.rules import Columns, points_if, alias_columns
from furlong.operators.history import with_history
from furlong.session import subset_key_joins
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables
from furlong.sources.views import runs


def in_race_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's sectional positions, times and ratings, with its expected closing power.

    These columns are excluded from the training table. Checkpoints are measured from the start
    and are only used if the timing feed recorded the horse's finish. A positive change means
    positions gained: ``position_change_800_400`` between the first two checkpoints, and
    ``best_late_improvement`` over the last 800 m. Unrecorded values are null.
    """
    tables = FolderTables(spark, folder)
    df = with_finish_time(with_timed_calls(runs(tables), tables), tables)
    # Both feed joins reuse the race partitioning. Stage the result, as speed figures read it twice.
    with subset_key_joins(spark):
        df = ScratchFolder(spark, "timed-runs", compact=True).stage(
            df.select(*TIMED_RUN_COLUMNS)
        )
    df = with_history(df, tables.skew, figure_of_this_run, usual_style)
    return df.select(*RUN_KEY, *alias_columns(_review_columns()))


def _review_columns() -> Columns:
    final_position = col("final_position")
    position_400m = null_if_placeholder(_timing_column("position_400m"))
    position_800m = null_if_placeholder(_timing_column("position_800m"))
    closing_power = (
        col("closing_ability_score") * 0.5
        + col("sustained_run_score") * 0.3
        + points_if(col("running_style").isin("off_pace", "closer"), 0.2)
    )
    return {
        "sectional_position_200m": null_if_placeholder(_timing_column("position_200m")),
        "sectional_position_400m": position_400m,
        "sectional_position_800m": position_800m,
        "position_at_end": null_if_placeholder(_timing_column("finish_position")),
        "sectional_400m": _timing_column("sectional_400m"),
        "sectional_800m": _timing_column("sectional_800m"),
        "position_change_800_400": position_400m - position_800m,
        "position_change_400_finish": position_400m - final_position,
        "best_late_improvement": null_if_placeholder(col("position_800m"))
        - final_position,
        "early_speed_rating": _position_percentile(position_800m),
        "finish_speed_rating": _position_percentile(final_position),
        "speed_rating": col("speed_figure"),
        "closing_power_score": closing_power,
    }


def _timing_column(name: str) -> Column:
    return when(col("timed_finish_position").isNotNull(), col(f"timed_{name}"))


def _position_percentile(position: Column) -> Column:
    """Scale a position from 1 (leader) to 0 (last), or return null for a single-runner race.

    ``total_runners`` counts only finishers, so a position can exceed it and is clamped to last.
    """
    field_size = col("total_runners")
    clamped_position = (
        when(position > field_size, field_size)
        .when(position < 1, 1)
        .otherwise(position)
    )
    return ratio(field_size - clamped_position, field_size - 1, 4)
