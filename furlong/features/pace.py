"""Pace features: in-race positions and finishing patterns.

The results table records in-race positions by distance remaining, while the timing feed uses
distance from the start. Here ``position_800m`` and ``position_400m`` always use distance remaining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, greatest, lit

from furlong.functions.aggregates import Aggregates
from furlong.functions.arithmetic import round_to_long, fill_null, ratio
from furlong.functions.racing import HORSE_LOCATION_KEY, RUN_KEY, null_if_placeholder
from furlong.functions.rules import Columns, alias_columns
from furlong.operators.field import join_runner_aggregates
from furlong.operators.history import History, compute_run_features
from furlong.sources.schemas import CHECKPOINT_SPACING, CHECKPOINTS
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import RUNNER_NUMBER_KEY, base_runs, runs, sectionals

CALL_DISTANCES = (800, 400)
LAST_USABLE_CHECKPOINT = 2400


def with_timing(df: DataFrame, tables: RacingTables) -> DataFrame:
    """Left join each run to its timing row, matching runners by saddlecloth number.

    Non-key timing columns are prefixed with ``timed_``.
    """
    timing_df = sectionals(tables)
    renames = {
        name: f"timed_{name}"
        for name in timing_df.columns
        if name not in RUNNER_NUMBER_KEY
    }
    return join_runner_aggregates(
        df, tables.skew, timing_df.withColumnsRenamed(renames), RUNNER_NUMBER_KEY
    )


def with_timed_calls(df: DataFrame, tables: RacingTables) -> DataFrame:
    """Take in-race positions from the nearest timing checkpoint, falling back to the results.

    Checkpoint positions are measured, so they are more accurate than the reported ones.
    """
    usable_cols = [
        name for metres, name in CHECKPOINTS.items() if metres <= LAST_USABLE_CHECKPOINT
    ]
    checkpoints = array(*(f"timed_{name}" for name in usable_cols))
    positions = {}
    for metres_left in CALL_DISTANCES:
        nearest = round_to_long(
            (col("race_distance") - float(metres_left)) / CHECKPOINT_SPACING
        )
        timed_pos = get(checkpoints, (nearest - 1).cast("int"))
        positions[f"position_{metres_left}m"] = coalesce(
            timed_pos, f"position_{metres_left}m"
        )
    return with_timing(df, tables).withColumns(positions)


def in_race_position_changes() -> Columns:
    """Return the positions gained between 800 m, 400 m and the finish of the current race."""
    pos_800 = col("position_800m")
    pos_400 = col("position_400m")
    final_pos = col("final_position")
    return {
        "pos_improvement_800_400": pos_800 - pos_400,
        "pos_improvement_800_finish": pos_800 - final_pos,
        "pos_improvement_400_finish": pos_400 - final_pos,
        "has_800m": pos_800.isNotNull(),
        "has_400m": pos_400.isNotNull(),
    }


def late_gain() -> Column:
    """Return the positions gained over the last 400 m."""
    return col("position_400m") - col("final_position")


def late_pace_conditions() -> Columns:
    """Return predicates for the fader, closer and front-runner patterns over the last 400 m."""
    return {
        "fader": late_gain() <= -2,
        "closer": late_gain() >= 3,
        "front": col("position_400m") <= 2,
    }


def pace_pattern_rates(aggs: Aggregates) -> Columns:
    """Return fader, closer and front-runner statistics over runs with a 400 m position."""
    has_400m = col("position_400m").isNotNull()
    n_runs = aggs.count(has_400m)
    counts = {
        name: aggs.count(condition)
        for name, condition in late_pace_conditions().items()
    }
    position_score = 1 - aggs.mean(col("position_400m")) / 10
    gain_multiplier = 1 + greatest(aggs.mean(late_gain()) / 5, lit(0.0))
    return {
        **{f"{name}_count": count for name, count in counts.items()},
        **{
            f"{name}_rate": ratio(count, n_runs, 4, default=0)
            for name, count in counts.items()
        },
        "avg_improvement_from_400m": aggs.mean(late_gain(), 3, default=0),
        "front_closer_score": fill_null(position_score * gain_multiplier, 0.0),
        "is_historical_fader": (n_runs >= 3)
        & (ratio(counts["fader"], n_runs, default=0) >= 0.3),
    }


def pace_rates_by_distance(aggs: Aggregates) -> Columns:
    """Return the fader rate in sprints and the front-runner rate in staying races.

    A run with no 400 m position matches neither pattern.
    """
    distance = col("race_distance")
    conditions = late_pace_conditions()
    return {
        "sprint_fader_rate": aggs.rate(conditions["fader"], among=distance <= 1200),
        "staying_leader_rate": aggs.rate(conditions["front"], among=distance > 2000),
    }


def pace_pattern(history: History) -> Columns:
    """Return pace pattern statistics for the last 400 m of the horse's prior runs."""
    return pace_pattern_rates(history.of(*HORSE_LOCATION_KEY))


def finishing_kick(history: History) -> Columns:
    """Return early speed rate, strong finish rate and finishing consistency over prior runs."""
    prior_runs = history.of(*HORSE_LOCATION_KEY)
    pos_800 = col("position_800m")
    field_size = col("total_runners")
    gain = late_gain()
    has_valid_800m = pos_800.isNotNull() & (field_size > 1)
    return {
        "early_speed_pct": prior_runs.rate(
            pos_800 / field_size <= 0.25, has_valid_800m, default=None
        ),
        "strong_finish_pct": prior_runs.rate(gain > 0, gain.isNotNull(), default=None),
        "pos_volatility_800": prior_runs.mean(
            F.abs(pos_800 - col("final_position")), 2
        ),
        "finishing_kick_consistency": F.round(prior_runs.stddev(gain), 4),
        **pace_rates_by_distance(prior_runs),
    }


def late_gain_features(history: History) -> Columns:
    """Return the horse's average 400 m position and average gain from 800 m to the finish.

    Each average includes only the prior runs where that position was recorded.
    """
    prior_runs = history.of(*HORSE_LOCATION_KEY)
    pos_400 = null_if_placeholder(col("position_400m"))
    gain = null_if_placeholder(col("position_800m")) - col("final_position")
    return {
        "avg_pos_400m": prior_runs.mean(pos_400, 2),
        "avg_late_surge": prior_runs.mean(gain, 2),
    }


def positions_to_go(spark: SparkSession, folder: str) -> DataFrame:
    """Return each runner's position with 800 m and 400 m remaining, preferring timing data."""
    tables = FolderTables(spark, folder)
    df = with_timed_calls(base_runs(tables), tables)
    return df.select(
        *RUN_KEY,
        "position_800m",
        "position_400m",
        *alias_columns(in_race_position_changes()),
    )


def pace_pattern_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute prior fader, closer and front-runner rates for each runner with a 400 m position."""
    tables = FolderTables(spark, folder)
    df = with_timed_calls(runs(tables), tables).filter(col("position_400m").isNotNull())
    return compute_run_features(df, tables.skew, pace_pattern)


def finishing_kick_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute early speed and finishing features from each runner's prior runs."""
    tables = FolderTables(spark, folder)
    return compute_run_features(
        with_timed_calls(runs(tables), tables), tables.skew, finishing_kick
    )
