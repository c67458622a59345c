"""Opponent-adjusted Elo ratings, where beating stronger opponents earns more points.

A horse's score in a race is the fraction of opponents it beat, with a dead heat counting as half.
Its rating changes by 32 times the difference between that score and the expected Elo score against
the opponents' mean rating, rounded to the nearest point.

Each race depends on other horses' earlier races, so a sequential replay would need one Spark job
per race day. Instead, ratings are computed by fixed-point iteration: each iteration replays all
careers in parallel against the opponent ratings from the previous iteration. Changes only propagate
forward in time, so everything before the earliest changed race is final and the next iteration
replays only the rest. This converges to exactly the sequential result, typically in about ten
iterations.

Runs are materialized once by career and once by race. Only rating deltas are shuffled between the
two, so shuffle volume decreases as the ratings converge.
"""

from __future__ import annotations

import logging
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    element_at,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from furlong.functions.arithmetic import round_to_long, fill_null, ratio
from furlong.functions.racing import RATING_LIMITS, RUN_KEY, STARTING_RATING
from furlong.functions.rules import Columns
from furlong.operators.field import with_preceding_row_counts
from furlong.operators.history import History, with_history
from furlong.operators.skew import Skew, repartition_by_keys
from furlong.session import shuffle_cleanup
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import base_runs

logger = logging.getLogger(__name__)

K_FACTOR = 32
ELO_SCALE = 400

# Careers are split into segments of at most this many runs to keep array sizes bounded.
RUNS_PER_SEGMENT = 256

# Sentinel slot for a segment's initial rating. Its runs use slots 0 and up.
INITIAL_RATING_SLOT = -1

# Run attributes that are constant across iterations. The first column is the career sort key.
RUN_COLUMNS = (
    "run_number",
    "race_id",
    "race_date",
    "final_position",
    "total_runners",
    "score",
)


def rate_against_opponents(
    tables: RacingTables, segment_size: int = RUNS_PER_SEGMENT
) -> DataFrame:
    """Return the rating before and after each run, with its score and mean opponent rating."""
    scratch = ScratchFolder(tables.spark, "opponent-ratings", compact=True)
    skew = tables.skew
    with shuffle_cleanup(tables.spark):
        segments_df = scratch.bucketed(
            _build_segments(tables, segment_size), "stint", skew.partitions
        )
        entrants_df = segments_df.select("horse_slug", inline("runs")).select(
            *RUN_KEY, "run_number"
        )
        entrants_df = scratch.bucketed(entrants_df, "race_id", skew.buckets("race_id"))

        pending_df, state_df, first_changed_date = (
            segments_df.withColumns(_initial_segment_state()),
            None,
            None,
        )
        for iteration in count(1):
            replayed_df = _replay_segments(pending_df, first_changed_date)
            previous_state_df, state_df = state_df, scratch.bucketed(
                replayed_df, "stint", skew.partitions
            )
            scratch.release(previous_state_df)
            pending_count, first_changed_date = state_df.agg(
                F.sum("unsettled"), F.min("moved_on")
            ).first()
            logger.info(
                "sweep %d covered %d unsettled runs", iteration, pending_count or 0
            )
            rated_df = segments_df.join(state_df.hint("shuffle_hash"), "stint")
            if first_changed_date is None:
                break
            pending_df = rated_df.join(
                _propagate_deltas(rated_df, entrants_df, skew, segment_size),
                "stint",
                "left",
            )
        scratch.release(entrants_df)

    def with_ratings(run: Column, slot: Column) -> Column:
        path = col("path")
        return (
            _with_opponent_mean(run, slot)
            .withField("before", path[slot])
            .withField("after", path[slot + 1])
        )

    return rated_df.select(
        "horse_slug", inline(transform("runs", with_ratings))
    ).select(
        *RUN_KEY,
        "race_date",
        col("final_position").alias("position"),
        "total_runners",
        "score",
        col("rivals").alias("rivals_mean_elo"),
        col("before").alias("elo_before"),
        col("after").alias("elo_after"),
    )


def opponent_aware_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every run chronologically, using the opponents' ratings at the time of each race."""
    return rate_against_opponents(FolderTables(spark, folder))


def _score_runs(tables: RacingTables) -> DataFrame:
    """Return runs with their career run number and score. The score is null for a walkover."""

    def build_run_number(history: History) -> Columns:
        return {"run_number": history.of("horse_slug").count()}

    position = col("final_position").cast("bigint")
    sort_orders = {"beaten_by": [position], "beat": [-position]}
    df = with_preceding_row_counts(base_runs(tables), tables.skew, sort_orders)
    score = 0.5 + ratio(col("beat") - col("beaten_by"), (col("total_runners") - 1) * 2)
    df = with_history(df.withColumn("score", score), tables.skew, build_run_number)
    return df.select("horse_slug", *RUN_COLUMNS)


def _segment_key(run_number: Column, segment_size: int) -> Column:
    return concat_ws("/", "horse_slug", floor(run_number / segment_size)).alias("stint")


def _build_segments(tables: RacingTables, segment_size: int) -> DataFrame:
    """Return one row per career segment, keyed by ``stint``, with a sorted ``runs`` array."""
    df = _score_runs(tables).select("*", _segment_key(col("run_number"), segment_size))
    runs = sort_array(collect_list(struct(*RUN_COLUMNS))).alias("runs")
    return (
        repartition_by_keys(df, tables.skew.partitions, "stint")
        .groupBy("stint", "horse_slug")
        .agg(runs)
    )


def _initial_segment_state() -> Columns:
    """Return a segment's state columns before the first iteration.

    ``path`` holds the initial rating followed by the rating after each run. ``fields`` holds, for
    each run, the sum of the pre-race ratings of all runners in that race.
    """
    return {
        "path": array_repeat(lit(STARTING_RATING), size("runs") + 1),
        "fields": transform("runs", lambda run: run["total_runners"] * STARTING_RATING),
        "shifts": create_map().cast("map<int,bigint>"),
    }


def _with_opponent_mean(run: Column, slot: Column) -> Column:
    """Add the mean opponent rating to a run struct as the ``rivals`` field."""
    opponent_mean = ratio(
        col("fields")[slot] - col("path")[slot], run["total_runners"] - 1
    )
    return run.withField("rivals", opponent_mean)


def _replay_segments(segments_df: DataFrame, start_date: date | None) -> DataFrame:
    """Replay segments that have ``shifts`` from ``start_date``, storing rating deltas in ``moves``."""
    path = col("path")
    new_path = col("replayed")
    input_deltas = col("shifts")

    def apply_delta(value: Column, slot: Column) -> Column:
        return value + fill_null(try_element_at(input_deltas, slot), 0)

    def has_changed(_run: Column, slot: Column) -> Column:
        return (new_path[slot] != path[slot]) | (new_path[slot + 1] != path[slot + 1])

    converged_runs = F.filter("runs", lambda run: run["race_date"] < lit(start_date))
    converged_count = col("settled")
    pending_count = size("runs") - col("settled")
    initial_path = array(apply_delta(path[0], lit(INITIAL_RATING_SLOT)).cast("int"))
    path_prefix = when(converged_count == 0, initial_path).otherwise(
        F.slice(path, 1, converged_count + 1)
    )
    pending_runs = F.slice(
        transform("runs", _with_opponent_mean), converged_count + 1, pending_count
    )
    replay_expr = when(input_deltas.isNull(), path).otherwise(
        aggregate(pending_runs, path_prefix, _append_next_rating)
    )
    rating_deltas = zip_with(new_path, path, lambda new, old: new - old)
    return (
        segments_df.withColumns(
            {
                "fields": transform("fields", apply_delta),
                "settled": size(converged_runs),
            }
        )
        .withColumn("replayed", replay_expr)
        .select(
            "stint",
            "fields",
            new_path,
            pending_count.alias("unsettled"),
            when(new_path != path, rating_deltas).alias("moves"),
            when(new_path != path, F.filter("runs", has_changed)[0]["race_date"]).alias(
                "moved_on"
            ),
        )
        .withColumnRenamed("replayed", "path")
    )


def _propagate_deltas(
    segments_df: DataFrame, entrants_df: DataFrame, skew: Skew, segment_size: int
) -> DataFrame:
    """Return the deltas to each affected segment's race rating sums and initial rating, by slot."""
    changed_df = segments_df.filter(col("moves").isNotNull())
    delta = col("shift")
    run_deltas = arrays_zip(
        col("runs.race_id").alias("race_id"), col("moves").alias("shift")
    )
    race_deltas_df = changed_df.select(inline(run_deltas)).filter(
        col("race_id").isNotNull() & (delta != 0)
    )
    race_deltas_df = race_deltas_df.groupBy("race_id").agg(F.sum(delta).alias("shift"))
    affected_df = skew.join(
        entrants_df, race_deltas_df.hint("shuffle_hash"), "race_id"
    ).filter(delta.isNotNull())
    run_number = col("run_number")
    slot = (run_number % segment_size).cast("int").alias("slot")

    # A full segment's final rating is the next segment's initial rating.
    carry_forward_df = changed_df.filter(size("runs") == segment_size).select(
        _segment_key(element_at("runs", -1)["run_number"] + 1, segment_size),
        lit(INITIAL_RATING_SLOT).alias("slot"),
        element_at("moves", -1).alias("shift"),
    )
    deltas_df = affected_df.select(
        _segment_key(run_number, segment_size), slot, delta
    ).unionByName(carry_forward_df)
    deltas_by_slot = map_from_entries(collect_list(struct("slot", "shift"))).alias(
        "shifts"
    )
    deltas_df = repartition_by_keys(deltas_df, skew.partitions, "stint")
    return deltas_df.groupBy("stint").agg(deltas_by_slot).hint("shuffle_hash")


def _append_next_rating(path: Column, run: Column) -> Column:
    rating = element_at(path, -1)
    expected_score = 1 / (1 + F.pow(10.0, (run["rivals"] - rating) / ELO_SCALE))
    change = fill_null(round_to_long((run["score"] - expected_score) * K_FACTOR), 0)
    min_rating, max_rating = map(lit, RATING_LIMITS)
    return concat(
        path,
        array(least(greatest(rating + change, min_rating), max_rating).cast("int")),
    )
