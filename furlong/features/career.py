"""Horse career features: prior results, cross-region history and metro wins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, least, lit, log, struct, when

from furlong.functions.arithmetic import percentage
from furlong.functions.racing import (
    HORSE_LOCATION_KEY,
    RACE_ORDER,
    RUN_KEY,
    finished,
    placed,
    won,
)
from furlong.functions.rules import Columns, bucket_at_least, is_true
from furlong.operators.history import History, compute_run_features, with_history
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import race_card, runs, starts

# Maps the minimum number of prior runs to an experience level.
EXPERIENCE_LEVELS = {30: 4, 15: 3, 5: 2, 1: 1}
MATURE_AFTER_RUNS = 20

# The baseline predicts third place for every horse. Horses with no prior runs get a default error.
BASELINE_PREDICTED_POSITION = 3
DEBUT_PREDICTION_ERROR = 3.5


def career_record(history: History) -> Columns:
    """Return prior run, win and place statistics, with sample size indicators."""
    prior_runs = history.of(*HORSE_LOCATION_KEY)
    races = prior_runs.count()
    wins = prior_runs.count(won())
    places = prior_runs.count(placed())
    win_percentage = percentage(wins, races, 2, default=0)
    place_percentage = percentage(places, races, 2, default=0)
    maturity = log(races + 1) / math.log(MATURE_AFTER_RUNS + 1)
    return {
        "total_races": races,
        "wins": wins,
        "places": places,
        "win_percentage": win_percentage,
        "place_percentage": place_percentage,
        "is_first_timer": races == 0,
        "low_sample_flag": races < 3,
        "experienced_horse_flag": races >= 10,
        "never_placed_flag": (races > 0) & (places == 0),
        "race_experience_level": bucket_at_least(races, EXPERIENCE_LEVELS, 0),
        "feature_maturity_score": least(maturity, lit(1.0)),
        "career_roi_estimate": win_percentage / 10 - 1,
        "consistency_score": place_percentage / 100,
    }


def tipping_error(history: History) -> Columns:
    """Return the horse's prior run count and the baseline's mean absolute error on those runs."""
    prior_runs = history.of(*HORSE_LOCATION_KEY)
    abs_error = F.abs(col("final_position") - BASELINE_PREDICTED_POSITION)
    return {
        "horse_prediction_history_count": prior_runs.count(),
        "horse_model_pos_error": prior_runs.mean(abs_error, 4, DEBUT_PREDICTION_ERROR),
    }


def travel(history: History) -> Columns:
    """Return the horse's debut location and whether its prior runs span multiple locations."""
    prior_runs = history.of("horse_slug")
    location = col("location")
    first_run = prior_runs.min(struct(*RACE_ORDER, location))
    return {
        "first_location": coalesce(first_run["location"], location),
        "is_cross_region_horse": is_true(
            prior_runs.min(location) != prior_runs.max(location)
        ),
    }


def metro_record(history: History) -> Columns:
    """Return prior win statistics at metro tracks. With no metro runs the rate is null, not 0."""
    prior_runs = history.of("horse_slug")
    is_metro = col("is_metro")
    wins = prior_runs.count(is_metro & won())
    last_win_date = prior_runs.max(when(is_metro & won(), col("race_date")))
    return {
        "metro_wins_count": wins,
        "has_won_at_metro": (wins > 0).cast("int"),
        "metro_win_rate": prior_runs.rate(won(), among=is_metro, default=None),
        "days_since_metro_win": datediff("race_date", last_win_date),
    }


def metro_history(tables: RacingTables) -> DataFrame:
    """Compute metro features for every finisher. Prior non-finishes still count as starts."""
    starts_df = starts(tables, race_card(tables))
    return compute_run_features(starts_df, tables.skew, metro_record, only=finished())


def career_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each runner's prior results and experience in the same country."""
    tables = FolderTables(spark, folder)
    return compute_run_features(runs(tables), tables.skew, career_record)


def cross_region_history(spark: SparkSession, folder: str) -> DataFrame:
    """Flag runners that had already raced outside their debut country."""
    tables = FolderTables(spark, folder)
    df = with_history(runs(tables), tables.skew, travel)
    return df.select(*RUN_KEY, "location", "first_location", "is_cross_region_horse")


def metro_win_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each runner's prior metro wins, a common indicator of ability above country class."""
    return metro_history(FolderTables(spark, folder))
