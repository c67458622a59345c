"""Pre-race Elo ratings and the features derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when

from furlong.features.career import career_record
from furlong.features.people import prior_runs_in_location, people_record
from furlong.functions.arithmetic import clamp, round_to_long, fill_null
from furlong.functions.racing import (
    PERSON_ROLES,
    RATING_TYPE,
    ROLES,
    RUN_KEY,
    STARTING_RATING,
    placed,
    won,
)
from furlong.functions.rules import (
    Columns,
    points_if,
    is_true,
    alias_columns,
    switch,
    bucket_at_most,
)
from furlong.operators.history import History, with_history
from furlong.sources.schemas import RATINGS
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import delivered_ratings, base_runs, runs

TYPICAL_WEIGHT = 55

# Baseline rates for an average runner, used to measure outcome bias.
EXPECTED_WIN_RATE = 0.1
EXPECTED_PLACE_RATE = 0.3

# Maps the maximum number of prior runs to an uncertainty score.
UNCERTAINTY = {0: 1.0, 3: 0.7, 6: 0.4}
SEASONED_UNCERTAINTY = 0.1

# Proxy rating parameters: base value, bounds and bonus by track category.
PROXY_BASE = 1500
PROXY_LIMITS = (1200, 2000)
PROXY_TRACK_BONUS = {"Metro": 50, "Provincial": 25}


def with_rating(df: DataFrame, tables: RacingTables) -> DataFrame:
    """Add each run's pre-race source rating and the horse's count of prior ratings."""

    def count_prior_ratings(history: History) -> Columns:
        return {"elo_races_count": history.of("horse_slug").count()}

    ratings_df = with_history(
        delivered_ratings(tables), tables.skew_of(RATINGS), count_prior_ratings
    )
    ratings_df = ratings_df.select(*RUN_KEY, "elo_before", "elo_races_count")
    return _attach(df, ratings_df).withColumn(
        "elo_races_count", fill_null("elo_races_count", 0)
    )


def with_rating_only(df: DataFrame, tables: RacingTables) -> DataFrame:
    """Add the rating as in :func:`with_rating`, but skip the count to avoid its shuffle."""
    ratings_df = delivered_ratings(tables, by_race=True).select(*RUN_KEY, "elo_before")
    return _attach(df, tables.skew.gathered(ratings_df, "race_id"))


def outcome_bias(roles: Sequence[str], history: History) -> Columns:
    """Return actual minus expected win and place rates over each role's prior runs."""
    elo_win_prob = (col("horse_elo").cast("double") - 1100) / 6000
    features = {}
    for role in roles:
        prior_runs = prior_runs_in_location(history, role)
        has_history = col(f"{role}_slug").isNotNull() & (prior_runs.count() > 0)
        expected_win_rate = (
            prior_runs.mean(elo_win_prob) if role == "horse" else EXPECTED_WIN_RATE
        )
        win_bias = prior_runs.share(won()) - expected_win_rate
        place_bias = prior_runs.share(placed()) - EXPECTED_PLACE_RATE
        features[f"{role}_model_win_bias"] = points_if(has_history, win_bias)
        features[f"{role}_model_top3_bias"] = points_if(has_history, place_bias)
    return features


def rating_interaction_columns() -> Columns:
    """Return interaction terms for rating, weight and strike rates, plus debutant estimates."""
    normalized_elo = col("horse_elo").cast("double") / STARTING_RATING
    jockey_win_rate, trainer_win_rate = (
        fill_null(f"{role}_win_rate", 0.0) for role in PERSON_ROLES
    )
    jockey_place_rate, trainer_place_rate = (
        fill_null(f"{role}_place_rate", 0.0) for role in PERSON_ROLES
    )
    races = col("total_races")
    has_high_win_rate = greatest(jockey_win_rate, trainer_win_rate) > 0.15
    return {
        "elo_x_jockey_win_rate": normalized_elo * jockey_win_rate,
        "elo_x_trainer_win_rate": normalized_elo * trainer_win_rate,
        "jockey_wr_x_trainer_wr": jockey_win_rate * trainer_win_rate,
        "jockey_place_x_trainer_place": jockey_place_rate * trainer_place_rate,
        "weight_x_elo": normalized_elo
        * fill_null("weight", TYPICAL_WEIGHT)
        / TYPICAL_WEIGHT,
        "connection_longshot": is_true(has_high_win_rate & (col("win_odds") > 10)),
        "debutant_predicted_ability": when(
            races == 0, 0.5 + trainer_win_rate * 0.3 + jockey_win_rate * 0.2
        ),
        "debutant_uncertainty_score": bucket_at_most(
            races, UNCERTAINTY, SEASONED_UNCERTAINTY
        ),
    }


def attach_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each runner's pre-race source rating, defaulting to the starting rating."""
    tables = FolderTables(spark, folder)
    df = with_rating(base_runs(tables), tables)
    return df.select(*RUN_KEY, "horse_elo", "is_elo_default", "elo_races_count")


def elo_proxy_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a proxy rating from prior results, for use when source ratings are unavailable."""
    tables = FolderTables(spark, folder)
    races = col("total_races")
    base_points = (
        PROXY_BASE
        + least(races, lit(50)) * 2
        + points_if(col("place_percentage") > 50, 50)
        + switch(col("track_category"), PROXY_TRACK_BONUS, 0)
    )
    # Five points per win percentage point. Use integer hundredths so .5 rounding ties are exact.
    win_points = round_to_long(round_to_long(col("win_percentage") * 100) * 5 / 100)
    return with_history(runs(tables), tables.skew, career_record).select(
        *RUN_KEY,
        clamp(base_points + win_points, *PROXY_LIMITS).cast("int").alias("horse_elo"),
        (races == 0).alias("is_elo_default"),
    )


def outcome_bias_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute historical over- or underperformance for each run's horse, jockey and trainer."""
    tables = FolderTables(spark, folder)
    df = with_history(runs(tables), tables.skew, partial(outcome_bias, PERSON_ROLES))
    df = with_rating_only(df, tables)
    df = with_history(df, tables.skew, partial(outcome_bias, ["horse"]))
    bias_cols = (
        f"{role}_model_{outcome}_bias" for role in ROLES for outcome in ("win", "top3")
    )
    return df.select(*RUN_KEY, *bias_cols)


def rating_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating, weight and strike rate interactions, which linear models cannot derive."""
    tables = FolderTables(spark, folder)
    df = with_history(runs(tables), tables.skew, career_record, people_record)
    return with_rating_only(df, tables).select(
        *RUN_KEY, *alias_columns(rating_interaction_columns())
    )


def _attach(df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    rating_cols = {
        "horse_elo": fill_null("elo_before", STARTING_RATING).cast(RATING_TYPE),
        "is_elo_default": col("elo_before").isNull(),
    }
    return (
        df.join(ratings_df, list(RUN_KEY), "left")
        .withColumns(rating_cols)
        .drop("elo_before")
    )
