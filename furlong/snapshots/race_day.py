"""Inference features for horses declared in upcoming races."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from furlong.features.form import FORM_RUNS
from furlong.functions.aggregates import GROUP
from furlong.functions.arithmetic import fill_null
from furlong.functions.racing import RUN_KEY, STARTING_RATING, won
from furlong.operators.field import with_preceding_row_counts
from furlong.operators.latest import aggregate_runs
from furlong.operators.skew import prepare_for_skew_join
from furlong.ratings.lookup import with_current_rating
from furlong.snapshots import DEFAULT_AS_OF
from furlong.snapshots.horses import last_five
from furlong.sources.schemas import RACES, RATINGS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import FORM_COLUMNS, deduplicated_results, base_runs

WIN_RATE_KEYS = {
    "jockey_win_rate": ["jockey_slug"],
    "trainer_win_rate": ["trainer_slug"],
    "jockey_horse_win_rate": ["jockey_slug", "horse_slug"],
}


def get_declared_runners(tables: RacingTables, as_of: date) -> DataFrame:
    """Return accepted entries on or after ``as_of``, with form features from before that date."""
    is_past = col("race_date") < lit(as_of)
    is_accepted = col("finish_status") == "ACCEPTED"
    declared_df = deduplicated_results(
        tables, is_accepted, tables.read(RACES).filter(~is_past)
    )
    history_df = base_runs(tables).filter(is_past).select(*FORM_COLUMNS)
    history_df = ScratchFolder(tables.spark, "race-day").stage(history_df)
    declared_history_df = history_df.join(
        declared_df.select("horse_slug").distinct(), "horse_slug", "left_semi"
    )

    career_aggs = {"total_races": count("*"), "last_race_date": F.max("race_date")}
    form_df = aggregate_runs(
        declared_history_df,
        tables.skew,
        "horse_slug",
        career_aggs,
        last_five(),
        FORM_RUNS,
    )
    df = declared_df.join(form_df, "horse_slug", "left")
    df = with_current_rating(df, tables.read(RATINGS).filter(is_past), STARTING_RATING)
    for name, join_keys in WIN_RATE_KEYS.items():
        source_df = declared_history_df if "horse_slug" in join_keys else history_df
        win_rates_df = source_df.groupBy(*join_keys).agg(GROUP.rate(won()).alias(name))
        df = df.join(prepare_for_skew_join(win_rates_df), join_keys, "left")

    df = with_preceding_row_counts(
        df, tables.skew, {"rivals_rated_higher": [-col("current_elo")]}
    )
    return df.select(
        *RUN_KEY,
        fill_null("total_races", 0).alias("total_races"),
        "last_5_avg_position",
        datediff("race_date", "last_race_date").alias("days_since_last_race"),
        *(fill_null(name, 0.0).alias(name) for name in WIN_RATE_KEYS),
        "current_elo",
        (col("rivals_rated_higher") + 1).alias("elo_rank_in_race"),
        col("total_runners").alias("field_size"),
    )


def race_day_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the current horse, jockey and trainer form features used to price upcoming races."""
    return get_declared_runners(FolderTables(spark, folder), as_of)
