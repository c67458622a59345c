"""Cleaned views of the raw tables, used as the input to all downstream queries.

* An *entry* is any scraped result row whose race is known.
* A *start* is a horse that left the gates, whether or not it finished.
* A *run* is a horse that finished. The training table has one row per run.

A horse can be scraped several times for one race. Deduplicated views keep the record with the
lowest id among those that pass the view's filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from furlong.functions.arithmetic import fill_null
from furlong.functions.racing import RUN_KEY, draw_group, finished
from furlong.functions.rules import Columns
from furlong.functions.text import match_first_pattern
from furlong.operators.field import with_field_size
from furlong.operators.latest import first_per_key, deduplicate_runners
from furlong.sources.schemas import MARGINS, RACES, RATINGS, RESULTS, SECTIONALS, TRACKS
from furlong.sources.tables import RacingTables

RUNNER_NUMBER_KEY = ("race_id", "horse_number")

# Columns needed to compute form: the participants, race date and finishing position.
FORM_COLUMNS = (*RUN_KEY, "race_date", "jockey_slug", "trainer_slug", "final_position")

# Defaults for tracks missing from the track lookup table.
UNLISTED_TRACK_DEFAULTS = {
    "location": "AU",
    "track_category": "Country",
    "track_direction": "anticlockwise",
    "is_metro": False,
}

# Maps raw result column names to their names in the training table.
TRAINING_COLUMN_RENAMES = {
    "id": "result_id",
    "position": "final_position",
    "original_weight": "weight",
}


def race_card(tables: RacingTables, race_features: Columns | None = None) -> DataFrame:
    """Return races enriched with track attributes.

    ``track_name`` is the standardized name and ``location`` the track's actual country; the raw
    values are kept as ``scraped_track_name`` and ``scraped_location``. ``race_features`` are
    computed here, once per race, to avoid parsing or shuffling long free text per runner.
    """
    races_df = tables.read(RACES).withColumnRenamed("location", "scraped_location")
    if race_features:
        races_df = tables.skew.gathered(races_df, "race_id")
    scraped_name = col("track_name")
    surface = match_first_pattern(scraped_name, {"synthetic": "Synthetic"}, "Turf")
    race_card_df = races_df.join(
        tables.lookup(TRACKS), "track_name", "left"
    ).withColumns(
        {
            "scraped_track_name": scraped_name,
            "track_name": coalesce("standard_name", scraped_name, lit("Unknown")),
            "track_type": coalesce("track_type", surface),
            **{
                name: fill_null(name, default)
                for name, default in UNLISTED_TRACK_DEFAULTS.items()
            },
        }
    )
    return race_card_df.withColumns(race_features) if race_features else race_card_df


def results(tables: RacingTables) -> DataFrame:
    """Return all scraped results, with columns renamed to match the training table."""
    return tables.read(RESULTS).withColumnsRenamed(TRAINING_COLUMN_RENAMES)


def entries(tables: RacingTables) -> DataFrame:
    """Return results of known races with their race date, including duplicates and scratchings."""
    return results(tables).join(
        tables.read(RACES).select("race_id", "race_date"), "race_id"
    )


def deduplicated_results(
    tables: RacingTables, condition: Column, races_df: DataFrame
) -> DataFrame:
    """Filter results, deduplicate by race and horse, add ``total_runners`` and join the races."""
    df = results(tables).filter(col("horse_slug").isNotNull() & condition)
    df = deduplicate_runners(df, tables.skew, "result_id")
    df = with_field_size(df, tables.skew)
    # Force a sort-merge join: Spark overestimates the size of a joined race card and would
    # otherwise broadcast the much larger runs side.
    df = tables.skew.join(df, races_df.drop("track_info").hint("merge"), "race_id")
    return df.filter(col("race_date").isNotNull())


def runs(tables: RacingTables, race_features: Columns | None = None) -> DataFrame:
    """Return runs with their race and track attributes, field size and draw group."""
    df = deduplicated_results(tables, finished(), race_card(tables, race_features))
    return df.withColumn("barrier_position", draw_group())


def base_runs(tables: RacingTables, race_features: Columns | None = None) -> DataFrame:
    """Return runs with their race attributes and field size, skipping the track lookup."""
    races_df = tables.read(RACES).drop("track_name", "location")
    return deduplicated_results(
        tables, finished(), races_df.withColumns(race_features or {})
    )


def starts(tables: RacingTables, races_df: DataFrame) -> DataFrame:
    """Return the starts in the given races, including non-finishers."""
    return deduplicated_results(tables, col("final_position").isNotNull(), races_df)


def sectionals(tables: RacingTables) -> DataFrame:
    """Return one timing row per runner, with ``horse_number`` cast to string to join to results."""
    return _deduplicate_by_runner(tables.read(SECTIONALS).drop("race_distance"))


def margins(tables: RacingTables) -> DataFrame:
    """Return one row of mid-race margins per runner, with ``horse_number`` cast to string."""
    return _deduplicate_by_runner(tables.read(MARGINS))


def delivered_ratings(tables: RacingTables, by_race: bool = False) -> DataFrame:
    """Return the external provider's ratings, deduplicated by race and horse.

    With ``by_race``, they are first co-partitioned with the runs, unless ``race_id`` is skewed.
    """
    ratings_df = tables.read(RATINGS).filter(col("horse_slug").isNotNull())
    if by_race and not tables.skew_of(RATINGS).splits("race_id"):
        ratings_df = tables.skew.gathered(ratings_df, "race_id")
    return first_per_key(ratings_df, RUN_KEY, "id")


def _deduplicate_by_runner(df: DataFrame) -> DataFrame:
    df = df.withColumn("horse_number", col("horse_number").cast("string"))
    return df.dropDuplicates(list(RUNNER_NUMBER_KEY))
