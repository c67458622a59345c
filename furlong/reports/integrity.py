"""Data quality checks for source problems that a rebuild silently ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from furlong.functions.arithmetic import fill_null, percentage
from furlong.functions.racing import RUN_KEY
from furlong.functions.rules import Columns, points_if, alias_columns
from furlong.functions.text import name_key
from furlong.operators.profile import stack
from furlong.sources.schemas import (
    MARGINS,
    RACES,
    RATINGS,
    RESULTS,
    SECTIONALS,
    TRACKS,
    TRAINING,
)
from furlong.sources.tables import FolderTables, RacingTables


def source_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid rows by table and violation type. A spike indicates a broken scraper.

    Every table is checked for ``unknown_race`` references. Results are also checked for a null
    horse (``no_horse``), duplicate scrapes (``repeat``), scrapes that disagree on position
    (``conflicting_positions``), and positions in a race without a winner (``no_winner``).
    """
    tables = FolderTables(spark, folder)
    race_counts_by_table = {RESULTS: _count_result_violations(tables.read(RESULTS))} | {
        name: tables.read(name).groupBy("race_id").agg(F.count("*").alias("total_rows"))
        for name in (SECTIONALS, MARGINS, RATINGS, TRAINING)
    }
    return stack(
        _summarise_violations(name, counts_df, tables)
        for name, counts_df in race_counts_by_table.items()
    )


def unlisted_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find track names missing from the tracks table, which default to Australian country tracks.

    ``probable_track`` is the listed track that matches when case and padding are ignored.
    """
    tables = FolderTables(spark, folder)
    tracks_df = tables.read(TRACKS)
    normalised_name = name_key(col("track_name"))
    suggestions_df = tracks_df.groupBy(normalised_name.alias("spelling")).agg(
        F.min("standard_name").alias("probable_track")
    )
    return (
        tables.read(RACES)
        .filter(col("track_name").isNotNull())
        .groupBy("track_name")
        .agg(F.count("*").alias("races"), F.max("race_date").alias("last_race_date"))
        .join(tracks_df, "track_name", "left_anti")
        .join(suggestions_df, normalised_name == col("spelling"), "left")
        .drop("spelling")
    )


def _count_result_violations(results_df: DataFrame) -> DataFrame:
    """Count the result rows and the violations of each type per race."""
    scrape_count = col("scrapes")
    has_horse = col("horse_slug").isNotNull()
    run_aggs = {
        "scrapes": F.count("*"),
        "positions": F.count("position"),
        "best": F.min("position"),
        "worst": F.max("position"),
    }
    has_conflict = has_horse & (col("best") != col("worst"))
    race_aggs = {
        "total_rows": F.sum(scrape_count),
        "no_horse": F.sum(points_if(~has_horse, scrape_count)),
        "repeat": F.sum(points_if(has_horse, scrape_count - 1)),
        "conflicting_positions": F.sum(points_if(has_conflict, scrape_count)),
        "no_winner": points_if(F.min("best") > 1, F.sum("positions")),
    }
    run_stats_df = results_df.groupBy(*RUN_KEY).agg(*alias_columns(run_aggs))
    return run_stats_df.groupBy("race_id").agg(*alias_columns(race_aggs))


def _summarise_violations(
    table: str, race_counts_df: DataFrame, tables: RacingTables
) -> DataFrame:
    counts: Columns = {
        name: col(name) for name in race_counts_df.columns if name != "race_id"
    }
    counts["unknown_race"] = points_if(col("race_date").isNull(), col("total_rows"))
    totals_df = race_counts_df.join(tables.read(RACES), "race_id", "left").agg(
        *(fill_null(F.sum(count), 0).alias(name) for name, count in counts.items())
    )
    return totals_df.unpivot("total_rows", None, "fault", "faulty_rows").select(
        lit(table).alias("table_name"),
        "fault",
        "faulty_rows",
        percentage(col("faulty_rows"), col("total_rows"), 2).alias("pct"),
    )
