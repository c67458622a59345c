"""Reports on the completeness, parse rate and predictive value of in-race data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from furlong.features.barrier import RAIL_OFFSET, rail_is_true
from furlong.features.suitability import DISTANCE_RANGES
from furlong.features.timing import LAST_TIMED_FINISH
from furlong.functions.arithmetic import fill_null, percentage, ratio
from furlong.functions.racing import MIN_PLACEHOLDER_POSITION
from furlong.functions.rules import alias_columns, bucket_at_most
from furlong.functions.text import decode_apostrophes, contains_pattern, name_key
from furlong.sources.schemas import CHECKPOINTS, RACES, RESULTS, SECTIONALS
from furlong.sources.tables import FolderTables
from furlong.sources.views import race_card, sectionals


def sectional_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per country, results with valid in-race positions and those that could be backfilled."""
    tables = FolderTables(spark, folder)
    sectional_names_df = (
        tables.read(SECTIONALS)
        .select(
            "race_id", name_key(decode_apostrophes(col("horse_name"))).alias("name")
        )
        .distinct()
        .withColumn("is_timed", lit(True))
    )
    counts = {
        "results": count("*"),
        "has_800m": count_if(col("position_800m") < MIN_PLACEHOLDER_POSITION),
        "has_400m": count_if(col("position_400m") < MIN_PLACEHOLDER_POSITION),
        "name_matches": count_if(col("position_800m").isNull()),
    }
    sums = alias_columns({name: fill_null(F.sum(name), 0) for name in counts})
    backfill_key = when(col("position_800m").isNull(), name_key(col("horse_name")))
    country_counts_df = (
        tables.read(RESULTS)
        .withColumn("name", backfill_key)
        .groupBy("race_id", "name")
        .agg(*alias_columns(counts))
        .join(sectional_names_df, ["race_id", "name"], "left")
        .withColumn("name_matches", when(col("is_timed"), col("name_matches")))
        .groupBy("race_id")
        .agg(*sums)
        .join(race_card(tables), "race_id", "left")
        .groupBy(fill_null("location", "no_race").alias("location"))
        .agg(*sums)
    )
    return country_counts_df.unionByName(
        country_counts_df.agg(lit("all").alias("location"), *sums)
    ).select(
        "location",
        "results",
        "has_800m",
        "has_400m",
        percentage(col("has_800m"), col("results"), 1).alias("pct_800m"),
        percentage(col("has_400m"), col("results"), 1).alias("pct_400m"),
        "name_matches",
    )


def rail_parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many track notes the rail parser can parse, to detect format drift."""
    track_info = col("track_info")
    is_rail_note = contains_pattern(track_info, r"\ARAIL")
    has_offset = track_info.rlike(RAIL_OFFSET)
    total = count("*")
    true_count = count_if(rail_is_true())
    out_count = count_if(has_offset)
    metrics = {
        "total": total,
        "true_count": true_count,
        "out_count": out_count,
        "non_rail": count_if(~is_rail_note),
        "rail_unparsed": count_if(is_rail_note & ~rail_is_true() & ~has_offset),
        "true_pct": percentage(true_count, total, 1),
        "out_pct": percentage(out_count, total, 1),
        "parseable_pct": percentage(true_count + out_count, total, 1),
    }
    return FolderTables(spark, folder).read(RACES).agg(*alias_columns(metrics))


def checkpoint_signal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each checkpoint position predicts the finish, for feature selection."""
    tables = FolderTables(spark, folder)
    distance = col("race_distance")
    position = col("place")
    finish = col("finish_position")
    band = bucket_at_most(distance, DISTANCE_RANGES, "staying").alias("distance_band")
    races_df = tables.read(RACES).filter(distance.isNotNull()).select("race_id", band)
    observations = array(
        *(_checkpoint_struct(metres, name) for metres, name in CHECKPOINTS.items())
    )
    stddev_product = stddev_pop(position) * stddev_pop(finish)
    leader_count = count_if(position == 1)
    metrics = {
        "runners": count("*"),
        "correlation": ratio(covar_pop(position, finish), stddev_product),
        "leaders": leader_count,
        "leader_win_rate": ratio(
            count_if((position == 1) & (finish == 1)), leader_count
        ),
    }
    return (
        sectionals(tables)
        .filter(finish <= LAST_TIMED_FINISH)
        .join(races_df, "race_id")
        .select("distance_band", finish, inline(observations))
        .filter(position < MIN_PLACEHOLDER_POSITION)
        .groupBy("distance_band", "checkpoint_m")
        .agg(*alias_columns(metrics))
    )


def _checkpoint_struct(metres: int, column: str) -> Column:
    return struct(lit(metres).alias("checkpoint_m"), col(column).alias("place"))
