"""Calibration reports that measure how well market odds and ratings predict the winner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, year

from furlong.functions.arithmetic import ratio
from furlong.functions.racing import RACE_ORDER, RUN_KEY, won
from furlong.functions.rules import bucket_at_least, points_if, alias_columns
from furlong.operators.field import with_race_aggregates
from furlong.ratings.elo import rated_results, rating_history
from furlong.sources.schemas import RACES
from furlong.sources.tables import FolderTables
from furlong.sources.views import delivered_ratings, starts

# Lower bound of each price band in decimal odds, in descending order.
PRICE_BANDS = (100.0, 50.0, 20.0, 10.0, 5.0, 3.0, 2.0, 1.0)


def market_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Report the actual win rate, odds-implied win rate and betting return per price band.

    ``return_per_unit`` is the mean return from staking 1 on every starter, the baseline for any
    value feature. Non-finishers count as losses, and dead heats split the payout. Odds of 1 or
    less are treated as missing and excluded.
    """
    tables = FolderTables(spark, folder)
    starts_df = starts(tables, tables.read(RACES).select("race_id", "race_date"))
    odds = col("win_odds")
    band = bucket_at_least(odds, {bound: bound for bound in PRICE_BANDS})
    metrics = {
        "starts": count("*"),
        "wins": count_if(won()),
        "win_rate": ratio(count_if(won()), count("*")),
        "implied_win_rate": avg(1 / odds),
        "return_per_unit": avg(points_if(won(), ratio(odds, col("winners")))),
    }
    return (
        with_race_aggregates(starts_df, tables.skew, {"winners": count_if(won())})
        .filter(odds > 1)
        .groupBy(band.alias("odds_from"))
        .agg(*alias_columns(metrics))
    )


def rating_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top-rated runner's yearly win rate under the delivered and in-house ratings.

    This shows whether the in-house ratings would be an improvement. Both are evaluated on runners
    rated by both sources, in races with at least two such runners, including a winner. Ties for the
    top rating are weighted equally. ``blind_win_rate`` is the random-selection baseline.
    """
    tables = FolderTables(spark, folder)
    in_house_df = rating_history(rated_results(tables), tables.skew).withColumnsRenamed(
        {"position": "final_position", "elo_before": "house"}
    )
    delivered_df = delivered_ratings(tables).select(
        *RUN_KEY, col("elo_before").alias("delivered")
    )
    races_df = (
        in_house_df.join(delivered_df.dropna(), list(RUN_KEY))
        .unpivot(
            [*RACE_ORDER, "final_position"], ["delivered", "house"], "source", "elo"
        )
        .groupBy(*RACE_ORDER, "source", "elo")
        .agg(count("*").alias("runners"), count_if(won()).alias("wins"))
        .groupBy(*RACE_ORDER, "source")
        .agg(
            max_by(col("wins") / col("runners"), "elo").alias("top_share"),
            F.sum("runners").alias("field"),
            F.sum("wins").alias("winners"),
        )
        .filter((col("field") > 1) & (col("winners") > 0))
    )
    metrics = {
        "races": count("*"),
        "top_rated_win_rate": avg("top_share"),
        "blind_win_rate": avg(col("winners") / col("field")),
    }
    return races_df.groupBy(year("race_date").alias("year"), "source").agg(
        *alias_columns(metrics)
    )
