"""Recent form features: last five results, recency and race frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, least, lit, sqrt, when

from furlong.functions.arithmetic import fill_null, ratio
from furlong.functions.racing import HORSE_LOCATION_KEY
from furlong.functions.rules import Columns, points_if, is_true, bucket_at_most
from furlong.operators.history import History, Past, compute_run_features
from furlong.sources.tables import FolderTables
from furlong.sources.views import runs

FORM_RUNS = 5

# Maps the maximum number of days since the previous run to a recency score.
RECENCY_SCORES = {14: 1.0, 28: 0.9, 42: 0.8, 60: 0.6, 90: 0.4}
STALE_RECENCY = 0.2
DEBUT_RECENCY = 0.5


def momentum(history: History, decimals: int | None = None) -> Column:
    """Return the place rate over the last five runs, linearly weighted by recency (oldest = 1)."""
    n_runs, positions = _last_five_positions(history.of(*HORSE_LOCATION_KEY))
    weighted_places = sum(
        points_if(pos <= 3, n_runs - i) for i, pos in enumerate(positions)
    )
    return ratio(weighted_places * 2, n_runs * (n_runs + 1), decimals, default=0)


def last_five(history: History) -> Columns:
    """Return average finish, strike rates, momentum and volatility over up to five latest runs."""
    n_runs, positions = _last_five_positions(history.of(*HORSE_LOCATION_KEY))
    position_sum = sum(fill_null(pos, 0) for pos in positions)
    wins = sum(points_if(pos == 1, 1) for pos in positions)
    places = sum(points_if(pos <= 3, 1) for pos in positions)
    sum_of_squares = sum(F.pow(pos, 2) for pos in positions)
    # The stddev needs all five positions; fall back to half the difference between the last two.
    stddev = ratio(sqrt(sum_of_squares * FORM_RUNS - F.pow(position_sum, 2)), n_runs, 2)
    fallback_stddev = F.abs(positions[0] - positions[1]) / 2
    return {
        "last_5_races_used": n_runs.cast("int"),
        "last_5_avg_position": ratio(position_sum, n_runs, 2),
        "last_5_win_rate": ratio(wins, n_runs, 4, default=0),
        "last_5_place_rate": ratio(places, n_runs, 4, default=0),
        "form_momentum": momentum(history, 4),
        "has_winning_form": wins > 0,
        "pos_volatility_last5": coalesce(stddev, fallback_stddev),
    }


def activity(history: History) -> Columns:
    """Return recency features and run counts for the last 60 and 90 days."""
    prior_runs = history.of(*HORSE_LOCATION_KEY)
    layoff_days = datediff("race_date", prior_runs.max(col("race_date")))
    recency_score = bucket_at_most(layoff_days, RECENCY_SCORES, STALE_RECENCY)
    runs_90d = prior_runs.count_within(90)
    return {
        "days_since_last_race": layoff_days,
        "form_recency_score": when(layoff_days.isNull(), DEBUT_RECENCY).otherwise(
            recency_score
        ),
        "has_recent_form": is_true(layoff_days <= 30),
        "extreme_staleness_flag": is_true(layoff_days > 180),
        "runs_last_60_days": prior_runs.count_within(60),
        "runs_last_90_days": runs_90d,
        "avg_days_between_runs": when(runs_90d > 1, ratio(lit(90), runs_90d, 1)),
    }


def last_five_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each runner's form over its previous five runs in the same country."""
    tables = FolderTables(spark, folder)
    return compute_run_features(runs(tables), tables.skew, last_five)


def layoff_and_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days since the last race and recent race frequency for each runner."""
    tables = FolderTables(spark, folder)
    return compute_run_features(runs(tables), tables.skew, activity)


def _last_five_positions(prior_runs: Past) -> tuple[Column, list[Column]]:
    """Return the prior run count (capped at five) and the last five positions, latest first."""
    position = col("final_position")
    positions = [
        prior_runs.previous(position, offset) for offset in range(1, FORM_RUNS + 1)
    ]
    return least(prior_runs.count(), lit(FORM_RUNS)), positions
