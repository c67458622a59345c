"""Historical performance features for jockeys, trainers and their partnerships.

A trainer often has several runners in one race. These are excluded from each other's history.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from furlong.functions.arithmetic import fill_null, ratio
from furlong.functions.racing import (
    HORSE_LOCATION_KEY,
    PERSON_ROLES,
    RUN_KEY,
    placed,
    won,
)
from furlong.functions.rules import Columns, points_if
from furlong.operators.history import History, Past, compute_run_features
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import FORM_COLUMNS, entries, runs

# Rolling window sizes, in runs, for each role's recent form.
FORM_WINDOW_SIZES = {"jockey": (20, 50), "trainer": (50, 100)}
MIDFIELD_POSITION = 6.0

BOOKING_COLUMNS = {"jockey": "jockey_total_rides", "trainer": "trainer_total_runners"}
NEWCOMER_BOOKING_THRESHOLD = 10


class PartnershipThresholds(NamedTuple):
    """Run count and win rate thresholds for a strong partnership."""

    min_runs: int
    win_share_above: float

    def is_met(self, n_runs: Column, wins: Column) -> Column:
        """Return whether a partnership meets both thresholds."""
        win_rate = ratio(wins, n_runs, default=0)
        return (n_runs >= self.min_runs) & (win_rate > self.win_share_above)


# Keyed by the role of the jockey's partner.
STRONG_PARTNERSHIP_THRESHOLDS = {
    "horse": PartnershipThresholds(3, 0.2),
    "trainer": PartnershipThresholds(5, 0.15),
}


def people_record(history: History, roles: Sequence[str] = PERSON_ROLES) -> Columns:
    """Return each role's prior run count, win rate and place rate in the same country."""
    features = {}
    for role in roles:
        prior_runs = prior_runs_in_location(history, role)
        features[f"{role}_prior_runs"] = _null_if_missing_slug(role, prior_runs.count())
        features[f"{role}_win_rate"] = _null_if_missing_slug(
            role, prior_runs.rate(won())
        )
        features[f"{role}_place_rate"] = _null_if_missing_slug(
            role, prior_runs.rate(placed())
        )
    return features


def people_at_track(history: History, roles: Sequence[str] = PERSON_ROLES) -> Columns:
    """Return each role's prior win rate at the same track."""
    rates = {
        role: history.of(f"{role}_slug", "track_name").rate(won()) for role in roles
    }
    return {
        f"{role}_track_win_rate": _null_if_missing_slug(role, rate)
        for role, rate in rates.items()
    }


def bookings(history: History) -> Columns:
    """Return prior jockey and trainer booking counts across all locations, with newcomer flags."""
    counts = {
        role: _null_if_missing_slug(role, history.of(f"{role}_slug").count())
        for role in PERSON_ROLES
    }
    return {BOOKING_COLUMNS[role]: count for role, count in counts.items()} | {
        f"new_{role}_flag": fill_null(count, 0) < NEWCOMER_BOOKING_THRESHOLD
        for role, count in counts.items()
    }


def booking_history(
    tables: RacingTables, keep: Sequence[str] = ("result_id",)
) -> DataFrame:
    """Compute booking counts per ``result_id``, including scratched and duplicate entries."""
    return compute_run_features(entries(tables), tables.skew, bookings, keep=keep)


def rolling_positions(history: History, roles: Sequence[str] = PERSON_ROLES) -> Columns:
    """Return each role's rolling average finish positions in the same country."""
    features = {}
    for role in roles:
        prior_runs = prior_runs_in_location(history, role)
        for window_size in FORM_WINDOW_SIZES[role]:
            avg = prior_runs.recent_mean(
                col("final_position"), window_size, 2, MIDFIELD_POSITION
            )
            features[f"{role}_avg_position_{window_size}"] = _null_if_missing_slug(
                role, avg
            )
    return features


def jockey_with_horse(history: History) -> Columns:
    """Return jockey-horse partnership features from prior runs in the same country."""
    return _partnership_features(
        "horse", "jockey", history.of(*HORSE_LOCATION_KEY, "jockey_slug")
    )


def jockey_with_trainer(history: History) -> Columns:
    """Return jockey-trainer partnership features from prior runs."""
    return _partnership_features(
        "trainer", "trainer", history.of("jockey_slug", "trainer_slug")
    )


def connection_score() -> Columns:
    """Combine the jockey-horse and jockey-trainer features into a weighted score."""
    score = (
        fill_null("jockey_horse_connection_win_rate", 0) * 0.5
        + fill_null("jockey_trainer_connection_win_rate", 0) * 0.3
        + points_if(col("strong_jockey_connection"), 0.1)
        + points_if(col("strong_trainer_connection"), 0.1)
    )
    return {"total_connection_score": score}


def prior_runs_in_location(history: History, role: str) -> Past:
    """Return the prior runs of the horse, jockey or trainer in the same country."""
    return history.of(f"{role}_slug", "location")


def jockey_trainer_prior_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pre-race win and place rates for each runner's jockey and trainer."""
    tables = FolderTables(spark, folder)
    return compute_run_features(_staged_runs(tables), tables.skew, people_record)


def jockey_trainer_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overall booking counts and track win rates for each runner's jockey and trainer."""
    tables = FolderTables(spark, folder)
    track_rates_df = compute_run_features(
        runs(tables), tables.skew, people_at_track, keep=[*RUN_KEY, "result_id"]
    )
    return track_rates_df.join(booking_history(tables), "result_id").drop("result_id")


def rolling_finish_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling average finish positions for each runner's jockey and trainer."""
    tables = FolderTables(spark, folder)
    return compute_run_features(_staged_runs(tables), tables.skew, rolling_positions)


def connection_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute jockey-horse and jockey-trainer partnership features for each runner."""
    tables = FolderTables(spark, folder)
    df = compute_run_features(
        _staged_runs(tables), tables.skew, jockey_with_horse, jockey_with_trainer
    )
    return df.withColumns(connection_score())


def _staged_runs(tables: RacingTables) -> DataFrame:
    """Materialize only the columns these features need, because splitting scans them twice."""
    runs_df = runs(tables).select("result_id", "location", *FORM_COLUMNS)
    return ScratchFolder(tables.spark, "runs").stage(runs_df)


def _partnership_features(partner: str, flag_role: str, prior_runs: Past) -> Columns:
    n_runs = prior_runs.count()
    wins = prior_runs.count(won())
    features = {
        f"jockey_{partner}_connection_races": n_runs,
        f"jockey_{partner}_connection_wins": wins,
        f"jockey_{partner}_connection_win_rate": prior_runs.rate(won()),
        f"strong_{flag_role}_connection": STRONG_PARTNERSHIP_THRESHOLDS[partner].is_met(
            n_runs, wins
        ),
    }
    has_both_slugs = col("jockey_slug").isNotNull() & col(f"{partner}_slug").isNotNull()
    return {name: when(has_both_slugs, value) for name, value in features.items()}


def _null_if_missing_slug(role: str, value: Column) -> Column:
    """Return null where the role's slug is null, since those runs do not belong to one person."""
    return when(col(f"{role}_slug").isNotNull(), value)
