"""Tests against hand-calculated values, to catch bugs shared with the reference SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from furlong.reports.calibration import market_calibration, rating_source_comparison
from furlong.reports.coverage import rail_parse_coverage
from furlong.snapshots.review import in_race_review
from furlong.sources.schemas import RATINGS, SECTIONALS
from tests.compare import index_by_key

# Expected features for Ace before its fourth race, after finishing first, fourth and second.
EXPECTED_BEFORE_FOURTH_RUN = {
    "career": {
        "total_races": 3,
        "places": 2,
        "win_percentage": 33.33,
        "days_since_metro_win": 49,
    },
    "form": {
        "last_5_avg_position": 2.33,
        "form_momentum": 0.6667,
        "days_since_last_race": 14,
    },
    "class": {"class_rating": 75, "class_change": 25, "is_stepping_up": True},
    "suitability": {
        "track_win_rate": 0.5,
        "weight_vs_avg": 1,
        "distance_variance": 200,
    },
    "going": {"horse_wet_track_runs": 2, "wet_dry_preference_score": -1},
    "people": {
        "jockey_win_rate": 0.6667,
        "trainer_win_rate": 0.4,
        "trainer_avg_position_50": 2,
    },
    "partnership": {
        "jockey_horse_connection_races": 2,
        "total_connection_score": 0.45001,
    },
    "market": {
        "odds_rank_in_race": 2,
        "odds_implied_probability": 0.25,
        "is_favorite": False,
    },
    "rating": {"horse_elo": 1320, "elo_x_jockey_win_rate": 1.1 * 0.6667},
    "barrier": {
        "rail_out_metres": 3,
        "effective_barrier": 6,
        "barrier_advantage_rail_adjusted": 1,
    },
    # The second run has no 800 m position, and the third has only placeholder values.
    "pace": {"avg_late_surge": 2, "avg_pos_400m": 2.5},
    "timing": {"avg_sectional_400m": 24, "early_vs_mid_pace_change": -1},
    "interactions": {"form_x_class": 0.6667 * 0.75},
}


def test_review_reports_gains_as_positive_and_missing_data_as_null(
    spark, meetings, tmp_path
):
    meetings.race("r1", "2024-03-02", race_distance=1600)
    for place in range(1, 10):
        meetings.result("r1", f"horse-{place}", place, horse_number=str(place))
    meetings.rows["race_results"][-1]["position"] = 12
    for place, (pos_400m, pos_800m) in {2: (8, 3), 3: (99, 99), 4: (1, 11)}.items():
        positions = {
            "position_400m": pos_400m,
            "position_800m": pos_800m,
            "finish_position": place,
        }
        meetings.add(SECTIONALS, race_id="r1", horse_number=place, **positions)
    review_df = in_race_review(spark, meetings.write(tmp_path)).select(
        "horse_slug",
        "position_change_800_400",
        "position_change_400_finish",
        "best_late_improvement",
        "early_speed_rating",
        "finish_speed_rating",
        "speed_rating",
    )
    metrics = {
        horse: row[1:] for horse, row in index_by_key(review_df, "horse_slug").items()
    }
    assert metrics["horse-2"] == (5, 6, 1, 0.75, 0.875, None)
    assert metrics["horse-3"] == (None, None, None, None, 0.75, None)
    assert metrics["horse-4"] == (-10, -3, 7, 0, 0.625, None)
    assert metrics["horse-9"] == (None, None, None, None, 0, None)


def test_rail_parse_coverage_counts_notes_by_category(spark, meetings, tmp_path):
    notes = [
        "RAIL - True",
        "RAIL - Out 3m",
        "RAIL - +4.5m",
        "RAIL - see stewards",
        "Fine day",
    ]
    for index, note in enumerate(notes):
        meetings.race(f"r{index}", "2024-03-02", track_info=note)
    assert rail_parse_coverage(spark, meetings.write(tmp_path)).first().asDict() == {
        "total": 5,
        "true_count": 1,
        "out_count": 2,
        "non_rail": 1,
        "rail_unparsed": 1,
        "true_pct": 20,
        "out_pct": 40,
        "parseable_pct": 60,
    }


def test_non_finisher_loses_stake_and_dead_heat_pays_half(spark, meetings, tmp_path):
    meetings.race("r1", "2024-03-02")
    starters = {
        "ace": (1, 4.0),
        "bolt": (1, 20.0),
        "comet": (99, 4.0),
        "dash": (3, 0.0),
    }
    for horse, (position, odds) in (starters | {"scratched": (None, 4.0)}).items():
        meetings.result("r1", horse, position, win_odds=odds)
    assert sorted(market_calibration(spark, meetings.write(tmp_path)).collect()) == [
        (3.0, 2, 1, 0.5, 0.25, 1.0),
        (20.0, 1, 1, 1.0, 0.05, 10.0),
    ]


def test_rating_sources_are_evaluated_on_top_rated_horse(spark, meetings, tmp_path):
    # The in-house ratings are tied before the first race and favour its winner in the second.
    for race_id, day in {"r1": "2024-03-02", "r2": "2024-03-09"}.items():
        meetings.race(race_id, day, "ace", "bolt", "unrated")
        for horse, rating in {"ace": 1100, "bolt": 1300}.items():
            key = {
                "race_id": race_id,
                "horse_slug": horse,
                "race_date": date.fromisoformat(day),
            }
            meetings.add(RATINGS, **key, elo_before=Decimal(rating))
    assert sorted(
        rating_source_comparison(spark, meetings.write(tmp_path)).collect()
    ) == [
        (2024, "delivered", 2, 0.0, 0.5),
        (2024, "house", 2, 0.75, 0.5),
    ]
