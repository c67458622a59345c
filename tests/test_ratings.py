"""Tests that ratings match a sequential, race-by-race reference implementation."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import groupby

import pytest
from furlong.ratings.opponents import rate_against_opponents
from furlong.sources.tables import FolderTables
from tests.compare import index_by_key, expected


def compute_reference_ratings(runs: list[dict]) -> dict:
    """Compute opponent-aware Elo ratings before and after each run, one race at a time."""
    current, history = defaultdict(lambda: 1200), {}
    runs = sorted(runs, key=lambda run: (run["race_date"], run["race_id"]))
    for race_id, runners in groupby(runs, lambda run: run["race_id"]):
        positions = {run["horse_slug"]: run["final_position"] for run in runners}
        before = {horse: current[horse] for horse in positions}
        for horse, position in positions.items():
            if opponents := [opponent for opponent in positions if opponent != horse]:
                points = sum(
                    (positions[opp] > position) + (positions[opp] == position) / 2
                    for opp in opponents
                )
                rating_diff = (
                    sum(before[opp] for opp in opponents) / len(opponents)
                    - before[horse]
                )
                delta = round(
                    32
                    * (points / len(opponents) - 1 / (1 + 10 ** (rating_diff / 400))),
                    9,
                )
                rounded_delta = int(math.copysign(math.floor(abs(delta) + 0.5), delta))
                current[horse] = min(max(before[horse] + rounded_delta, 600), 2200)
            history[race_id, horse] = (before[horse], current[horse])
    return history


@pytest.mark.parametrize(
    "stint_runs", [256, 40], ids=["whole careers", "split careers"]
)
def test_iterative_ratings_converge_to_sequential_reference(
    spark, awkward, caplog, stint_runs
):
    caplog.set_level("INFO", "furlong.ratings.opponents")
    ratings_df = rate_against_opponents(FolderTables(spark, awkward), stint_runs)
    rows = index_by_key(ratings_df, "race_id", "horse_slug")
    ratings = {key: (row.elo_before, row.elo_after) for key, row in rows.items()}
    assert ratings == compute_reference_ratings(
        expected("rebuild_base_table", awkward).to_pylist()
    )
    replay_counts = [
        record.args[1] for record in caplog.records if record.msg.startswith("sweep")
    ]
    assert replay_counts == sorted(replay_counts, reverse=True) and replay_counts[
        -1
    ] < replay_counts[0] == len(rows)
