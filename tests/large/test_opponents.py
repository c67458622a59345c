"""Test that Elo iterations shuffle rating deltas without reshuffling the runs."""

from __future__ import annotations

from furlong.ratings.opponents import rate_against_opponents
from furlong.sources.tables import FolderTables
from tests.compare import index_by_key, expected
from tests.test_ratings import compute_reference_ratings


def test_run_columns_are_not_reshuffled_each_iteration(spark, awkward, shuffles):
    rows = index_by_key(
        rate_against_opponents(FolderTables(spark, awkward)), "race_id", "horse_slug"
    )
    assert sum("score" in columns for columns in shuffles) == 2
    ratings = {key: (row.elo_before, row.elo_after) for key, row in rows.items()}
    assert ratings == compute_reference_ratings(
        expected("rebuild_base_table", awkward).to_pylist()
    )
