"""Test that the in-race review reuses the partitioning of runs when joining its feeds."""

from __future__ import annotations

from furlong.snapshots.review import in_race_review
from tests.compare import assert_frames_equal, expected
from tests.large.shuffles import shuffled_columns


def test_runs_are_shuffled_once_for_both_feed_joins(spark, awkward, shuffles):
    review_df = in_race_review(spark, awkward)
    all_shuffles = [*shuffles, *shuffled_columns(review_df)]
    assert sum({"horse_slug", "horse_name"} <= columns for columns in all_shuffles) == 1
    assert_frames_equal(review_df, expected("in_race_review", awkward))
