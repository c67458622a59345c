"""Test that an incremental refresh shuffles stored runs only as its grouping keys require."""

from __future__ import annotations

from furlong.jobs.incremental import incremental_feature_refresh
from tests.compare import assert_frames_equal, expected


def test_run_counts_reuse_restart_point_join_partitioning(spark, awkward, shuffles):
    refreshed_df = incremental_feature_refresh(spark, awkward)
    assert 0 < sum("old" in columns for columns in shuffles) <= 4
    assert_frames_equal(refreshed_df, expected("incremental_feature_refresh", awkward))
