"""Test that each audit shuffle includes at most one of the horse, jockey and trainer keys."""

from __future__ import annotations

from furlong.reports.audit import point_in_time_audit
from tests.compare import assert_frames_equal, expected
from tests.large.shuffles import shuffled_columns


def test_each_shuffle_has_at_most_one_entity_key(spark, awkward, shuffles):
    audit_df = point_in_time_audit(spark, awkward)
    entity_keys = {"horse_slug", "jockey_slug", "trainer_slug"}
    assert (
        max(len(entity_keys & columns) for columns in shuffled_columns(audit_df)) == 1
    )
    assert_frames_equal(audit_df, expected("point_in_time_audit", awkward))
