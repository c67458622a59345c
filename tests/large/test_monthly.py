"""Tests for the staging tables that let the monthly job free disk space between steps."""

from __future__ import annotations
from furlong.sources.scratch import ScratchFolder
from tests.large.shuffles import shuffled_columns


def test_bucketed_staging_tables_join_without_shuffle(spark, tiny_partitions):
    with ScratchFolder(spark, "test") as scratch:
        left_df, right_df = (
            scratch.bucketed(spark.range(size), "id", 3) for size in (20, 30)
        )
        assert not shuffled_columns(left_df.join(right_df, "id"))
        assert left_df.join(right_df, "id").count() == 20
    assert not spark.catalog.listTables(pattern="furlong_stage*")
