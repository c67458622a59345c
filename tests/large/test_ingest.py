"""Test that results ingestion minimizes full-row shuffles."""

from __future__ import annotations

from furlong.streaming.ingest import stream_results_ingest
from tests.compare import assert_frames_equal, expected


def test_shuffles_full_rows_only_for_validation_and_write(
    spark, awkward, shuffles, compiled
):
    ingested_df = stream_results_ingest(spark, awkward)
    assert sum("horse_name" in columns for columns in shuffles) == 2
    assert_frames_equal(ingested_df, expected("stream_results_ingest", awkward))
