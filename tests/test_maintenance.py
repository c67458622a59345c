"""Tests for table maintenance jobs: stored output, job reports and idempotency."""

from __future__ import annotations

from datetime import UTC, datetime

from furlong.jobs import incremental
from furlong.jobs.base_table import rebuild_base
from furlong.jobs.clean import remove_leaks
from furlong.jobs.registry import register_missing_horses
from furlong.sources.schemas import (
    HORSES,
    MEETINGS,
    RACES,
    RATINGS,
    RESULTS,
    SECTIONALS,
    TRAINING,
)
from furlong.sources.tables import FolderTables
from tests.compare import assert_frames_equal, index_by_key, expected


def test_remove_leaks_is_idempotent(spark, awkward, store):
    tables = FolderTables(spark, awkward)
    leakage_columns = ["prize_money", "position_800m", "position_400m"]
    assert remove_leaks(tables, store)["dropped"] == leakage_columns
    assert remove_leaks(tables, store) == {"dropped": [], "columns": 14}
    assert_frames_equal(
        store.read(TRAINING), tables.read(TRAINING).drop(*leakage_columns)
    )


def test_horse_registration_is_idempotent_and_assigns_unique_ids(spark, awkward, store):
    tables = FolderTables(spark, awkward)
    inserted_count = register_missing_horses(tables, store)["inserted"]
    assert len(index_by_key(store.read(HORSES), "id")) == inserted_count + 2
    assert store.read(HORSES).filter("created_at IS NULL").isEmpty()
    assert register_missing_horses(tables, store) == {"inserted": 0}


def test_incremental_refreshes_match_full_rebuild(spark, awkward, store):
    tables = FolderTables(spark, awkward)
    for year in (2018, 2021, 2025):
        incremental.refresh_features(tables, store, datetime(year, 1, 1, tzinfo=UTC))
    incremental.refresh_features(tables, store)
    reference = expected("incremental_feature_refresh", awkward).drop_columns("change")
    assert_frames_equal(
        store.read(incremental.RUN_FEATURES).select(reference.column_names), reference
    )


def test_refresh_writes_only_rows_affected_by_late_result(
    spark, meetings, store, tmp_path
):
    meetings.race("r1", "2024-03-02", "bolt")
    meetings.race("r2", "2024-03-09", "ace", "comet")
    meetings.result("r1", "ace", 1, scraped_at=datetime(2025, 8, 1, tzinfo=UTC))
    tables = meetings.tables(spark, tmp_path)
    incremental.refresh_features(tables, store, incremental.INITIAL_WATERMARK)

    assert incremental.refresh_features(tables, store)["rows_written"] == 3
    version = store.version(incremental.RUN_FEATURES)
    assert incremental.refresh_features(tables, store)["rows_written"] == 0
    assert store.version(incremental.RUN_FEATURES) == version
    rows = index_by_key(store.load(version), "race_id", "horse_slug")
    assert (len(rows), rows["r1", "bolt"].total_runners, rows["r2", "ace"].wins) == (
        4,
        2,
        1,
    )


def test_results_stay_pending_until_their_race_arrives(
    spark, meetings, store, tmp_path
):
    meetings.race("r2", "2024-04-09", "ace", "comet")
    meetings.result("r1", "ace", 1)
    meetings.result("r1", "bolt", 2)
    report = incremental.refresh_features(
        meetings.tables(spark, tmp_path / "first"), store
    )
    assert (report["rows_written"], report["pending"]) == (2, 2)

    meetings.race("r1", "2024-03-02")
    report = incremental.refresh_features(
        meetings.tables(spark, tmp_path / "second"), store
    )
    assert (report["rows_written"], report["pending"]) == (3, 0)
    reference = expected(
        "incremental_feature_refresh", tmp_path / "second"
    ).drop_columns("change")
    assert_frames_equal(
        store.read(incremental.RUN_FEATURES).select(reference.column_names), reference
    )


def test_refresh_prunes_earlier_month_partitions(
    spark, meetings, store, files_read, tmp_path
):
    for month in range(1, 7):
        meetings.race(f"r{month}", f"2024-0{month}-02", "ace", "bolt")
    meetings.result("r5", "comet", 3, scraped_at=datetime(2025, 8, 1, tzinfo=UTC))
    meetings.result("r5", "ace", 2, id=0, scraped_at=datetime(2025, 8, 1, tzinfo=UTC))
    tables = meetings.tables(spark, tmp_path)
    incremental.refresh_features(tables, store, incremental.INITIAL_WATERMARK)

    files_read.clear()
    incremental.refresh_features(tables, store)
    assert files_read[incremental.RUN_FEATURES] == {202405, 202406}
    last_run = index_by_key(
        store.read(incremental.RUN_FEATURES), "race_id", "horse_slug"
    )["r6", "ace"]
    assert (last_run.total_races, last_run.wins) == (5, 4)
