"""Tests for table rebuilds, swaps, publishing and the weekly refresh, with a focus on failures."""

from __future__ import annotations
from pathlib import Path

import pytest
from furlong.jobs.export import export_csv, export_folder
from furlong.jobs.restore import restore
from furlong.sources import files, schemas
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables


@pytest.fixture
def tables(spark, meetings, tmp_path) -> FolderTables:
    meetings.race("r1", "2024-03-02", "ace", "bolt")
    meetings.race("r2", "2024-03-09", "bolt")
    meetings.add(schemas.TRAINING, race_id="r1", horse_slug="ace", position_800m=3)
    return meetings.tables(spark, tmp_path / "source")


@pytest.fixture
def serving(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "serving"))


def test_export_overwrites_previous_export(spark, store):
    export_csv(spark.range(5), store, "numbers")
    assert export_csv(spark.range(2), store, "numbers")["records"] == 2
    contents = [
        path.read_text() for path in Path(export_folder(store, "numbers")).glob("*.csv")
    ]
    assert sorted("".join(contents).split()) == ["0", "1"]
