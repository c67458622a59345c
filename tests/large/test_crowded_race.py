"""Test that horse history shuffle partitions scale with row count, even with an oversized race."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from furlong.sources.schemas import RESULTS
from furlong.sources.tables import FolderTables

pytestmark = pytest.mark.usefixtures("tiny_partitions")

# Matches the keys of shuffles with one row per run. The others hold per-race or per-era aggregates.
RUN_KEY_PATTERN = r"race_id.*horse_slug|_salt|_piece|^horse_slug#\d+$"


def partition_counts(df: DataFrame, key_pattern: str) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\((.*?), (\d+)\)", plan)
    return [int(count) for keys, count in shuffles if re.search(key_pattern, keys)]


@pytest.fixture
def season(meetings):
    for race in range(300):
        horses = (f"horse-{(race * 7 + place) % 900}" for place in range(10))
        meetings.race(f"race-{race}", f"2024-03-{race % 28 + 1:02}", *horses)
    return meetings


def test_partition_count_is_capped_by_row_count(spark, season, tmp_path, monkeypatch):
    monkeypatch.setattr(FolderTables, "stored_bytes", lambda *_: 10**12)
    assert season.tables(spark, tmp_path).skew.partitions <= len(season.rows[RESULTS])
