"""Tests that streams match batch results regardless of arrival order, batching or crashes."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from furlong.sources.schemas import RACES, RESULTS, SECTIONALS
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables
from furlong.streaming.feed import TriggerConfig
from furlong.streaming.form import live_form, start_live_form
from furlong.streaming.ingest import ingest_outcomes, start_ingest
from furlong.streaming.matching import sectional_matches, start_matching
from furlong.streaming.ratings import LIVE_CAREERS, LIVE_RATINGS, start_live_ratings
from tests.compare import assert_frames_equal, index_by_key, expected
from tests.racing import build_edge_case_meetings, write_rows

ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)

STREAMS = {
    "stream_results_ingest": (start_ingest, ingest_outcomes),
    "stream_current_form": (start_live_form, live_form),
    "stream_elo_ratings": (start_live_ratings, lambda store: store.read(LIVE_RATINGS)),
    "stream_sectional_match": (start_matching, sectional_matches),
}


class CrashingStore(TableStore):
    """A store that raises after committing, before Spark checkpoints the batch as complete."""

    def commit(self, tables, notes=None):
        super().commit(tables, notes)
        raise OSError("the machine went down")


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward, store, tmp_path, name
):
    start_stream, read_output = STREAMS[name]
    rows = build_edge_case_meetings().rows
    tables = FolderTables(spark, str(tmp_path))
    write_rows(RACES, rows[RACES], tmp_path / "races.parquet")
    for feed in (RESULTS, SECTIONALS):
        random.Random(5).shuffle(rows[feed])

    def write_input_files(part: int) -> None:
        for feed in (RESULTS, SECTIONALS):
            write_rows(
                feed,
                rows[feed][part::3],
                tmp_path / f"{feed}.parquet" / f"{part}.parquet",
            )

    write_input_files(0)
    with pytest.raises(StreamingQueryException, match="went down"):
        start_stream(tables, CrashingStore(spark, store.root)).awaitTermination()
    write_input_files(1)
    write_input_files(2)
    start_stream(tables, store, ONE_FILE_AT_A_TIME).awaitTermination()
    assert_frames_equal(read_output(store), expected(name, awkward))


@pytest.mark.parametrize("name", STREAMS)
def test_micro_batch_reads_only_affected_partitions(
    spark, meetings, store, files_read, tmp_path, name
):
    for index in range(36):
        meetings.race(f"r{index}", f"{2021 + index // 12}-{index % 12 + 1:02}-02")
        for position, horse in enumerate(("ace", f"rival-{index}"), start=1):
            meetings.result(f"r{index}", horse, position, horse_number=str(position))
            meetings.add(SECTIONALS, race_id=f"r{index}", horse_number=position)
    feeds, (start_stream, read_output) = (
        FolderTables(spark, str(tmp_path / "feeds")),
        STREAMS[name],
    )
    write_rows(RACES, meetings.rows[RACES], tmp_path / "feeds" / "races.parquet")
    for index, part in enumerate((slice(-1), slice(-1, None))):
        for feed in (RESULTS, SECTIONALS):
            write_rows(
                feed,
                meetings.rows[feed][part],
                Path(feeds.path(feed), f"{index}.parquet"),
            )
        files_read.clear()
        start_stream(feeds, store).awaitTermination()

    # The late-arriving result also changes its only opponent's rating, so two careers are read.
    assert len(files_read.pop(LIVE_CAREERS, ())) <= 2
    assert files_read and all(
        len(partitions) == 1 for partitions in files_read.values()
    )
    assert_frames_equal(
        read_output(store), expected(name, meetings.write(tmp_path / "whole"))
    )


def test_ingests_file_with_old_modification_time(spark, meetings, store, tmp_path):
    meetings.race("r1", "2024-03-02", "ace", "bolt")
    write_rows(RACES, meetings.rows[RACES], tmp_path / "races.parquet")
    for row, age_in_days in zip(meetings.rows[RESULTS], (0, 400)):
        path = tmp_path / "race_results.parquet" / f"{age_in_days}.parquet"
        write_rows(RESULTS, [row], path)
        os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        start_ingest(FolderTables(spark, str(tmp_path)), store).awaitTermination()
    assert ingest_outcomes(store).count() == 2


def test_superseded_result_is_retracted_from_jockey_form(
    spark, meetings, store, tmp_path
):
    meetings.race("r1", "2024-03-02")
    write_rows(RACES, meetings.rows[RACES], tmp_path / "races.parquet")
    original = meetings.result("r1", "ace", 1, jockey_slug="booked")
    duplicate = meetings.result("r1", "ace", 4, jockey_slug="misread")
    for part, rows in enumerate(([duplicate], [original, duplicate])):
        write_rows(RESULTS, rows, tmp_path / "race_results.parquet" / f"{part}.parquet")
        start_live_form(FolderTables(spark, str(tmp_path)), store).awaitTermination()
    form_by_slug = index_by_key(live_form(store), "slug")
    assert {slug: (row.runs, row.wins) for slug, row in form_by_slug.items()} == {
        "ace": (1, 1),
        "booked": (1, 1),
    }
