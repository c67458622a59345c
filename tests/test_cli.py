"""Test that the CLI runs jobs and reports their status."""

from __future__ import annotations

import json
from unittest.mock import MagicMock

import pytest

from furlong.cli import main
from furlong.sources import schemas
from furlong.sources.jdbc import Database


@pytest.fixture
def furlong(spark, store, capsys):
    def run_cli(*args: str) -> tuple[int, dict]:
        exit_code = main([*args, "--lake", store.root])
        return exit_code, json.loads(capsys.readouterr().out)

    return run_cli


def test_cli_workflow_from_pull_to_rollback(furlong, meetings, tmp_path):
    meetings.race("r1", "2024-03-02", "ace", "bolt")
    meetings.add(schemas.TRAINING, race_id="r1", horse_slug="ace")
    exit_code, pull_report = furlong(
        "pull", "--source", meetings.write(tmp_path / "source")
    )
    assert (exit_code, pull_report[schemas.RESULTS]["loaded_rows"]) == (0, 2)
    assert furlong("rollback") == (1, {"status": "failed"})
    assert "has no table" in furlong("swap")[1]["error"]
    assert furlong("shadow", "--row-floor", "2")[1]["status"] == "swapped"
    assert furlong("rollback") == (0, {"status": "completed"})
    assert furlong("register-horses") == (0, {"inserted": 2})
    assert len(furlong("preview", schemas.HORSES)[1]["rows"]) == 2

    _, lake_status = furlong("status")
    row_counts = {
        table["table_name"]: table["row_count"] for table in lake_status["tables"]
    }
    assert (row_counts[schemas.TRAINING], row_counts[f"{schemas.TRAINING}_failed"]) == (
        1,
        2,
    )
    assert lake_status["latest_steps"][0]["step"] == "swap"


def test_jdbc_read_is_partitioned_by_id_range_and_repr_hides_url():
    # The URL and password are dummy values; no connection is made.
    url = "jdbc:postgresql://db.invalid/racing?password=made-up"
    mock_spark = MagicMock()
    mock_spark.read.jdbc.return_value.first.return_value = (10, 99)
    database = Database(mock_spark, url, connections=4)
    database.read(schemas.RESULTS)
    mock_spark.read.option.return_value.jdbc.assert_called_with(
        url, schemas.RESULTS, "id", 10, 100, 4
    )
    assert "made-up" not in repr(database)
