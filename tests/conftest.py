"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from furlong.operators.skew import ROWS_PER_PARTITION_SETTING, ROWS_PER_TASK_SETTING
from furlong.session import build_session
from furlong.sources.store import TableStore
from tests.racing import RacingDataBuilder, build_edge_case_meetings

# On tiny tables, code generation and adaptive execution cost more than the query itself.
INTERPRETED_MODE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "2",
    }
    session = build_session("furlong tests", settings | INTERPRETED_MODE_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return build_edge_case_meetings().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def meetings() -> RacingDataBuilder:
    """Return an empty racing data builder for a test to populate."""
    return RacingDataBuilder()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """Return an empty table store."""
    return TableStore(spark, str(tmp_path / "lake"))


def scanned_files(df: DataFrame) -> list[str]:
    """Return the files Spark scans. ``inputFiles`` would also include pruned partitions."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    tasks = [
        task
        for i in range(scans.size())
        for task in scans.apply(i).inputRDD().partitions()
    ]
    return [file.urlEncodedPath() for task in tasks for file in task.files()]


@pytest.fixture
def files_read(monkeypatch: pytest.MonkeyPatch) -> dict[str, set[int]]:
    """Record the partitions scanned through ``TableStore.load``, keyed by table."""
    partitions_by_table = defaultdict(set)
    original_load = TableStore.load

    def load_spy(*args):
        df = original_load(*args)
        paths = " ".join(scanned_files(df))
        for table, partition in re.findall(r"/data/(\w+)-\w+/partition=(\d+)/", paths):
            partitions_by_table[table].add(int(partition))
        return df

    monkeypatch.setattr(TableStore, "load", load_spy)
    return partitions_by_table


@pytest.fixture
def compiled(spark: SparkSession) -> Iterator[None]:
    """Enable code generation and adaptive query execution, as on a cluster."""
    for setting in INTERPRETED_MODE_SETTINGS:
        spark.conf.unset(setting)
    yield
    for setting, value in INTERPRETED_MODE_SETTINGS.items():
        spark.conf.set(setting, value)


@pytest.fixture
def tiny_partitions(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans: size partitions by row count and disable auto-broadcast joins."""
    settings = {
        ROWS_PER_PARTITION_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so frequent horses, people and races count as hot keys."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "25")
    yield
    spark.conf.unset(ROWS_PER_TASK_SETTING)
