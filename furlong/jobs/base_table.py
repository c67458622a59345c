"""Build the training base table: one row per run, with track details and keys but no features."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furlong.functions.racing import RUN_KEY
from furlong.jobs.versions import back_up
from furlong.plans.base import base_rows, published_values
from furlong.sources.schemas import RACES, RESULTS, TRACKS
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import runs

logger = logging.getLogger(__name__)

BASE = "race_training_base"

SUMMARY_COLUMNS = (
    *RUN_KEY,
    "race_date",
    "final_position",
    "track_name",
    "location",
    "track_category",
    "track_direction",
    "track_type",
    "horse_name",
    "horse_location_slug",
    "jockey_location_slug",
    "trainer_location_slug",
    "prize_money",
    "total_runners",
    "barrier_position",
)


def rebuild_base(tables: RacingTables, store: TableStore) -> dict[str, Any]:
    """Back up the training table, overwrite the base table and report row counts per category."""
    tables.require(RESULTS, RACES, TRACKS)
    back_up(tables, store)
    base_df = store.save(BASE, base_rows(runs(tables)).withColumns(published_values()))
    category_counts = dict(base_df.groupBy("track_category").count().collect())
    report = {
        "records": sum(category_counts.values()),
        "records_per_category": category_counts,
    }
    logger.info("rebuilt the base table: %s", report)
    return report


def rebuild_base_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the base table in a scratch store and return its summary columns."""
    store = TableStore.scratch(spark, "base-table")
    rebuild_base(FolderTables(spark, folder), store)
    return store.read(BASE).select(*SUMMARY_COLUMNS)
