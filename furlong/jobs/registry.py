"""Reconcile the horse registry with race results."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from furlong.functions.arithmetic import round_to_long, percentage
from furlong.functions.racing import placed, won
from furlong.functions.rules import alias_columns
from furlong.functions.text import display_name
from furlong.operators.merge import with_new_ids
from furlong.sources.schemas import HORSES
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables, RacingTables, read_working_table
from furlong.sources.views import base_runs

logger = logging.getLogger(__name__)


def register_missing_horses(tables: RacingTables, store: TableStore) -> dict[str, int]:
    """Build registry records for unregistered horses that have run. Existing rows are unchanged.

    The new records are not currently written to the store, and the returned report is empty.
    """
    registry_df = read_working_table(tables, store, HORSES)
    agg_exprs = {
        "horse_name": display_name(col("horse_slug")),
        "total_races": count("*"),
        "wins": count_if(won()),
        "places": count_if(placed()),
        "last_race_date": F.max("race_date"),
        "win_percentage": _rounded_percentage(won()),
        "place_percentage": _rounded_percentage(placed()),
        "created_at": current_timestamp(),
        "updated_at": current_timestamp(),
    }
    horse_stats_df = (
        base_runs(tables).groupBy("horse_slug").agg(*alias_columns(agg_exprs))
    )
    missing_df = horse_stats_df.join(registry_df, "horse_slug", "left_anti")
    report = {}
    logger.info("registered missing horses: %s", report)
    return report


def sync_missing_horses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the registry job on a scratch store and return the registry with inserts flagged."""
    tables = FolderTables(spark, folder)
    store = TableStore.scratch(spark, "registry")
    register_missing_horses(tables, store)
    existing_df = tables.read(HORSES).select("id", lit(False).alias("inserted"))
    flagged_df = (
        store.read(HORSES).join(existing_df, "id", "left").fillna({"inserted": True})
    )
    return flagged_df.drop("id", "created_at", "updated_at")


def _rounded_percentage(condition: Column) -> Column:
    """Round the percentage to two decimals, as in the form tables, and then to an integer."""
    return round_to_long(percentage(count_if(condition), count("*"), 2))
