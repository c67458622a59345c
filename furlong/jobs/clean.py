"""Drop in-race columns from an existing training table to prevent target leakage."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furlong.operators.profile import literal_rows, non_null_counts
from furlong.plans.leakage import leaks_among, require_no_leaks, role_of, without_leaks
from furlong.sources.schemas import TRAINING
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables, RacingTables, read_working_table

logger = logging.getLogger(__name__)


def remove_leaks(tables: RacingTables, store: TableStore) -> dict[str, Any]:
    """Rewrite the training table without its in-race columns, keeping the target columns."""
    training_df = read_working_table(tables, store, TRAINING)
    cleaned_df = store.save(TRAINING, without_leaks(training_df))
    require_no_leaks(cleaned_df)
    report = {
        "dropped": leaks_among(training_df.columns),
        "columns": len(cleaned_df.columns),
    }
    logger.info("removed in-race columns: %s", report)
    return report


def remove_leakage_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a copy of the training table and report each column's role and whether it was kept."""
    tables = FolderTables(spark, folder)
    store = TableStore.scratch(spark, "clean")
    remove_leaks(tables, store)
    column_roles = [
        (name, role_of(name)) for name in tables.as_stored(TRAINING).columns
    ]
    return (
        literal_rows(spark, column_roles, "column_name string, role string")
        .join(non_null_counts(store.read(TRAINING)), "column_name", "left")
        .select(
            "column_name", "role", col("non_null").isNotNull().alias("kept"), "non_null"
        )
    )
