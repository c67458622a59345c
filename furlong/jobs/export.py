"""Export training rows as CSV for bulk loading into a database."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furlong.functions.racing import RUN_KEY
from furlong.sources.bulk_csv import read_bulk_csv, write_bulk_csv
from furlong.sources.store import IncompleteLoadError, TableStore
from furlong.sources.tables import FolderTables
from furlong.sources.views import base_runs

EXPORTED_COLUMNS = (
    *RUN_KEY,
    "race_date",
    "horse_name",
    "horse_number",
    "race_class",
    "barrier",
    "final_position",
    "win_odds",
)


def export_csv(df: DataFrame, store: TableStore, name: str) -> dict[str, Any]:
    """Write a DataFrame as bulk-load CSV and report the output folder and record count.

    The previous export with this name is replaced only after the read-back row count is verified.
    """
    folder = store.new_folder(f"{name}_csv")
    expected_count = df.count()
    write_bulk_csv(df, folder.path)
    actual_count = read_bulk_csv(store.spark, folder.path, df.schema).count()
    if actual_count != expected_count:
        raise IncompleteLoadError(
            f"read back {actual_count} of {expected_count} records"
        )
    store.commit({}, {f"{name}_csv": folder.name})
    return {"folder": folder.path, "records": actual_count}


def export_folder(store: TableStore, name: str) -> str:
    """Return the path of the current export with the given name."""
    return store.path_of(store.note(f"{name}_csv"))


def export_training_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the runs as CSV and read them back as a bulk loader would."""
    runs_df = base_runs(FolderTables(spark, folder)).select(*EXPORTED_COLUMNS)
    store = TableStore.scratch(spark, "export")
    export_csv(runs_df, store, "runs")
    return read_bulk_csv(spark, export_folder(store, "runs"), runs_df.schema)
