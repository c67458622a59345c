"""Roll back a push or an in-place rebuild using the backup it created."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from furlong.functions.racing import RUN_KEY
from furlong.functions.rules import first_match
from furlong.jobs.push import push
from furlong.jobs.runlog import RunLog
from furlong.jobs.versions import BACKUP, LIVE, copy_of_live, live_rows, source_rows
from furlong.sources.schemas import SCHEMAS, TRAINING
from furlong.sources.store import IncompleteLoadError, TableStore
from furlong.sources.tables import FolderTables

logger = logging.getLogger(__name__)

COMPARED_COLUMNS = ("jockey_slug", "barrier", "final_position")


def restore(store: TableStore) -> dict[str, Any]:
    """Restore the training table from its backup. The backup is retained, so this is idempotent.

    Raises MissingTable without making changes if there is no backup.
    """
    run_log = RunLog(store, "restore")
    with run_log.step("restore") as step:
        backup_version = store.version(BACKUP)
        expected_count = store.load(backup_version).count()
        rows_before = live_rows(store)
        store.commit({LIVE: backup_version})
        step.rows = live_rows(store)
        if step.rows != expected_count:
            raise IncompleteLoadError(f"restored {step.rows} of {expected_count} rows")
    report = {
        "status": step.status,
        "rows_before": rows_before,
        "rows_after": step.rows,
    }
    logger.info("restored the training table: %s", report)
    return report


def restore_from_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Push the runs to a copy of the serving table, roll it back and return a row-level diff."""
    tables = FolderTables(spark, folder)
    serving_store = copy_of_live(tables, "restore")
    source_df = source_rows(tables)
    serving_cols = [name for name in source_df.columns if name in SCHEMAS[TRAINING]]
    report = push(source_df.select(serving_cols), serving_store)
    pushed_df = serving_store.read(LIVE).select(
        *RUN_KEY, struct(*COMPARED_COLUMNS).alias("pushed")
    )
    if report["status"] == "completed":
        restore(TableStore(spark, serving_store.root))

    restored_df = serving_store.read(LIVE).withColumn(
        "restored", struct(*COMPARED_COLUMNS)
    )
    change_rules = [
        (col("restored").isNull(), "removed"),
        (col("pushed").isNull(), "recovered"),
        (col("pushed") != col("restored"), "reverted"),
    ]
    return restored_df.join(pushed_df, list(RUN_KEY), "full").select(
        *RUN_KEY,
        first_match(change_rules, "same").alias("change"),
        *(name for name in SCHEMAS[TRAINING] if name not in RUN_KEY),
    )
