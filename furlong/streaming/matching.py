"""Join streaming results to their sectional timings, regardless of which arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.rules import Columns, alias_columns
from furlong.operators.merge import upsert
from furlong.operators.skew import prepare_for_skew_join
from furlong.sources.partitions import PartitionedTable
from furlong.sources.schemas import RESULTS, SECTIONALS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.store import TableStore, TableVersion
from furlong.sources.tables import FolderTables
from furlong.sources.views import RUNNER_NUMBER_KEY
from furlong.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_batch_stream,
    read_feed,
)

MATCHES = "sectional_matches"
SEEN_TIMINGS = "seen_timings"

RUNNER_KEY = list(RUNNER_NUMBER_KEY)
RESULT_COLUMNS = ("id", *RUNNER_KEY, "position", "scraped_at")
TIMING_COLUMNS = (*RUNNER_KEY, "finish_time", "finish_position", "timed_at")

MICROS_PER_SECOND = 1_000_000


def start_matching(
    tables: FolderTables, store: TableStore, pacing: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains one row per result with a non-null position.

    A row's status is ``waiting`` until its timing arrives, then ``matched``.
    """

    def process_batch(
        batch_df: DataFrame, scratch: ScratchFolder
    ) -> dict[str, TableVersion]:
        timings_table = PartitionedTable.by_hash(
            store, SEEN_TIMINGS, RUNNER_KEY, "race_id"
        )
        matches_table = PartitionedTable.by_hash(store, MATCHES, ["id"], "race_id")
        is_result = col("id").isNotNull()
        new_timings_df = scratch.stage(
            batch_df.filter(~is_result)
            .select(*TIMING_COLUMNS)
            .dropDuplicates(RUNNER_KEY)
        )
        results_df = batch_df.filter(is_result).select(
            *RESULT_COLUMNS, lit("waiting").alias("status")
        )

        pending_df = matches_table.matching(
            new_timings_df, RUNNER_KEY, like=results_df
        ).filter(col("status") == "waiting")
        timings_df = upsert(
            timings_table.matching(results_df, RUNNER_KEY, like=new_timings_df),
            new_timings_df,
            RUNNER_KEY,
        )
        joined_df = upsert(pending_df, results_df, ["id"]).join(
            prepare_for_skew_join(timings_df), RUNNER_KEY, "left"
        )
        return {
            SEEN_TIMINGS: timings_table.patched(new_timings_df),
            MATCHES: matches_table.patched(
                joined_df.select(*RESULT_COLUMNS, *alias_columns(_match_columns()))
            ),
        }

    return start_batch_stream(
        _union_feeds(tables, pacing), store, "matching", process_batch, pacing
    )


def sectional_matches(store: TableStore) -> DataFrame:
    """Return each processed result with its match status and, if matched, its timing."""
    return store.read(MATCHES).select("id", *_match_columns())


def stream_sectional_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds into a new store and return the match status of each result."""
    store = TableStore.scratch(spark, "matching")
    start_matching(FolderTables(spark, folder), store).awaitTermination()
    return sectional_matches(store)


def _union_feeds(tables: FolderTables, pacing: TriggerConfig) -> DataFrame:
    """Union the result and timing streams so that each micro-batch and its commit cover both."""
    results_df, timings_df = (
        read_feed(tables.spark, tables.path(name), name, pacing)
        for name in (RESULTS, SECTIONALS)
    )
    results_df = results_df.filter(col("position").isNotNull()).select(*RESULT_COLUMNS)
    timings_df = timings_df.withColumns(
        {
            "horse_number": col("horse_number").cast("string"),
            "timed_at": col("scraped_at"),
        }
    )
    return results_df.unionByName(
        timings_df.select(*TIMING_COLUMNS), allowMissingColumns=True
    )


def _match_columns() -> Columns:
    lag_micros = unix_micros("timed_at") - unix_micros("scraped_at")
    return {
        "status": when(col("timed_at").isNull(), "waiting").otherwise("matched"),
        "finish_time": col("finish_time"),
        "lag_seconds": (lag_micros / MICROS_PER_SECOND).cast("bigint"),
        "positions_agree": col("position") == col("finish_position"),
    }
