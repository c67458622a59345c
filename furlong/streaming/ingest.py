"""Ingest scraped results as they arrive, quarantining invalid and duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    floor,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.racing import RUN_KEY, finished
from furlong.functions.rules import first_match
from furlong.operators.merge import resolve_duplicates
from furlong.operators.skew import repartition_by_keys, estimate_partition_count
from furlong.sources.partitions import PartitionedTable
from furlong.sources.schemas import RESULTS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.store import TableStore, TableVersion
from furlong.sources.tables import FolderTables
from furlong.sources.views import TRAINING_COLUMN_RENAMES
from furlong.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_batch_stream,
    get_races_for_batch,
    read_feed,
)

LOADED_TABLE = "loaded_results"
QUARANTINE_TABLE = "quarantined_results"

SECONDS_PER_DAY = 86_400


def start_ingest(
    tables: FolderTables, store: TableStore, pacing: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that loads one row per race and horse and quarantines the rest with a reason.

    A record with a lower id supersedes the loaded one, even if it arrives later.
    """

    def process_batch(
        batch_df: DataFrame, scratch: ScratchFolder
    ) -> dict[str, TableVersion]:
        loaded_table = PartitionedTable.by_month(store, LOADED_TABLE, RUN_KEY)
        race_ids_df = batch_df.select("race_id").distinct()
        races_df = get_races_for_batch(batch_df, tables).join(
            race_ids_df, "race_id", "left_semi"
        )
        race_dates_df = scratch.stage(races_df.select("race_id", "race_date"))
        incoming_df = batch_df.withColumnsRenamed(TRAINING_COLUMN_RENAMES)
        accepted_df, rejected_df = _split_valid_and_quarantined(
            incoming_df, race_dates_df, loaded_table, scratch
        )
        return {
            LOADED_TABLE: loaded_table.patched(accepted_df),
            QUARANTINE_TABLE: store.patched(
                QUARANTINE_TABLE,
                store.write(QUARANTINE_TABLE, rejected_df),
                ["result_id"],
            ),
        }

    stream_df = read_feed(tables.spark, tables.path(RESULTS), RESULTS, pacing)
    return start_batch_stream(stream_df, store, "ingest", process_batch, pacing)


def ingest_outcomes(store: TableStore) -> DataFrame:
    """Return each record's ingestion outcome and how many days after its race it was scraped."""
    df = store.read(LOADED_TABLE).unionByName(store.read(QUARANTINE_TABLE))
    return df.select(col("result_id").alias("id"), *RUN_KEY, "outcome", "days_late")


def stream_results_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all results into a new store and return the outcome of each record."""
    store = TableStore.scratch(spark, "ingest")
    start_ingest(FolderTables(spark, folder), store).awaitTermination()
    return ingest_outcomes(store)


def _split_valid_and_quarantined(
    incoming_df: DataFrame,
    race_dates_df: DataFrame,
    loaded_table: PartitionedTable,
    scratch: ScratchFolder,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to load and the rows to quarantine, including superseded ones.

    Race dates and duplicates are resolved on the key columns only, then joined back to the full
    rows in a single shuffle.
    """
    outcome = col("outcome")
    dedup_status = col("fate")
    audit_columns = {"outcome": _ingest_outcome(), "days_late": _days_late()}
    enriched_df = incoming_df.join(race_dates_df, "race_id", "left").withColumns(
        audit_columns
    )
    existing_df = loaded_table.around(race_dates_df, like=enriched_df)
    keys_df = scratch.stage(
        enriched_df.select(*RUN_KEY, "result_id", "race_date", outcome)
    )
    valid_keys_df = keys_df.filter(outcome == "loaded").select(*RUN_KEY, "result_id")
    resolved_df = resolve_duplicates(existing_df, valid_keys_df, RUN_KEY)
    duplicate_ids_df = scratch.stage(
        resolved_df.filter(dedup_status != "accepted").select("result_id", dedup_status)
    )

    staged_df = scratch.stage(
        _with_date_and_duplicate_status(
            incoming_df, keys_df, duplicate_ids_df
        ).withColumns(audit_columns)
    )
    accepted_df = staged_df.filter((outcome == "loaded") & (size("fates") == 0)).select(
        *enriched_df.columns
    )
    invalid_df = staged_df.filter(outcome != "loaded").select(*enriched_df.columns)
    new_duplicates_df = staged_df.filter(array_contains("fates", "repeat")).select(
        *enriched_df.columns
    )
    superseded_df = existing_df.join(
        duplicate_ids_df.filter(dedup_status == "displaced"), "result_id", "left_semi"
    )
    duplicates_df = new_duplicates_df.unionByName(superseded_df).withColumn(
        "outcome", lit("repeat")
    )
    return accepted_df, invalid_df.unionByName(duplicates_df)


def _with_date_and_duplicate_status(
    incoming_df: DataFrame, keys_df: DataFrame, duplicate_ids_df: DataFrame
) -> DataFrame:
    """Add ``race_date`` and ``fates``, the duplicate statuses (if any) of each record's id."""
    # Wrap the join key in a struct to make it null-safe, so rows with a null id still get a date.
    join_key = struct("result_id").alias("_scrape")
    race_date_entry = when(col("race_date").isNotNull(), struct("race_id", "race_date"))
    attributes_df = keys_df.select(join_key, "race_id", "race_date").unionByName(
        duplicate_ids_df.dropna().select(join_key, "fate"), allowMissingColumns=True
    )
    num_partitions = estimate_partition_count(keys_df.sparkSession, keys_df.count())
    lookup_df = (
        repartition_by_keys(attributes_df, num_partitions, "_scrape")
        .groupBy("_scrape")
        .agg(
            collect_set(race_date_entry).alias("_races"),
            collect_set("fate").alias("fates"),
        )
    )
    return (
        repartition_by_keys(
            incoming_df.select("*", join_key), num_partitions, "_scrape"
        )
        .join(lookup_df.hint("shuffle_hash"), "_scrape")
        .withColumn(
            "race_date", try_element_at(map_from_entries("_races"), col("race_id"))
        )
        .drop("_scrape", "_races")
    )


def _ingest_outcome() -> Column:
    rejection_rules = [
        (col("race_date").isNull(), "unknown_race"),
        (col("horse_slug").isNull(), "no_horse"),
        (col("final_position").isNull(), "no_position"),
        (~finished(), "not_finished"),
    ]
    return first_match(rejection_rules, "loaded")


def _days_late() -> Column:
    """Return the days from race to scrape in UTC, regardless of the session time zone."""
    scraped_day = floor(unix_seconds("scraped_at") / SECONDS_PER_DAY)
    return (scraped_day - unix_date("race_date")).cast("int")
