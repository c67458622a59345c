"""Incrementally maintain each horse's in-house Elo rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.racing import RUN_KEY
from furlong.operators.latest import first_per_key
from furlong.operators.merge import upsert
from furlong.operators.skew import prepare_for_skew_join
from furlong.ratings.elo import closing_ratings, is_rated, rated_races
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

LIVE_RATINGS = "live_ratings"

# Rated results are stored twice, partitioned for lookups by race and by horse respectively.
LIVE_FIELDS = "live_rated_fields"
LIVE_CAREERS = "live_rated_careers"


def start_live_ratings(
    tables: FolderTables, store: TableStore, pacing: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains one rating row per horse.

    A new result can change a race's field size, and with it every other runner's points. Ratings
    are therefore recomputed from stored results for every horse in a race affected by the batch.
    """

    def process_batch(
        batch_df: DataFrame, scratch: ScratchFolder
    ) -> dict[str, TableVersion]:
        fields_table = PartitionedTable.by_month(store, LIVE_FIELDS, RUN_KEY)
        careers_table = PartitionedTable.by_hash(
            store, LIVE_CAREERS, RUN_KEY, "horse_slug"
        )
        incoming_df = scratch.stage(
            batch_df.withColumnsRenamed(TRAINING_COLUMN_RENAMES)
            .filter(is_rated())
            .select(*RUN_KEY, "result_id", "final_position")
            .join(rated_races(get_races_for_batch(batch_df, tables)), "race_id")
        )
        existing_df = fields_table.matching(incoming_df, ["race_id"])
        runners_df = first_per_key(
            incoming_df.unionByName(existing_df), RUN_KEY, "result_id"
        )
        field_sizes_df = runners_df.groupBy("race_id").agg(
            count("*").alias("total_runners")
        )
        updates_df = scratch.stage(
            runners_df.join(prepare_for_skew_join(field_sizes_df), "race_id")
        )

        careers_df = upsert(
            careers_table.matching(updates_df, ["horse_slug"]), updates_df, RUN_KEY
        )
        ratings_patch = store.write(LIVE_RATINGS, closing_ratings(careers_df))
        return {
            LIVE_FIELDS: fields_table.patched(updates_df),
            LIVE_CAREERS: careers_table.patched(updates_df),
            LIVE_RATINGS: store.patched(LIVE_RATINGS, ratings_patch, ["horse_slug"]),
        }

    stream_df = read_feed(tables.spark, tables.path(RESULTS), RESULTS, pacing)
    return start_batch_stream(stream_df, store, "live_ratings", process_batch, pacing)


def stream_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all results into a new store and return each horse's rating."""
    store = TableStore.scratch(spark, "live-ratings")
    start_live_ratings(FolderTables(spark, folder), store).awaitTermination()
    return store.read(LIVE_RATINGS)
