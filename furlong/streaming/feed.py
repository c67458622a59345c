"""Read scraped files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from furlong.sources.partitions import get_layout_metadata
from furlong.sources.schemas import RACES, declared_schema
from furlong.sources.scratch import ScratchFolder
from furlong.sources.store import TableStore, TableVersion
from furlong.sources.tables import RacingTables

# By default Spark ignores files over a week older than the newest, which could skip restored files.
MAX_FILE_AGE = "36500d"

BatchProcessor = Callable[[DataFrame, ScratchFolder], dict[str, TableVersion]]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size. Without an interval, the stream stops once caught up."""

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    spark: SparkSession, path: str, table_name: str, config: TriggerConfig
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming files, as a streaming DataFrame."""
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(declared_schema(table_name))
    reader = reader.options(
        maxFilesPerTrigger=config.files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # The file source only accepts a single file when its path is a glob pattern.
    return reader.parquet(f"{parent}/{{{name}}}")


def get_races_for_batch(batch_df: DataFrame, tables: RacingTables) -> DataFrame:
    """Read the races in a batch's ``race_id`` range, which allows Parquet predicate pushdown."""
    min_id, max_id = batch_df.agg(F.min("race_id"), F.max("race_id")).first()
    return tables.read(RACES).filter(col("race_id").between(lit(min_id), lit(max_id)))


def start_batch_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    processor: BatchProcessor,
    config: TriggerConfig,
) -> StreamingQuery:
    """Start a stream that commits the table versions ``processor`` writes for each micro-batch.

    The batch id is recorded in the same commit, which makes replays idempotent: when Spark
    replays the last batch after a failure, it is skipped if it was already applied.
    """
    last_batch_key = f"{name}_last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.note(last_batch_key, -1):
            with ScratchFolder(store.spark, name, compact=True) as scratch:
                store.commit(
                    processor(batch_df, scratch),
                    {last_batch_key: batch_id} | get_layout_metadata(store),
                )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
