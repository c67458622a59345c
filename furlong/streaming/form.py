"""Incrementally maintain career totals and recent form for every horse, jockey and trainer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.aggregates import GROUP
from furlong.functions.racing import ROLES, RUN_KEY, RUN_ORDER, finished, placed, won
from furlong.functions.rules import points_if, alias_columns, switch
from furlong.operators.latest import latest_runs
from furlong.operators.merge import apply_deltas, resolve_duplicates
from furlong.operators.skew import prepare_for_skew_join
from furlong.sources.partitions import PartitionedTable, race_month
from furlong.sources.schemas import RESULTS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.store import TableStore, TableVersion
from furlong.sources.tables import FolderTables
from furlong.sources.views import FORM_COLUMNS, TRAINING_COLUMN_RENAMES
from furlong.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_batch_stream,
    get_races_for_batch,
    read_feed,
)

LIVE_FORM = "live_form"
LIVE_FORM_RUNS = "live_form_runs"
LIVE_FORM_MONTHS = "live_form_months"

# Number of runs in the recent-form window for each role.
RECENT_RUNS = {"horse": 5, "jockey": 20, "trainer": 50}

ENTITY_KEY = ["role", "slug"]
ENTITY_MONTH_KEY = [*ENTITY_KEY, "month"]
COUNT_COLUMNS = ("runs", "wins", "places")
RUN_COLUMNS = (*RUN_ORDER, "final_position")


def start_live_form(
    tables: FolderTables, store: TableStore, pacing: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains one form row per role and slug.

    Counts are aggregated by month and each form row stores its latest runs, so a batch avoids
    scanning an entity's full history. When a duplicate with a lower id supersedes a run, the
    affected entities' latest runs are reloaded from only the monthly partitions that contain them.
    """

    def process_batch(
        batch_df: DataFrame, scratch: ScratchFolder
    ) -> dict[str, TableVersion]:
        runs_table = PartitionedTable.by_month(store, LIVE_FORM_RUNS, RUN_KEY)
        monthly_table = PartitionedTable.by_hash(
            store, LIVE_FORM_MONTHS, ENTITY_MONTH_KEY, *ENTITY_KEY
        )
        form_table = PartitionedTable.by_hash(store, LIVE_FORM, ENTITY_KEY, *ENTITY_KEY)
        incoming_df = scratch.stage(
            batch_df.withColumnsRenamed(TRAINING_COLUMN_RENAMES)
            .filter(col("horse_slug").isNotNull() & finished())
            .join(get_races_for_batch(batch_df, tables), "race_id")
            .select("result_id", *FORM_COLUMNS)
        )
        resolved_df = scratch.stage(
            resolve_duplicates(runs_table.around(incoming_df), incoming_df, RUN_KEY)
        )
        accepted_df = resolved_df.filter(col("fate") == "accepted").drop("fate")
        runs_version = runs_table.patched(accepted_df)

        added_df = _explode_by_role(accepted_df)
        retracted_df = _explode_by_role(
            resolved_df.filter(col("fate") == "displaced"), -1
        )
        deltas_df = added_df.unionByName(retracted_df).select(
            *ENTITY_MONTH_KEY, *COUNT_COLUMNS
        )
        totals_df = scratch.stage(
            apply_deltas(
                monthly_table.matching(deltas_df, ENTITY_KEY),
                deltas_df,
                ENTITY_MONTH_KEY,
            )
        )

        candidates_df = added_df.select(*ENTITY_KEY, *RUN_COLUMNS)
        if LIVE_FORM in store:
            existing_df = form_table.matching(
                added_df, ENTITY_KEY, like=_compute_form(totals_df, candidates_df)
            )
            candidates_df = candidates_df.unionByName(
                existing_df.select(*ENTITY_KEY, inline("latest_runs"))
            )
        if not retracted_df.isEmpty():
            stale_keys_df = prepare_for_skew_join(
                retracted_df.select(*ENTITY_KEY).distinct()
            )
            reloaded_df = _read_recent_runs(
                totals_df.join(stale_keys_df, ENTITY_KEY, "left_semi"),
                store,
                runs_version,
            )
            candidates_df = candidates_df.join(
                stale_keys_df, ENTITY_KEY, "left_anti"
            ).unionByName(reloaded_df)
        return {
            LIVE_FORM_RUNS: runs_version,
            LIVE_FORM_MONTHS: monthly_table.patched(totals_df),
            LIVE_FORM: form_table.patched(_compute_form(totals_df, candidates_df)),
        }

    stream_df = read_feed(tables.spark, tables.path(RESULTS), RESULTS, pacing)
    return start_batch_stream(stream_df, store, "live_form", process_batch, pacing)


def live_form(store: TableStore) -> DataFrame:
    """Return the current form of every entity with at least one run."""
    return store.read(LIVE_FORM).filter(col("runs") > 0).drop("latest_runs")


def stream_current_form(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all results into a new store and return the resulting form."""
    store = TableStore.scratch(spark, "live-form")
    start_live_form(FolderTables(spark, folder), store).awaitTermination()
    return live_form(store)


def _explode_by_role(runs_df: DataFrame, sign: int = 1) -> DataFrame:
    """Explode each run into horse, jockey and trainer rows with signed count deltas."""
    role_structs = [
        struct(lit(role).alias("role"), col(f"{role}_slug").alias("slug"))
        for role in ROLES
    ]
    deltas = {
        "runs": lit(sign),
        "wins": points_if(won(), sign),
        "places": points_if(placed(), sign),
    }
    month = race_month().alias("month")
    exploded_df = runs_df.select(
        inline(array(*role_structs)), month, *RUN_COLUMNS, *alias_columns(deltas)
    )
    return exploded_df.filter(col("slug").isNotNull())


def _read_recent_runs(
    totals_df: DataFrame, store: TableStore, runs_version: TableVersion
) -> DataFrame:
    """Read each entity's stored runs from only the months that cover its recent-form window."""
    cumulative_runs = F.sum("runs").over(
        Window.partitionBy(*ENTITY_KEY).orderBy(desc("month"))
    )
    is_needed = cumulative_runs - col("runs") < switch(col("role"), RECENT_RUNS)
    month_keys_df = (
        totals_df.withColumn("is_needed", is_needed)
        .filter("is_needed")
        .select(*ENTITY_MONTH_KEY)
    )
    months = {row.month for row in month_keys_df.select("month").distinct().collect()}
    runs_df = _explode_by_role(store.load(runs_version, months))
    return runs_df.join(
        prepare_for_skew_join(month_keys_df), ENTITY_MONTH_KEY, "left_semi"
    ).select(*ENTITY_KEY, *RUN_COLUMNS)


def _compute_form(totals_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Compute a form row per entity in ``totals_df``. Entities with no runs left get zero counts."""
    counts_df = totals_df.groupBy(*ENTITY_KEY).agg(
        *alias_columns({name: F.sum(name) for name in COUNT_COLUMNS})
    )
    recent_form_df = (
        latest_runs(candidates_df, ENTITY_KEY, max(RECENT_RUNS.values()))
        .filter(col("recency") <= switch(col("role"), RECENT_RUNS))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.max("race_date").alias("last_race_date"),
            GROUP.mean(col("final_position"), 2).alias("recent_avg_position"),
            collect_list(struct(*RUN_COLUMNS)).alias("latest_runs"),
        )
    )
    return counts_df.join(recent_form_df, ENTITY_KEY, "left")
