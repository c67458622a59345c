"""Incrementally refresh stored features without a full rebuild.

A late-arriving result also affects the field size of its race and the history of every later run
by its horse and trainer. Only those runs are recomputed, starting from stored totals for the
preceding months, and only changed rows are written. Partitions before the earliest changed month
are never read.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from furlong.functions.arithmetic import fill_null
from furlong.functions.racing import HORSE_LOCATION_KEY, RUN_KEY, finished, won
from furlong.functions.rules import (
    Columns,
    any_of,
    points_if,
    first_match,
    alias_columns,
)
from furlong.operators.field import with_field_size
from furlong.operators.history import History, with_history
from furlong.operators.merge import apply_deltas, resolve_duplicates
from furlong.operators.skew import Skew
from furlong.session import subset_key_joins
from furlong.sources.partitions import (
    MONTH_UPPER_BOUND,
    PartitionedTable,
    get_layout_metadata,
    race_month,
)
from furlong.sources.schemas import RESULTS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import race_card, results

RUN_FEATURES = "run_features"
PENDING_TABLE = "run_features_pending"
WATERMARK_TABLE = "run_features_cut_off"
INITIAL_WATERMARK = datetime(2025, 7, 1, tzinfo=UTC)

SCRAPED_COLUMNS = (*RUN_KEY, "result_id", "trainer_slug", "final_position")
FACT_COLUMNS = (*SCRAPED_COLUMNS, "race_date", "location")

Group = tuple[str, ...]

RACE_KEY = ("race_id",)
TRAINER_LOCATION_KEY = ("trainer_slug", "location")

# Maps each feature to its grouping key.
FEATURE_GROUPS = {
    "total_runners": RACE_KEY,
    "total_races": HORSE_LOCATION_KEY,
    "wins": HORSE_LOCATION_KEY,
    "trainer_prior_runs": TRAINER_LOCATION_KEY,
}


def refresh_features(
    tables: RacingTables, store: TableStore, until: datetime | None = None
) -> dict[str, Any]:
    """Upsert features for results scraped since the watermark and before ``until``, if given.

    The first call builds the table. Results with no matching race are stored as pending and
    retried on every call. The new watermark is committed with the merged rows, so the refresh is
    idempotent and safe to retry after a failure.
    """
    since = (
        datetime.fromisoformat(store.note(WATERMARK_TABLE))
        if RUN_FEATURES in store
        else None
    )
    until = until or _next_watermark(tables)
    until = max(until, since or until)
    feature_table = PartitionedTable.by_month(store, RUN_FEATURES, RUN_KEY)
    has_race = col("race_date").isNotNull()
    merge_status = col("fate")
    buckets = tables.skew.buckets("race_id")

    with ScratchFolder(store.spark, "incremental", compact=True) as scratch:
        candidates = scratch.bucketed(
            _read_candidate_runs(tables, store, since, until), "race_id", buckets
        )
        matched = candidates.filter(has_race)
        if until == since and matched.isEmpty():
            return {"cut_off": since, "rows_written": 0, "pending": candidates.count()}
        if since:
            resolved = resolve_duplicates(
                feature_table.around(matched), matched, RUN_KEY
            )
            changes = scratch.stage(
                resolved.filter(merge_status.isin("accepted", "displaced"))
            )
        else:
            changes = scratch.bucketed(
                _deduplicate_initial_load(matched), "race_id", buckets
            )

        versions = {
            PENDING_TABLE: store.write(
                PENDING_TABLE, candidates.filter(~has_race).select(*SCRAPED_COLUMNS)
            )
        }
        changed_groups = {RACE_KEY: _earliest_changed_months(changes, RACE_KEY)}
        for group in (HORSE_LOCATION_KEY, TRAINER_LOCATION_KEY):
            table, deltas = _monthly_totals(store, group), _monthly_deltas(
                changes, group
            )
            totals = scratch.stage(
                apply_deltas(table.matching(deltas, group), deltas, table.key)
            )
            versions[table.name] = table.patched(totals)
            changed_groups[group] = _with_baseline_counts(
                _earliest_changed_months(changes, group), totals, group
            )

        upserts = changes.filter(merge_status == "accepted").select(*FACT_COLUMNS)
        if since:
            first_month = (
                changes.agg(F.min(race_month())).first()[0] or MONTH_UPPER_BOUND
            )
            existing = feature_table.read(range(first_month, MONTH_UPPER_BOUND))
            upserts = scratch.stage(
                _changed_rows(existing, upserts, changed_groups, tables.skew, scratch)
            )
        else:
            for group in (RACE_KEY, TRAINER_LOCATION_KEY, HORSE_LOCATION_KEY):
                upserts = _with_group_counts(
                    upserts, tables.skew, group, col(group[0]).isNotNull()
                )
            upserts = upserts.select(*FACT_COLUMNS, *FEATURE_GROUPS)
        versions[RUN_FEATURES] = feature_table.patched(upserts)
        store.commit(
            versions, {WATERMARK_TABLE: until.isoformat()} | get_layout_metadata(store)
        )
        rows_written = (upserts if since else changes).count()
    return {
        "cut_off": until,
        "rows_written": rows_written,
        "pending": store.read(PENDING_TABLE).count(),
    }


def incremental_feature_refresh(
    spark: SparkSession, folder: str, watermark: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Build features up to a watermark, refresh them and label each row with its change type."""
    tables = FolderTables(spark, folder)
    store = TableStore.scratch(spark, "incremental")
    refresh_features(tables, store, watermark)
    features = struct(*FEATURE_GROUPS)
    before_df = store.read(RUN_FEATURES).select(*RUN_KEY, features.alias("stored"))
    refresh_features(tables, store)
    old_features = col("stored")
    change_rules = [
        (old_features.isNull(), "inserted"),
        (old_features != features, "corrected"),
    ]
    return (
        store.read(RUN_FEATURES)
        .join(before_df, list(RUN_KEY), "left")
        .select(
            *RUN_KEY,
            *FEATURE_GROUPS,
            first_match(change_rules, "unchanged").alias("change"),
        )
    )


def _next_watermark(tables: RacingTables) -> datetime:
    latest_micros = (
        tables.read(RESULTS).agg(unix_micros(F.max("scraped_at"))).first()[0] or 0
    )
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros + 1)


def _read_candidate_runs(
    tables: RacingTables, store: TableStore, since: datetime | None, until: datetime
) -> DataFrame:
    """Read finishers scraped in ``[since, until)`` and pending runs, with race details if known."""
    in_range = col("scraped_at") < lit(until)
    if since:
        in_range &= col("scraped_at") >= lit(since)
    candidates = results(tables).filter(
        col("horse_slug").isNotNull() & finished() & in_range
    )
    candidates = candidates.select(*SCRAPED_COLUMNS)
    races = race_card(tables).select("race_id", "race_date", "location")
    candidates = candidates.unionByName(
        store.read_or(PENDING_TABLE, candidates.limit(0))
    )
    candidates, races = (
        tables.skew.gathered(df, "race_id") for df in (candidates, races)
    )
    return tables.skew.join(candidates, races, "race_id")


def _deduplicate_initial_load(df: DataFrame) -> DataFrame:
    """Keep the lowest ``result_id`` for each run.

    The initial load has no stored rows to replace, so the data can stay partitioned by race.
    """
    rank = F.rank().over(Window.partitionBy(*RUN_KEY).orderBy("result_id"))
    ranked = df.filter(col("result_id").isNotNull()).withColumn("_place", rank)
    return (
        ranked.filter(col("_place") == 1)
        .drop("_place")
        .withColumn("fate", lit("accepted"))
    )


def _history_counts() -> Columns:
    """Map each historical count feature to the condition that prior runs must meet."""
    return {"total_races": lit(True), "wins": won(), "trainer_prior_runs": lit(True)}


def _with_group_counts(
    df: DataFrame, skew: Skew, group: Group, in_scope: Column
) -> DataFrame:
    """Add the count features for one grouping key.

    Historical counts include, and are set on, only the rows matching ``in_scope``.
    """
    if group == RACE_KEY:
        return with_field_size(df, skew)

    def count_prior_runs(history: History) -> Columns:
        return {
            name: when(in_scope, history.of(*group).count(in_scope & condition))
            for name, condition in _history_counts().items()
            if FEATURE_GROUPS[name] == group
        }

    return with_history(df, skew, count_prior_runs)


def _monthly_totals(store: TableStore, group: Group) -> PartitionedTable:
    table_name = f"{RUN_FEATURES}_by_{group[0]}"
    return PartitionedTable.by_hash(store, table_name, [*group, "month"], *group)


def _monthly_deltas(changes: DataFrame, group: Group) -> DataFrame:
    """Return each run's deltas to its group's monthly counts: +1 if accepted, -1 if displaced."""
    sign = when(col("fate") == "accepted", 1).otherwise(-1)
    deltas = {
        f"settled_{name}": points_if(condition, sign)
        for name, condition in _history_counts().items()
        if FEATURE_GROUPS[name] == group
    }
    keyed_changes = changes.filter(col(group[0]).isNotNull())
    return keyed_changes.select(
        *group, race_month().alias("month"), *alias_columns(deltas)
    )


def _changed_in(group: Group) -> str:
    return f"{group[0]}_changed_in"


def _is_stale(group: Group) -> Column:
    """Return whether the run is in or after its group's earliest changed month."""
    return race_month() >= col(_changed_in(group))


def _earliest_changed_months(changes: DataFrame, group: Group) -> DataFrame:
    return changes.groupBy(*group).agg(F.min(race_month()).alias(_changed_in(group)))


def _with_baseline_counts(
    start_months: DataFrame, totals: DataFrame, group: Group
) -> DataFrame:
    """Add each changed group's total counts for the months before its earliest change."""
    is_before_change = col("month") < col(_changed_in(group))
    count_cols = [name for name in totals.columns if name.startswith("settled_")]
    sums = {name: F.sum(when(is_before_change, col(name))) for name in count_cols}
    return (
        totals.join(start_months, list(group))
        .groupBy(*start_months.columns)
        .agg(*alias_columns(sums))
    )


def _changed_rows(
    existing: DataFrame,
    accepted: DataFrame,
    changed_groups: dict[Group, DataFrame],
    skew: Skew,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the new runs and any existing runs whose features they change.

    Each group is recounted directly after the join to its earliest changed months, reusing the
    partitioning to avoid a shuffle.
    """
    df = existing.select(*FACT_COLUMNS, struct(*FEATURE_GROUPS).alias("old"))
    accepted_keys = skew.gathered(accepted.select(*RUN_KEY), "race_id")
    df = skew.gathered(df, "race_id").join(accepted_keys, list(RUN_KEY), "left_anti")
    df = df.unionByName(skew.gathered(accepted, "race_id"), allowMissingColumns=True)
    for group in (RACE_KEY, HORSE_LOCATION_KEY, TRAINER_LOCATION_KEY):
        start_months = skew.gathered(changed_groups[group], group[0])
        df = skew.join(skew.gathered(df, group[0]), start_months, *group)
        if group == TRAINER_LOCATION_KEY:
            with subset_key_joins(df.sparkSession):
                df = scratch.stage(df.filter(any_of(map(_is_stale, changed_groups))))
        df = _with_group_counts(df, skew, group, _is_stale(group)).withColumns(
            _recomputed_features(group)
        )
    has_changed = ~struct(*FEATURE_GROUPS).eqNullSafe(col("old"))
    return df.filter(has_changed).select(*FACT_COLUMNS, *FEATURE_GROUPS)


def _recomputed_features(group: Group) -> Columns:
    """Return a group's features: baseline plus new counts if stale, otherwise the stored values."""
    totals = {
        name: col(name) + fill_null(f"settled_{name}", 0) for name in _history_counts()
    }
    return {
        name: when(_is_stale(group), totals.get(name, col(name))).otherwise(
            col("old")[name]
        )
        for name in FEATURE_GROUPS
        if FEATURE_GROUPS[name] == group
    }
