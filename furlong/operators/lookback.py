"""Skew-tolerant window features over prior races, even when one key has a third of the rows.

Non-skewed groups use regular windows, with one shuffle per entity. Hot keys are split:

* Cumulative aggregates are computed per time bucket. A small pre-aggregation adds a carry-forward
  row to each bucket, which holds the totals of all earlier buckets and sorts before the data rows.
* Windows over the last N runs are computed per chunk of the group's history. Chunks overlap: the
  runs at the end of one chunk are replicated into the next.
* Rolling counts over the last N days are computed from daily aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    first,
    floor,
    grouping,
    lit,
    unix_date,
    when,
)

from furlong.functions.arithmetic import fill_null
from furlong.functions.racing import RACE_ORDER
from furlong.functions.rules import Columns, any_of, first_match, alias_columns
from furlong.operators.latest import latest_runs
from furlong.operators.skew import Skew, repartition_by_keys, prepare_for_skew_join

# Chunk size as a multiple of the lookback depth, so about 2% of the rows are replicated.
CHUNK_LENGTH_IN_DEPTHS = 50

# Each lookback adds a sort. Use smaller partitions for entities with at least this many lookbacks.
MANY_SORTS_THRESHOLD = 3

WindowFunction = Callable[[WindowSpec], Column]


class Total(NamedTuple):
    """A value expression and its aggregate function: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column], Column]
    value: Column
    is_count: bool = False

    def before(self, window: WindowSpec) -> Column:
        """Aggregate over all preceding rows, excluding the current row."""
        return self.combine(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass
class Lookback:
    """Named columns to compute over prior races, grouped by ``keys``.

    ``recents`` may look back at most ``depth`` runs. ``day_spans`` count the runs in the given
    number of days before the race date.
    """

    keys: tuple[str, ...]
    totals: dict[str, Total] = field(default_factory=dict)
    recents: dict[str, WindowFunction] = field(default_factory=dict)
    depth: int = 0
    day_spans: dict[str, int] = field(default_factory=dict)

    @property
    def entity(self) -> str:
        """The shuffle partition key."""
        return self.keys[0]

    @property
    def shares_races(self) -> bool:
        """Whether a group can have multiple rows per race, e.g. a trainer or a track."""
        return "horse_slug" not in self.keys

    def work_column(self, prefix: str) -> str:
        """Return a temporary column name unique to this lookback."""
        return "_".join(("", prefix, *self.keys))


def with_lookbacks(
    df: DataFrame, skew: Skew, lookbacks: Sequence[Lookback]
) -> DataFrame:
    """Add the columns of each lookback, using only races before the row's own race.

    The input must have ``race_date``, ``race_id``, ``horse_slug`` and a unique ``result_id``.
    The caller is responsible for dropping the underscore-prefixed temporary columns.
    """
    # Each lookback adds a sort, so apply those that add the most columns last.
    lookbacks = sorted(lookbacks, key=lambda lookback: len(lookback.totals))
    unskewed = [lookback for lookback in lookbacks if not skew.splits(lookback.entity)]
    skewed = [lookback for lookback in lookbacks if skew.splits(lookback.entity)]

    def has_race_skew(lookback: Lookback) -> bool:
        return lookback.shares_races and skew.splits("race_id")

    result = _with_partitioned_lookbacks(
        df, skew, [lb for lb in skewed if not has_race_skew(lb)]
    )
    for lookback in skewed:
        if has_race_skew(lookback):
            result = _join_race_level_lookback(result, df, skew, lookback)
        if lookback.day_spans:
            daily_df = df.groupBy(*lookback.keys, "race_date").count()
            daily_df = daily_df.withColumns(
                _rolling_day_counts(lookback, col("count"))
            ).drop("count")
            result = _join_group_results(
                result, daily_df, [*lookback.keys, "race_date"]
            )

    for entity, entity_lookbacks in _group_by_entity(unskewed).items():
        profile = skew.finer if len(entity_lookbacks) >= MANY_SORTS_THRESHOLD else skew
        result = repartition_by_keys(result, profile.partitions, entity)
        for lookback in entity_lookbacks:
            if lookback.day_spans:
                result = result.withColumns(_rolling_day_counts(lookback, lit(1)))
            result = _with_prior_race_windows(result, lookback, [])
    return result


def _group_by_entity(lookbacks: Sequence[Lookback]) -> dict[str, list[Lookback]]:
    groups: dict[str, list[Lookback]] = {}
    for lookback in lookbacks:
        groups.setdefault(lookback.entity, []).append(lookback)
    return groups


def _with_prior_race_windows(
    df: DataFrame, lookback: Lookback, subpartition_keys: list[str]
) -> DataFrame:
    """Add cumulative and recent-run columns, partitioned by the lookback and subpartition keys."""
    keys = [*lookback.keys, *subpartition_keys]
    window = Window.partitionBy(*keys).orderBy(*RACE_ORDER)
    window_funcs = {
        name: agg.before for name, agg in lookback.totals.items()
    } | lookback.recents
    if not lookback.shares_races:
        return df.withColumns(
            {name: func(window) for name, func in window_funcs.items()}
        )

    if not lookback.recents and all(agg.is_count for agg in lookback.totals.values()):
        # Subtraction is exact for counts: take the running count minus the current race's count.
        current_race = window.rangeBetween(Window.currentRow, Window.currentRow)
        counts = {
            name: F.sum(fill_null(agg.value, 0))
            for name, agg in lookback.totals.items()
        }
        return df.withColumns(
            {
                name: count.over(window) - count.over(current_race)
                for name, count in counts.items()
            }
        )

    # Otherwise, copy the values of a group's first row in each race to its other rows in that race.
    tiebreaker = "horse_slug" if lookback.recents else "result_id"
    window = window.orderBy(*RACE_ORDER, tiebreaker)
    race_window = Window.partitionBy(*keys, *RACE_ORDER).orderBy(tiebreaker)
    df = df.withColumns({name: func(window) for name, func in window_funcs.items()})
    return df.withColumns(
        {name: first(name).over(race_window) for name in window_funcs}
    )


def _rolling_day_counts(lookback: Lookback, run_count: Column) -> Columns:
    date_window = Window.partitionBy(*lookback.keys).orderBy(unix_date("race_date"))
    return {
        name: F.sum(run_count).over(date_window.rangeBetween(-days, -1))
        for name, days in lookback.day_spans.items()
    }


def _with_partitioned_lookbacks(
    df: DataFrame, skew: Skew, lookbacks: Sequence[Lookback]
) -> DataFrame:
    """Compute cumulative aggregates per time bucket, then recent-run windows per chunk."""
    lookbacks = [_with_run_count(lb) for lb in lookbacks if lb.totals or lb.recents]
    if not lookbacks:
        return df
    by_entity = _group_by_entity(lookbacks)
    value_columns = {
        name: agg.value for lb in lookbacks for name, agg in lb.totals.items()
    }
    time_bucket = when(any_of(skew.is_hot(entity) for entity in by_entity), skew.era)
    df = df.withColumns(value_columns | {"_era": time_bucket})
    df = df.unionByName(
        _build_carry_forward_rows(df, skew, lookbacks), allowMissingColumns=True
    )

    for entity, entity_lookbacks in by_entity.items():
        df = df.withColumn("_piece", when(skew.is_hot(entity), col("_era")))
        df = repartition_by_keys(df, skew.partitions, entity, "_piece")
        for lookback in entity_lookbacks:
            cumulative_lookback = Lookback(lookback.keys, _rebind_totals(lookback))
            df = _with_prior_race_windows(df, cumulative_lookback, ["_piece"])
            if lookback.recents:
                bucket_window = Window.partitionBy(*lookback.keys, "_piece").orderBy(
                    *RACE_ORDER
                )
                current_race = bucket_window.rangeBetween(
                    Window.currentRow, Window.currentRow
                )
                df = df.withColumn(
                    lookback.work_column("in_race"), F.count("*").over(current_race)
                )
        df = df.filter(~col("_opens").eqNullSafe(entity))

    for lookback in lookbacks:
        if lookback.recents:
            df = _with_chunked_recent_windows(df, lookback)
    return df


def _with_run_count(lookback: Lookback) -> Lookback:
    """Add the prior run count that recent-run windows need to assign rows to chunks."""
    if not lookback.recents:
        return lookback
    run_count = {lookback.work_column("earlier"): Total(F.sum, lit(1), is_count=True)}
    return replace(lookback, totals=lookback.totals | run_count)


def _rebind_totals(lookback: Lookback) -> dict[str, Total]:
    """Rebind each aggregate to read its input from the precomputed column of the same name."""
    return {
        name: agg._replace(value=col(name)) for name, agg in lookback.totals.items()
    }


def _build_carry_forward_rows(
    df: DataFrame, skew: Skew, lookbacks: Sequence[Lookback]
) -> DataFrame:
    """Build one row per lookback, hot group and time bucket with the totals of earlier buckets.

    Grouping sets compute all lookbacks in one pass. The race columns and other lookbacks' totals
    are null. ``_opens`` names the row's entity; the row can be dropped after that entity's windows.
    """
    keys = list(dict.fromkeys(key for lookback in lookbacks for key in lookback.keys))
    window = Window.partitionBy("_set", *keys).orderBy("_era")
    bucket_totals: Columns = {"_set": array(*(grouping(key) == 0 for key in keys))}
    carry_forward_totals: Columns = {}
    entity_cases = []
    for lookback in lookbacks:
        in_grouping_set = col("_set") == lit([key in lookback.keys for key in keys])
        entity_cases.append(
            (in_grouping_set & skew.is_hot(lookback.entity), lookback.entity)
        )
        for name, agg in _rebind_totals(lookback).items():
            bucket_totals[name] = agg.combine(agg.value)
            carry_forward_totals[name] = when(in_grouping_set, agg.before(window))
    return (
        df.filter(col("_era").isNotNull())
        .groupingSets(
            [[*lookback.keys, "_era"] for lookback in lookbacks], *keys, "_era"
        )
        .agg(*alias_columns(bucket_totals))
        .withColumn("_opens", first_match(entity_cases))
        .filter(col("_opens").isNotNull())
        .select(*keys, "_era", "_opens", *alias_columns(carry_forward_totals))
    )


def _with_chunked_recent_windows(df: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute recent-run windows per chunk, replicating races to later chunks that need them."""
    chunk_size = lookback.depth * CHUNK_LENGTH_IN_DEPTHS
    start = fill_null(lookback.work_column("earlier"), 0)
    end = start + col(lookback.work_column("in_race"))
    primary_chunk = floor(start / chunk_size)
    chunks = array(
        primary_chunk,
        floor(end / chunk_size),
        floor((end + lookback.depth) / chunk_size),
    )
    replicated_df = df.withColumn("_chunk", explode(array_distinct(chunks)))
    windowed_df = _with_prior_race_windows(
        replicated_df, replace(lookback, totals={}), ["_chunk"]
    )
    return windowed_df.filter(col("_chunk") == primary_chunk)


def _join_race_level_lookback(
    result: DataFrame, df: DataFrame, skew: Skew, lookback: Lookback
) -> DataFrame:
    """Compute a lookback at race level and join it back, as time buckets cannot split a hot race."""
    keys = [*lookback.keys, *RACE_ORDER]
    if lookback.totals:
        aggregates = {
            name: agg.combine(agg.value) for name, agg in lookback.totals.items()
        }
        races_df = df.groupBy(*keys).agg(
            F.min("result_id").alias("result_id"), *alias_columns(aggregates)
        )
        races_df = _with_partitioned_lookbacks(
            races_df, skew, [Lookback(lookback.keys, _rebind_totals(lookback))]
        )
        result = _join_group_results(
            result, races_df.select(*keys, *lookback.totals), keys
        )
    if lookback.recents:
        latest_df = latest_runs(df, keys, lookback.depth)
        latest_df = _with_partitioned_lookbacks(
            latest_df, skew, [replace(lookback, totals={})]
        )
        races_df = latest_df.filter(col("recency") == 1).select(
            *keys, *lookback.recents
        )
        result = _join_group_results(result, races_df, keys)
    return result


def _join_group_results(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join per-group results onto ``df`` using null-safe equality on the join keys."""
    key_aliases = {key: f"_answer_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        prepare_for_skew_join(group_df.withColumnsRenamed(key_aliases)),
        join_condition,
        "left",
    )
    return joined_df.drop(*key_aliases.values())
