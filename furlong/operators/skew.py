"""Skew detection: find hot keys and the time buckets used to split them across tasks.

Adaptive query execution (AQE) splits some skewed joins, but not joins to an aggregate, and a window
always processes a whole group in one task. Those steps therefore use a :class:`Skew`.
"""

from __future__ import annotations

import copy
import json
import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from furlong.functions.racing import RACE_ORDER, RUN_KEY
from furlong.session import shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.furlong.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

ROWS_PER_PARTITION_SETTING = "spark.furlong.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 500_000

# Partition count multiplier for steps that sort repeatedly or process very wide rows.
PARTITION_MULTIPLIER = 4

MEASURED_KEYS = ("race_id", "horse_slug", "jockey_slug", "trainer_slug")

# Row counts are estimated from file sizes to avoid triggering a Spark job.
STORED_BYTES_PER_ROW = 16

# Expected number of sampled rows for a value at the hot-key threshold.
SAMPLES_PER_HOT_VALUE = 100

# Bounds on the data collected to the driver and embedded in query plans, regardless of table size.
MAX_LISTED_VALUES = 1000
MAX_SALTS = 4096
MIN_TIME_BUCKETS = 64
MAX_TIME_BUCKETS = 16_384
SAMPLES_PER_TIME_BUCKET = 8


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Add a rebalance hint to force a separate shuffle between an aggregate and a join.

    AQE needs this shuffle to split the join when the other side has a hot key.
    """
    return aggregated_df.hint("rebalance")


def estimate_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count rounded up to a multiple of the cores, or None if one is enough.

    This caps the rows per partition. AQE sizes partitions by compressed bytes and never exceeds the
    session's partition count, so it does not bound the memory of a task that sorts repeatedly.
    """
    rows_per_partition = int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )
    if row_count <= rows_per_partition:
        return None
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(row_count / rows_per_partition / cores) * cores


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys``, letting Spark choose the partition count if none is given."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


class Skew:
    """Lazily computed skew statistics for one table.

    A key value is *hot* when it has more rows than ``spark.furlong.rowsPerTask`` or more than
    1/64 of the table. All values of an unprofiled key, such as track or distance, are treated as
    hot. The profile only affects partitioning, never the results.

    Tables that fit in a single task are not profiled. Their horse and race groups are not split,
    and all other keys are split by calendar year.
    """

    def __init__(self, rows: DataFrame, races: DataFrame, stored_bytes: int) -> None:
        setting = rows.sparkSession.conf.get(
            ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)
        )
        self._rows = rows
        self._races = races
        self._rows_per_task = int(setting)
        self._estimated_rows = stored_bytes / STORED_BYTES_PER_ROW
        self._fits_one_task = self._estimated_rows <= self._rows_per_task

    @cached_property
    def partitions(self) -> int | None:
        """The shuffle partition count for the table, or None if the table is small."""
        is_large = estimate_partition_count(
            self._rows.sparkSession, self._estimated_rows
        )
        return self._counted_partitions() if is_large else None

    @cached_property
    def finer(self) -> Skew:
        """This profile with smaller partitions, for memory-intensive steps."""
        if not self.partitions:
            return self
        profile = copy.copy(self)
        profile.partitions = self._counted_partitions(PARTITION_MULTIPLIER)
        profile.finer, profile._hot_values = profile, self._hot_values
        return profile

    def splits(self, key: str) -> bool:
        """Return whether any value of ``key`` must be split across tasks."""
        return self._hot_values.get(key) != []

    def buckets(self, key: str) -> int | None:
        """Return the bucket count for ``key``, or None if the table is small or the key is skewed."""
        return None if self.splits(key) else self.partitions

    def gathered(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key`` unless it is skewed, so that finer groupings avoid a shuffle."""
        return (
            rows
            if self.splits(key)
            else repartition_by_keys(rows, self.partitions, key)
        )

    def is_hot(self, key: str) -> Column:
        """Return a predicate matching the hot values of ``key``. Null is always treated as hot."""
        hot_values = self._hot_values.get(key)
        if hot_values is None:
            return lit(True)
        non_null_values = [value for value in hot_values if value is not None]
        return col(key).isNull() | col(key).isin(non_null_values)

    def join(self, runs_df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
        """Left-join runs to a table with one row per key, salting the first key's hot values."""
        if not self.splits(keys[0]):
            return runs_df.join(lookup_df, list(keys), "left")
        if keys[0] not in self._hot_values:
            return runs_df.join(prepare_for_skew_join(lookup_df), list(keys), "left")
        num_partitions = max(
            shuffle_partitions(runs_df.sparkSession), self.partitions or 0
        )
        num_salts = when(
            self.is_hot(keys[0]), min(num_partitions * 4, MAX_SALTS)
        ).otherwise(1)
        salted_df = runs_df.withColumn("_salt", pmod(F.hash(*RUN_KEY), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        if self.partitions:
            salted_df, replicated_df = (
                repartition_by_keys(df, num_partitions, *keys, "_salt")
                for df in (salted_df, replicated_df)
            )
        return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")

    @cached_property
    def era(self) -> Column:
        """The time bucket number of each row's race.

        Buckets follow race order and hold roughly equal numbers of races, even when one date has a
        large share of them. Rows are assigned by binary search over the bucket boundaries.
        """
        if self._fits_one_task:
            return year("race_date")
        boundaries = self._era_starts()
        boundary_array = from_json(
            lit(json.dumps(boundaries, default=str)),
            "array<struct<race_date:date,race_id:string>>",
        )
        race = struct(*RACE_ORDER)
        strides = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

        def binary_search_step(bucket: Column, stride: Column) -> Column:
            is_at_or_after_boundary = (
                try_element_at(boundary_array, bucket + stride) <= race
            )
            return when(is_at_or_after_boundary, bucket + stride).otherwise(bucket)

        return aggregate(lit(strides), lit(0), binary_search_step)

    def _counted_partitions(self, multiplier: int = 1) -> int:
        """Return the partition count for a large table, capped at its row count.

        Counts the rows, because the estimate from file sizes can be far too high or too low.
        """
        row_count = max(self._estimated_rows, self._row_count) * multiplier
        return min(
            estimate_partition_count(self._rows.sparkSession, row_count),
            max(self._row_count, 1),
        )

    @cached_property
    def _row_count(self) -> int:
        return self._rows.count()

    def _era_starts(self) -> list[dict]:
        """Return evenly spaced races as time bucket boundaries, using a sample of bounded size."""
        num_buckets = min(
            max(
                math.ceil(self._estimated_rows / self._rows_per_task), MIN_TIME_BUCKETS
            ),
            MAX_TIME_BUCKETS,
        )
        fraction = min(
            1.0, num_buckets * SAMPLES_PER_TIME_BUCKET / max(self._races.count(), 1)
        )
        sample = sorted(
            self._races.select(*RACE_ORDER).sample(fraction, seed=1).collect()
        )
        step = max(len(sample) // num_buckets, 1)
        return [race.asDict() for race in sample[step::step]]

    @cached_property
    def _hot_values(self) -> dict[str, list[str | None]]:
        """The hot values per key. Keys with too many are omitted, so all their values count as hot."""
        if self._fits_one_task:
            return {"race_id": [], "horse_slug": []}
        keys = [key for key in MEASURED_KEYS if key in self._rows.columns]
        threshold = max(
            min(self._rows_per_task, self._estimated_rows / MIN_TIME_BUCKETS), 1
        )
        fraction = min(1.0, SAMPLES_PER_HOT_VALUE / threshold)
        # Rows with a null horse_slug never reach a per-horse window, so they cannot skew it.
        is_grouped = col("value").isNotNull() | (col("key") != "horse_slug")
        hot_groups = (
            self._rows.select(*keys)
            .sample(fraction, seed=1)
            .unpivot([], keys, "key", "value")
            .filter(is_grouped)
            .groupBy("key", "value")
            .count()
            .filter(col("count") > threshold * fraction)
            .withColumn(
                "place", row_number().over(Window.partitionBy("key").orderBy("value"))
            )
            .filter(col("place") <= MAX_LISTED_VALUES + 1)
            .collect()
        )
        values_by_key = {
            key: [row.value for row in hot_groups if row.key == key] for key in keys
        }
        return {
            key: values
            for key, values in values_by_key.items()
            if len(values) <= MAX_LISTED_VALUES
        }
