"""Upsert, merge and deduplication operators for tables with a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from furlong.functions.rules import first_match
from furlong.session import shuffle_partitions

ID_BUCKETS_PER_PARTITION = 16


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all source rows plus the target rows whose key is not in the source."""
    unmatched_df = target_df.join(source_df.select(*keys), list(keys), "left_anti")
    return source_df.unionByName(unmatched_df, allowMissingColumns=True)


def apply_deltas(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to existing totals by summing every non-key column per key."""
    sums = [F.sum(name).alias(name) for name in deltas_df.columns if name not in keys]
    return totals_df.unionByName(deltas_df).groupBy(*keys).agg(*sums)


def classify_merge_actions(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full-outer-join the target and source, and label each row with its merge ``action``.

    Keys found only in the target are ``deleted`` and retain their target values. The rest are
    ``inserted`` or ``updated`` and take all source values, including nulls. Columns missing from
    the source retain their target values.
    """
    value_columns = [name for name in source_df.columns if name not in keys]
    joined_df = target_df.withColumn("_stored", lit(True)).join(
        source_df.select(*keys, struct(*value_columns).alias("_source")),
        list(keys),
        "full",
    )
    is_deleted = col("_source").isNull()
    merged_values = {
        name: when(~is_deleted, col("_source")[name]).otherwise(
            col(name) if name in target_df.columns else None
        )
        for name in value_columns
    }
    action = first_match(
        [(is_deleted, "deleted"), (col("_stored"), "updated")], "inserted"
    )
    return joined_df.withColumns(merged_values | {"action": action}).drop(
        "_stored", "_source"
    )


def with_new_ids(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign a surrogate ``id`` above the maximum in ``existing_df``, stable across task retries.

    Rows are numbered within hash buckets with interleaved IDs to avoid a single-partition window.
    """
    max_id = existing_df.agg(F.max("id")).first()[0] or 0
    num_buckets = shuffle_partitions(df.sparkSession) * ID_BUCKETS_PER_PARTITION
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn("id", row_index * num_buckets + bucket + (max_id + 1))


def resolve_duplicates(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate existing and incoming rows by key, keeping the lowest ``result_id``.

    Returns incoming rows with ``fate`` set to ``accepted``, ``repeat`` or ``redelivered`` (same ID
    as the existing row), plus any superseded existing rows marked ``displaced``.
    """
    incoming_keys_df = incoming_df.select(*keys).distinct()
    matched_df = existing_df.select(*incoming_df.columns).join(
        incoming_keys_df, list(keys), "left_semi"
    )
    candidates_df = incoming_df.withColumn("_new", lit(True)).unionByName(
        matched_df.withColumn("_new", lit(False))
    )
    result_id = col("result_id")
    is_new = col("_new")
    min_ids_df = candidates_df.groupBy(*keys).agg(
        F.min(result_id).alias("_lowest"),
        F.min(when(~is_new, result_id)).alias("_kept"),
    )
    # Join back on result_id rather than the key to avoid skew from heavily duplicated keys.
    join_id = explode(array_compact(array_distinct(array("_lowest", "_kept"))))
    min_ids_df = min_ids_df.select(join_id.alias("result_id"), "_lowest", "_kept")
    is_lowest_id = result_id == col("_lowest")
    status = first_match(
        [
            (~is_new, when(~is_lowest_id, "displaced")),
            (result_id == col("_kept"), "redelivered"),
            (is_lowest_id, "accepted"),
        ],
        "repeat",
    )
    classified_df = candidates_df.join(min_ids_df, "result_id", "left").withColumn(
        "fate", status
    )
    return classified_df.filter(col("fate").isNotNull()).select(
        *incoming_df.columns, "fate"
    )
