"""As-of join: look up the latest value for a key before a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, last

from furlong.operators.skew import prepare_for_skew_join


def asof_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    has_hot_keys: bool,
) -> DataFrame:
    """Add to each row its key's latest ``value_col`` from a strictly earlier date, or null.

    Lookup values must be non-null; ties on date resolve to the greatest value. Both sides are
    unioned and forward-filled in one window, which avoids a many-to-many join. With hot keys, both
    are first reduced to one row per key and date, so the number of dates bounds a window partition.
    """
    if not has_hot_keys:
        return _forward_fill(
            df, lookup_df.select(key, date_col, value_col), key, date_col, value_col
        )
    key_dates = df.select(key, date_col).distinct()
    daily_values = lookup_df.groupBy(key, date_col).agg(
        F.max(value_col).alias(value_col)
    )
    asof_values = _forward_fill(key_dates, daily_values, key, date_col, value_col)
    return df.join(prepare_for_skew_join(asof_values), [key, date_col], "left")


def _forward_fill(
    df: DataFrame, lookup_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    # Input rows have a null value, so sorting nulls first keeps same-day values out of their frame.
    window = Window.partitionBy(key).orderBy(date_col, asc_nulls_first(value_col))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.unionByName(lookup_df, allowMissingColumns=True)
        .withColumn(
            "_latest", last(value_col, ignorenulls=True).over(cumulative_window)
        )
        .filter(col(value_col).isNull())
        .select(*df.columns, col("_latest").alias(value_col))
    )
