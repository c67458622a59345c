"""Point-in-time audit that detects data leakage in features.

A feature that uses only past data is unaffected by removing later races. The audit builds features
from both the full and a truncated history, then counts the rows before the cutoff that differ.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, lit

from furlong.features.career import travel
from furlong.features.people import prior_runs_in_location
from furlong.functions.arithmetic import fill_null
from furlong.functions.racing import ROLES, won
from furlong.functions.rules import Columns, points_if
from furlong.operators.history import History, compute_run_features
from furlong.operators.profile import compare_tables, stack
from furlong.operators.skew import Skew
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables
from furlong.sources.views import FORM_COLUMNS, runs

DEFAULT_CUT = date(2024, 1, 1)

FeatureBuilder = Callable[[DataFrame], DataFrame]


def audit(
    history_df: DataFrame, builders: Mapping[str, FeatureBuilder], cutoff: date
) -> DataFrame:
    """Count, per variant and feature, the runs before the cutoff that depend on later races.

    Each builder takes runs and returns one row per run, with ``result_id`` and the feature columns.
    """
    truncated_df = history_df.filter(col("race_date") < lit(cutoff))
    return stack(
        compare_tables(
            builder(history_df), builder(truncated_df), ["result_id"]
        ).select(
            col("column_name").alias("feature"),
            lit(variant).alias("variant"),
            col("new_rows").alias("rows_compared"),
            col("changed_rows").alias("rows_changed"),
            (col("changed_rows") > 0).alias("leaks"),
        )
        for variant, builder in builders.items()
    )


def point_in_time_audit(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUT
) -> DataFrame:
    """Audit win counts and the travel flag, built point in time and built from whole careers.

    The whole-career variant is the control: an audit that does not flag it proves nothing.
    """
    tables = FolderTables(spark, folder)
    required_columns = [*FORM_COLUMNS, "result_id", "location"]
    history_df = ScratchFolder(spark, "audit", compact=True).stage(
        runs(tables).select(*required_columns)
    )
    variants = {
        "prior": _build_point_in_time_features,
        "whole_history": _build_leaky_features,
    }

    def get_builders(role: str) -> dict[str, FeatureBuilder]:
        return {
            name: partial(builder, tables.skew, role)
            for name, builder in variants.items()
        }

    # Audit each role separately to avoid shuffling the other roles' keys and counts.
    return stack(audit(history_df, get_builders(role), cutoff) for role in ROLES)


def _build_point_in_time_features(skew: Skew, role: str, rows: DataFrame) -> DataFrame:
    def build_features(history: History) -> Columns:
        wins = prior_runs_in_location(history, role).count(won())
        features = {f"{role}_wins": points_if(col(f"{role}_slug").isNotNull(), wins)}
        if role == "horse":
            features["cross_region"] = travel(history)["is_cross_region_horse"]
        return features

    return compute_run_features(rows, skew, build_features, keep=["result_id"])


def _build_leaky_features(skew: Skew, role: str, rows: DataFrame) -> DataFrame:
    keys = [f"{role}_slug", "location"]
    career_totals_df = rows.groupBy(*keys).agg(count_if(won()).alias("wins"))
    features = [fill_null("wins", 0).alias(f"{role}_wins")]
    if role == "horse":
        country_count = count("*").over(Window.partitionBy("horse_slug"))
        career_totals_df = career_totals_df.withColumn(
            "cross_region", country_count > 1
        )
        features.append(col("cross_region"))
    return skew.join(rows, career_totals_df, *keys).select("result_id", *features)
