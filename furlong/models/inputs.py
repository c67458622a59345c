"""Build non-null numeric model features and split them into training and held-out sets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, log1p, when

from furlong.features.form import activity, last_five, momentum
from furlong.features.people import MIDFIELD_POSITION, prior_runs_in_location
from furlong.features.rating import (
    EXPECTED_PLACE_RATE,
    EXPECTED_WIN_RATE,
    TYPICAL_WEIGHT,
    with_rating_only,
)
from furlong.functions.arithmetic import clamp, fill_null
from furlong.functions.racing import (
    MIN_PLACEHOLDER_POSITION,
    ROLES,
    RUN_KEY,
    placed,
    won,
)
from furlong.functions.rules import Columns, alias_columns
from furlong.operators.field import with_race_aggregates
from furlong.operators.history import History, compute_run_features
from furlong.operators.skew import Skew
from furlong.session import subset_key_joins
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import RacingTables
from furlong.sources.views import runs

DEFAULT_SPLIT = date(2024, 1, 1)

# Smoothing pseudo-count: this many average runs are added to shrink small samples towards the mean.
PRIOR_RUNS = 5

TYPICAL_ODDS = 10.0
MAX_INFORMATIVE_MARGIN = 20.0

LABEL_COLUMNS = (*RUN_KEY, "race_date", "final_position", "total_runners")

# The run columns that the features are derived from.
SOURCE_COLUMNS = (
    *LABEL_COLUMNS,
    *(
        "result_id",
        "location",
        "jockey_slug",
        "trainer_slug",
        "horse_elo",
        "is_elo_default",
    ),
    *("barrier", "weight", "win_odds", "margin", "position_800m", "position_400m"),
)
RUNNER_KEY = ["race_id", "runner"]


class ModelInputs(NamedTuple):
    """Features (one row per run), their names by category, and the staged DataFrame they read."""

    rows: DataFrame
    pre_race: list[str]
    market: list[str]
    in_race: list[str]
    stored: DataFrame

    def training(
        self, split: date, feature_cols: Sequence[str], label: Column
    ) -> DataFrame:
        """Return the runs before ``split``, with ``features`` and ``label`` columns for MLlib."""
        df = self.rows.filter(col("race_date") < lit(split)).withColumn("label", label)
        return VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(df)

    def held_out(self, split: date) -> DataFrame:
        """Return the runs on or after ``split``."""
        return self.rows.filter(col("race_date") >= lit(split))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the model's linear predictor as an expression, so scoring needs no feature vectors."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def relative_finish() -> Column:
    """Normalise the finishing position around midfield: about -0.5 for a win and 0.5 for last."""
    field_size = col("total_runners")
    return clamp((col("final_position") - (field_size + 1) / 2) / field_size, -0.5, 0.5)


def build_model_inputs(tables: RacingTables, scratch: ScratchFolder) -> ModelInputs:
    """Build and stage the model inputs, centring runner and market features on their race means.

    The runs stay bucketed by race. Only the few columns needed for horse, jockey and trainer
    history are shuffled, and only the aggregates are joined back. These are staged with the race
    means; the centred values would compress poorly, so they are computed on read.
    """
    skew = tables.skew
    rated_runs = with_rating_only(runs(tables), tables).select(
        *SOURCE_COLUMNS, _runner_id(skew)
    )
    with subset_key_joins(tables.spark):
        df = bucketed_df = scratch.bucketed(
            rated_runs, "race_id", skew.buckets("race_id")
        )
    for role in ROLES:
        totals = compute_run_features(
            bucketed_df, skew, partial(_history_totals, role), keep=RUNNER_KEY
        )
        df = df.join(skew.gathered(totals, "race_id"), RUNNER_KEY)
    pre_race = _form_features() | _pre_race_features()
    market = _market_features()
    in_race = _in_race_features()

    raw_features = pre_race | market
    race_means = {f"mean_{name}": avg(value) for name, value in raw_features.items()}
    centred_features = {
        name: value - col(f"mean_{name}") for name, value in raw_features.items()
    }
    race_features = {"log_field_size": log("total_runners")}
    df = with_race_aggregates(df, skew, race_means)
    with subset_key_joins(tables.spark):
        staged_df = scratch.stage(df.drop("result_id", "location", "runner"))
    scratch.release(bucketed_df)
    df = staged_df.select(
        *LABEL_COLUMNS, *alias_columns(centred_features | race_features | in_race)
    )
    return ModelInputs(
        df, [*pre_race, *race_features], list(market), list(in_race), staged_df
    )


def _runner_id(skew: Skew) -> Column:
    """Identify a runner within its race by row number, or by slug if ``race_id`` is skewed."""
    row_number = F.row_number().over(
        Window.partitionBy("race_id").orderBy("horse_slug")
    )
    return (col("horse_slug") if skew.splits("race_id") else row_number).alias("runner")


def _outcome_metrics() -> dict[str, tuple[Column, float]]:
    """Return each outcome metric's expression and prior mean."""
    return {
        "wins": (won().cast("int"), EXPECTED_WIN_RATE),
        "places": (placed().cast("int"), EXPECTED_PLACE_RATE),
        "finishes": (relative_finish(), 0.0),
    }


def _history_totals(role: str, history: History) -> Columns:
    prior_runs = prior_runs_in_location(history, role)
    totals = {
        f"{role}_total_{name}": prior_runs.sum(value)
        for name, (value, _) in _outcome_metrics().items()
    }
    totals[f"{role}_total_runs"] = prior_runs.count()
    if role != "horse":
        return totals
    return totals | {
        "recent_position": fill_null(
            last_five(history)["last_5_avg_position"], MIDFIELD_POSITION
        ),
        "momentum": momentum(history),
        "freshness": activity(history)["form_recency_score"],
    }


def _form_features() -> Columns:
    features = {
        name: col(name) for name in ("recent_position", "momentum", "freshness")
    }
    for role in ROLES:
        run_count = col(f"{role}_total_runs")
        has_slug = col(f"{role}_slug").isNotNull()
        features[f"{role}_experience"] = when(has_slug, log1p(run_count)).otherwise(0)
        for name, (_, prior_mean) in _outcome_metrics().items():
            total = fill_null(f"{role}_total_{name}", 0) + prior_mean * PRIOR_RUNS
            smoothed = total / (run_count + PRIOR_RUNS)
            features[f"{role}_{name}"] = when(has_slug, smoothed).otherwise(prior_mean)
    return features


def _pre_race_features() -> Columns:
    return {
        "rating": col("horse_elo").cast("double"),
        "unrated": col("is_elo_default").cast("double"),
        "draw": fill_null(clamp(col("barrier") / col("total_runners"), 0.0, 1.5), 0.5),
        "weight_carried": fill_null("weight", TYPICAL_WEIGHT),
    }


def _market_features() -> Columns:
    odds = when(col("win_odds") >= 1, col("win_odds")).otherwise(TYPICAL_ODDS)
    return {"log_odds": log(odds), "implied_chance": 1 / odds}


def _in_race_features() -> Columns:
    """Return features observed during the race. Only the leakage check may train on these."""
    features = {"beaten_lengths": clamp(col("margin"), 0.0, MAX_INFORMATIVE_MARGIN)}
    for position_col in ("position_800m", "position_400m"):
        position = when(col(position_col) < MIN_PLACEHOLDER_POSITION, col(position_col))
        features[f"own_{position_col}"] = position
        features[f"gain_from_{position_col}"] = position - col("final_position")
    indicators = {
        f"has_{name}": value.isNotNull().cast("double")
        for name, value in features.items()
    }
    return {
        name: fill_null(value, 0.0) for name, value in features.items()
    } | indicators
