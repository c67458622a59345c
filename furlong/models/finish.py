"""Predict each runner's finishing position with a linear regression on form and odds."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit

from furlong.functions.racing import RUN_KEY
from furlong.models.inputs import (
    DEFAULT_SPLIT,
    linear_score,
    build_model_inputs,
    relative_finish,
)
from furlong.operators.field import with_preceding_row_counts
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables, RacingTables

logger = logging.getLogger(__name__)


class FinishScores(NamedTuple):
    """Held-out predictions, with the mean absolute errors of the model and a midfield baseline."""

    runs: DataFrame
    error: float | None
    midfield_error: float | None


def predict_finishes(tables: RacingTables, split: date = DEFAULT_SPLIT) -> FinishScores:
    """Train on the runs before ``split`` and predict the position and rank of the held-out runs."""
    scratch = ScratchFolder(tables.spark, "finish-model", compact=True)
    inputs = build_model_inputs(tables, scratch)
    feature_cols = inputs.pre_race + inputs.market
    train_df = inputs.training(split, feature_cols, relative_finish())
    relative_score = lit(0.0)
    if not train_df.isEmpty():
        model = LinearRegression(regParam=1e-3, solver="normal").fit(train_df)
        relative_score = linear_score(model, feature_cols)

    field_size = col("total_runners")
    predicted = col("predicted_position")
    midfield = (field_size + 1) / 2
    position = least(
        greatest(midfield + relative_score * field_size, lit(1.0)), field_size
    )
    df = inputs.held_out(split).withColumn("predicted_position", position)
    df = df.select(*RUN_KEY, "final_position", field_size, predicted)
    df = with_preceding_row_counts(
        df, tables.skew, {"ahead": [predicted, col("horse_slug")]}
    )
    df = df.withColumn("predicted_rank", (col("ahead") + 1).cast("int")).drop("ahead")
    scored_df = scratch.stage(df)
    scratch.release(inputs.stored)

    mae_exprs = [
        avg(F.abs(pred - col("final_position"))) for pred in (predicted, midfield)
    ]
    mae, baseline_mae = scored_df.agg(*mae_exprs).first()
    logger.info("held-out error %s against %s for guessing midfield", mae, baseline_mae)
    return FinishScores(scored_df, mae, baseline_mae)


def finish_position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each held-out runner's predicted position and predicted rank within its race."""
    return predict_finishes(FolderTables(spark, folder)).runs
