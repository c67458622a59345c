"""Predict win probabilities with a logistic regression on pre-race features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, exp, greatest, lit

from furlong.functions.racing import RUN_KEY, won
from furlong.models.inputs import (
    DEFAULT_SPLIT,
    ModelInputs,
    linear_score,
    build_model_inputs,
)
from furlong.operators.field import with_race_aggregates
from furlong.operators.parallel import side_by_side
from furlong.operators.profile import literal_rows
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables, RacingTables

logger = logging.getLogger(__name__)

# Racing models without target leakage score well below this ROC AUC.
LEAKAGE_AUC_THRESHOLD = 0.91

MIN_PROBABILITY = 1e-9

# Spark requires an iteration limit. This is the largest it accepts, so effectively unlimited.
NO_ITERATION_LIMIT = 2**31 - 1


class WinScores(NamedTuple):
    """The held-out runs with their win probabilities, and the resulting ROC AUC."""

    runs: DataFrame
    auc: float | None


def score_winners(tables: RacingTables, split: date = DEFAULT_SPLIT) -> WinScores:
    """Train on the runs before ``split``, without odds features, and score the held-out runs."""
    scratch = ScratchFolder(tables.spark, "win-model", compact=True)
    inputs = build_model_inputs(tables, scratch)
    predictions = _predict_held_out_probabilities(inputs, inputs.pre_race, split)
    with_totals = with_race_aggregates(
        predictions, tables.skew, {"field_chance": F.sum("chance")}
    )
    probability = (col("chance") / col("field_chance")).alias("win_probability")
    scored_df = scratch.stage(with_totals.select(*RUN_KEY, "won", probability))
    scratch.release(inputs.stored)
    auc = area_under_roc(scored_df, "win_probability")
    logger.info("held-out area under the ROC curve: %s", auc)
    return WinScores(scored_df, auc)


def fit_win_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features``, iterating until convergence."""
    return LogisticRegression(regParam=1e-4, maxIter=NO_ITERATION_LIMIT).fit(train_df)


def area_under_roc(scored_df: DataFrame, score_col: str) -> float | None:
    """Return the exact ROC AUC against the ``won`` label, or None if either class is missing."""
    if not _has_both_classes(scored_df, col("won")):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
    return evaluator.evaluate(
        scored_df.select(score_col, col("won").cast("double").alias("label"))
    )


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each held-out runner's win probability, normalised to sum to 1 per race."""
    return score_winners(FolderTables(spark, folder)).runs


def leakage_model_check(
    spark: SparkSession, folder: str, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Train the same model with and without in-race features and compare their held-out AUCs.

    The leaky model is a reference for target leakage. If the clean model scores close to it, the
    pre-race features leak too.
    """
    with ScratchFolder(spark, "leakage-check", compact=True) as scratch:
        inputs = build_model_inputs(FolderTables(spark, folder), scratch)
        feature_sets = {
            "clean": inputs.pre_race,
            "leaky": inputs.pre_race + inputs.in_race,
        }

        def evaluate(name: str) -> float | None:
            return area_under_roc(
                _predict_held_out_probabilities(inputs, feature_sets[name], split),
                "chance",
            )

        aucs = side_by_side(spark, evaluate, feature_sets)
        is_test = col("race_date") >= lit(split)
        counts = inputs.rows.agg(
            *map(count_if, (~is_test, is_test, is_test & won()))
        ).first()
    if (aucs["clean"] or 0) >= LEAKAGE_AUC_THRESHOLD:
        logger.warning(
            "the clean model reaches %.3f, which suggests leakage", aucs["clean"]
        )
    return literal_rows(
        spark,
        [(name, *counts, auc) for name, auc in aucs.items()],
        "feature_set string, train_rows bigint, test_rows bigint, test_wins bigint, auc double",
    )


def _predict_held_out_probabilities(
    inputs: ModelInputs, feature_cols: Sequence[str], split: date
) -> DataFrame:
    """Predict each held-out run's unnormalised win probability as ``chance``.

    Falls back to uniform probabilities within each race if the training set lacks either class.
    """
    train_df = inputs.training(split, feature_cols, won().cast("double"))
    probability = 1 / col("total_runners")
    if _has_both_classes(train_df, won()):
        model = fit_win_model(train_df)
        probability = greatest(
            1 / (1 + exp(-linear_score(model, feature_cols))), lit(MIN_PROBABILITY)
        )
    return inputs.held_out(split).select(
        *RUN_KEY, won().alias("won"), probability.alias("chance")
    )


def _has_both_classes(df: DataFrame, label: Column) -> bool:
    return bool(df.agg(bool_or(label) & ~bool_and(label)).first()[0])
