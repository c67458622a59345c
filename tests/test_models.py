"""Tests that models beat their baselines on held-out races without target leakage."""

from __future__ import annotations

import pandas as pd
import pytest

from furlong.functions.racing import won
from furlong.models.finish import finish_position_model, predict_finishes
from furlong.models.inputs import DEFAULT_SPLIT, build_model_inputs
from furlong.models.winner import (
    LEAKAGE_AUC_THRESHOLD,
    fit_win_model,
    leakage_model_check,
    score_winners,
    win_probability_model,
)
from furlong.sources.schemas import RACES, RESULTS
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables
from tests.compare import index_by_key
from tests.racing import build_edge_case_meetings


def auc_by_ranks(scores: pd.Series, is_win: pd.Series) -> float:
    wins = is_win.sum()
    return (scores.rank()[is_win].sum() - wins * (wins + 1) / 2) / (
        wins * (~is_win).sum()
    )


def test_win_probabilities_rank_winners_and_sum_to_one(spark, sample_data):
    scores = score_winners(FolderTables(spark, sample_data / "sf0.01"))
    runs = scores.runs.toPandas()
    assert scores.auc == pytest.approx(auc_by_ranks(runs.win_probability, runs.won))
    assert 0.6 <= scores.auc < LEAKAGE_AUC_THRESHOLD
    assert runs.win_probability.between(0, 1).all()
    assert (runs.groupby("race_id").win_probability.sum() - 1).abs().max() < 1e-9


def test_predicted_positions_beat_midfield_baseline(spark, sample_data):
    scores = predict_finishes(FolderTables(spark, sample_data / "sf0.01"))
    runs = scores.runs.toPandas().sort_values(["predicted_position", "horse_slug"])
    absolute_errors = (runs.predicted_position - runs.final_position).abs()
    assert scores.error == pytest.approx(absolute_errors.mean())
    assert scores.error <= 0.95 * scores.midfield_error
    assert runs.predicted_position.between(1, runs.total_runners).all()
    assert (runs.groupby("race_id").cumcount() + 1 == runs.predicted_rank).all()


def test_leakage_check_detects_in_race_features(spark, sample_data):
    models = index_by_key(
        leakage_model_check(spark, str(sample_data / "sf0.01")), "feature_set"
    )
    assert 0.6 <= models["clean"].auc < LEAKAGE_AUC_THRESHOLD <= models["leaky"].auc
    assert models["clean"][1:4] == models["leaky"][1:4]


@pytest.mark.parametrize(
    ("model", "label", "prediction"),
    [
        (win_probability_model, "won", "win_probability"),
        (finish_position_model, "final_position", "predicted_position"),
    ],
)
def test_race_predictions_are_independent_of_own_finishing_order(
    spark, awkward, tmp_path, model, label, prediction
):
    meetings = build_edge_case_meetings()
    race_id = meetings.rows[RACES][160]["race_id"]
    for row in meetings.rows[RESULTS]:
        if row["race_id"] == race_id and (row["position"] or 50) < 50:
            row["position"] = row["position"] % 3 + 1
    before, after = (
        index_by_key(model(spark, folder).where(f"race_id = '{race_id}'"), "horse_slug")
        for folder in (awkward, meetings.write(tmp_path))
    )
    assert any(after[horse][label] != run[label] for horse, run in before.items())
    for horse, run in before.items():
        assert after[horse][prediction] == pytest.approx(run[prediction], abs=1e-9)


def test_clean_and_leaky_models_converge(spark, sample_data):
    inputs = build_model_inputs(
        FolderTables(spark, sample_data / "sf0.01"), ScratchFolder(spark, "test")
    )
    for columns in (inputs.pre_race, inputs.pre_race + inputs.in_race):
        model = fit_win_model(
            inputs.training(DEFAULT_SPLIT, columns, won().cast("double"))
        )
        *_, previous_loss, final_loss = model.summary.objectiveHistory
        assert model.summary.totalIterations < model.getMaxIter()
        assert previous_loss - final_loss <= 1e-6 * final_loss


def test_win_probabilities_are_uniform_without_prior_races(spark, meetings, tmp_path):
    meetings.race("r1", "2024-03-02", "ace", "bolt", "comet", "dash")
    runs = win_probability_model(spark, meetings.write(tmp_path)).collect()
    assert [run.win_probability for run in runs] == [0.25] * 4
