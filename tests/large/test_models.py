"""Test that building model inputs shuffles only the required columns."""

from __future__ import annotations

import pytest

from furlong.models import finish, winner
from furlong.models.inputs import build_model_inputs
from furlong.sources.scratch import ScratchFolder
from furlong.sources.tables import FolderTables

MODELS = [
    winner.win_probability_model,
    finish.finish_position_model,
    winner.leakage_model_check,
]


@pytest.mark.parametrize("model", MODELS)
def test_passthrough_columns_are_shuffled_once(spark, awkward, shuffles, model):
    assert not model(spark, awkward).isEmpty()
    assert sum("barrier" in columns for columns in shuffles) == 1


def test_ratings_shuffle_once_and_field_relative_features_are_not_stored(
    spark, awkward, shuffles
):
    with ScratchFolder(spark, "test") as scratch:
        inputs = build_model_inputs(FolderTables(spark, awkward), scratch)
        stored_columns = spark.read.parquet(*inputs.rows.inputFiles()).columns
    assert sum("elo_before" in columns for columns in shuffles) == 1
    assert "jockey_wins" in set(inputs.pre_race) - set(stored_columns)
