"""Fixtures for inspecting the shuffles in large-table query plans."""

from __future__ import annotations

import pytest

from tests.large.shuffles import shuffled_columns


@pytest.fixture
def shuffles(spark, tiny_partitions, monkeypatch) -> list[set[str]]:
    """Record the columns of each shuffle in the plan of every DataFrame that is written."""
    recorded_shuffles = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        recorded_shuffles.extend(shuffled_columns(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return recorded_shuffles
