"""Tests for the row selection, lookup, comparison and merge operators."""

from __future__ import annotations

import pytest

from furlong.operators import latest
from furlong.operators.merge import with_new_ids
from tests.compare import index_by_key


@pytest.mark.parametrize("partitions_per_salt", [256, 1], ids=["direct", "salted"])
def test_latest_runs_are_ranked_by_recency(spark, monkeypatch, partitions_per_salt):
    monkeypatch.setattr(latest, "PARTITIONS_PER_SALT", partitions_per_salt)
    runs_df = spark.range(300).selectExpr(
        "id",
        "if(id < 2, 'small', 'big') AS trainer_slug",
        "date_add(DATE '2024-01-01', CAST(id DIV 100 AS INT)) AS race_date",
        "CAST(id % 100 DIV 10 AS STRING) AS race_id",
        "CAST(id % 10 AS STRING) AS horse_slug",
    )
    rows = index_by_key(latest.latest_runs(runs_df, ["trainer_slug"], 3), "id")
    assert {id_: row.recency for id_, row in rows.items()} == {
        299: 1,
        298: 2,
        297: 3,
        1: 1,
        0: 2,
    }


def test_new_ids_are_unique_above_existing_ids_and_independent_of_partitioning(spark):
    new_df = spark.range(500).toDF("horse")
    existing_df = spark.range(1000)
    first, second = (
        index_by_key(
            with_new_ids(new_df.repartition(count), existing_df, ["horse"]), "id"
        )
        for count in (1, 5)
    )
    assert first == second
    assert (len(first), min(first)) == (500, 1000)
