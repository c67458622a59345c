"""Physical plan tests for predicate pushdown, column pruning and skew handling."""

from __future__ import annotations

import re

import pytest
from furlong.features.career import career_stats
from furlong.features.people import jockey_trainer_prior_rates, rolling_finish_positions


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(query) -> str:
        query(spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(career_stats)
    assert "LessThan(position,50)" in plan
    assert (
        "ReadSchema: struct<id:bigint,race_id:string,horse_slug:string,position:int>"
        in plan
    )
    assert "track_info" not in plan


@pytest.mark.parametrize(
    "query", [jockey_trainer_prior_rates, rolling_finish_positions]
)
def test_skewed_keys_are_split_across_partitions(plan_of, query):
    plan = plan_of(query)
    shuffle_keys = re.findall(
        r"hashpartitioning\(((?:jockey_slug|trainer_slug|track_name).*)\)", plan
    )
    assert shuffle_keys
    assert all(re.search("_era|_piece|_chunk", keys) for keys in shuffle_keys)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
