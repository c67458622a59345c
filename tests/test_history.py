"""Test history features against a brute-force reference, with and without skew handling."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col

from furlong.functions.racing import won
from furlong.operators.history import compute_run_features
from furlong.operators.skew import Skew
from tests.compare import index_by_key

SCHEMA = (
    "result_id bigint, race_id string, race_date date,"
    " horse_slug string, trainer_slug string, final_position int, weight double"
)
LARGE_TABLE_BYTES = 10**12


def generate_skewed_runs(hot_race_size: int = 0) -> list[dict]:
    """Generate runs with one horse in every race, half under one trainer and half on one date."""
    rng, runs = random.Random(3), []
    for race in range(240):
        race_date = date(2020, 1, 1) + timedelta(
            days=400 if race % 2 else rng.randint(0, 900)
        )
        opponents = rng.sample(
            range(400), hot_race_size if hot_race_size and race == 100 else 2
        )
        for horse in ("busy", *map(str, opponents)):
            run = {
                "result_id": len(runs),
                "race_id": f"r{race}",
                "race_date": race_date,
            }
            run["horse_slug"] = horse
            run["trainer_slug"] = rng.choice(["big", "big", None, f"small-{race % 40}"])
            run["final_position"] = rng.randint(1, 6)
            run["weight"] = rng.choice([None, 54.1, 54.1, 57.3])
            runs.append(run)
    return runs


def measures(entity: str):
    def build_features(history):
        prior_runs = history.of(entity)
        position = col("final_position")
        weight = col("weight")
        return {
            f"{entity}_measures": array(
                prior_runs.count(),
                prior_runs.count(won()),
                prior_runs.min(position),
                prior_runs.mean(weight),
                prior_runs.stddev(weight),
                prior_runs.previous(position, 2),
                prior_runs.recent_mean(position, 3, 4, default=-1),
                prior_runs.count_within(30),
            )
        }

    return build_features


def brute_force_history(run: dict, runs: list[dict], entity: str) -> list:
    race_key = (run["race_date"], run["race_id"])
    prior_runs = [
        r
        for r in runs
        if r[entity] == run[entity] and (r["race_date"], r["race_id"]) < race_key
    ]
    prior_runs.sort(key=lambda r: (r["race_date"], r["race_id"], r["horse_slug"]))
    positions = [r["final_position"] for r in prior_runs]
    weights = [r["weight"] for r in prior_runs if r["weight"] is not None]
    return [
        len(prior_runs),
        positions.count(1),
        min(positions, default=None),
        statistics.fmean(weights) if weights else None,
        statistics.stdev(weights) if len(weights) > 1 else None,
        positions[-2] if len(prior_runs) > 1 else None,
        round(statistics.fmean(positions[-3:]), 4) if prior_runs else -1,
        sum(1 <= (run["race_date"] - r["race_date"]).days <= 30 for r in prior_runs),
    ]


def skew_of(runs_df, stored_bytes=LARGE_TABLE_BYTES) -> Skew:
    return Skew(
        runs_df, runs_df.select("race_date", "race_id").distinct(), stored_bytes
    )


@pytest.mark.parametrize(
    ("stored_bytes", "huge_race"),
    [(0, 0), (LARGE_TABLE_BYTES, 0), (LARGE_TABLE_BYTES, 380)],
    ids=["small table", "hot horse and trainer", "hot race too"],
)
def test_history_matches_brute_force(spark, tiny_tasks, stored_bytes, huge_race):
    runs = generate_skewed_runs(huge_race)
    entities = ("horse_slug", "trainer_slug")
    runs_df = spark.createDataFrame(runs, SCHEMA).checkpoint()
    skew = skew_of(runs_df, stored_bytes)
    assert skew.splits("horse_slug") == bool(stored_bytes)
    assert skew.splits("race_id") == bool(huge_race)

    actual = index_by_key(
        compute_run_features(
            runs_df, skew, *map(measures, entities), keep=["result_id"]
        ),
        "result_id",
    )
    assert len(actual) == len(runs)
    for run in runs:
        for entity in entities:
            expected = pytest.approx(brute_force_history(run, runs, entity), abs=1e-9)
            assert actual[run["result_id"]][f"{entity}_measures"] == expected


def test_only_high_frequency_keys_are_hot(spark, tiny_tasks):
    runs_df = spark.createDataFrame(generate_skewed_runs(), SCHEMA)
    hot_df = (
        runs_df.filter(skew_of(runs_df).is_hot("horse_slug"))
        .select("horse_slug")
        .distinct()
    )
    assert [row.horse_slug for row in hot_df.collect()] == ["busy"]


def test_eras_follow_race_order_and_split_skewed_date(spark, tiny_tasks):
    runs_df = spark.createDataFrame(generate_skewed_runs(), SCHEMA)
    rows = sorted(
        runs_df.select(
            "race_date", "race_id", skew_of(runs_df).era.alias("era")
        ).collect()
    )
    eras = [row.era for row in rows]
    assert eras == sorted(eras)
    assert max(Counter(eras).values()) <= len(eras) / 50
