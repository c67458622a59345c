"""Tests that each query with a SQL specification returns the same result as that SQL."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

import pytest

from furlong.specs import specified
from tests.compare import assert_frames_equal, expected
from tests.racing import RacingDataBuilder

# One query per strategy for splitting skewed horse, jockey, trainer, track and race keys.
SPLIT_QUERIES = [
    "cross_region_history",
    "last_five_form",
    "layoff_and_activity",
    "rolling_finish_positions",
    "speed_figures",
]
SAMPLE_QUERIES = ["career_stats", "jockey_trainer_prior_rates"]
QUERIES_WITH_FIXED_ROWS = [
    "column_completeness",
    "lake_status_report",
    "rail_parse_coverage",
    "sectional_coverage",
    "source_integrity_report",
]


def get_query_function(name: str) -> Callable:
    """Return the named query function from the package that contains its SQL specification."""
    package = specified()[name].parent.parent
    names = (module.name for module in pkgutil.iter_modules([str(package)]))
    modules = (
        importlib.import_module(f"furlong.{package.name}.{module}") for module in names
    )
    return next(getattr(module, name) for module in modules if hasattr(module, name))


@pytest.mark.parametrize("name", specified())
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert_frames_equal(
        get_query_function(name)(spark, awkward), expected(name, awkward)
    )


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_matches_sql_when_skewed_keys_are_split(spark, awkward, tiny_tasks, name):
    assert_frames_equal(
        get_query_function(name)(spark, awkward), expected(name, awkward)
    )


@pytest.mark.parametrize("name", SAMPLE_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_data, compiled, name):
    folder = str(sample_data / "sf0.01")
    assert_frames_equal(get_query_function(name)(spark, folder), expected(name, folder))


@pytest.mark.parametrize("name", QUERIES_WITH_FIXED_ROWS)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    folder = RacingDataBuilder().write(tmp_path)
    assert_frames_equal(get_query_function(name)(spark, folder), expected(name, folder))
