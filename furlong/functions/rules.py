"""Helpers for compiling ordered, declarative rule tables into a single CASE expression."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

Columns = dict[str, Column]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching rule. Null conditions are treated as false."""
    (condition, result), *remaining_rules = rules
    case_expr = when(condition, result)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def bucket_at_most(
    value: Column, bins: Mapping[float, object], default: object = None
) -> Column:
    """Return the label of the first bin where ``value <= bound``. Bounds must be ascending."""
    return first_match(
        ((value <= bound, label) for bound, label in bins.items()), default
    )


def bucket_below(
    value: Column, bins: Mapping[float, object], default: object = None
) -> Column:
    """Return the label of the first bin where ``value < bound``. Bounds must be ascending."""
    return first_match(
        ((value < bound, label) for bound, label in bins.items()), default
    )


def bucket_at_least(
    value: Column, bins: Mapping[float, object], default: object = None
) -> Column:
    """Return the label of the first bin where ``value >= bound``. Bounds must be descending."""
    return first_match(
        ((value >= bound, label) for bound, label in bins.items()), default
    )


def switch(
    value: Column, cases: Mapping[object, object], default: object = None
) -> Column:
    """Look up the value in ``cases`` by exact match, falling back to ``default``."""
    return first_match(
        ((value == case, result) for case, result in cases.items()), default
    )


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def points_if(condition: Column, points: Column | float) -> Column:
    """Return a score term: ``points`` if the condition is true, otherwise zero."""
    return when(condition, points).otherwise(0)
