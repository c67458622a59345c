"""Deterministic division, rounding and clamping helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

# Spark's round() converts every double to a string. rint() is far cheaper but rounds half to even,
# so values are first scaled up by a few ULPs (units in the last place), which only affects ties.
ROUNDING_CORRECTION_FACTOR = 1 + 2.0**-50


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to_long(value: Column) -> Column:
    """Round half away from zero and cast to bigint."""
    return rint(value * ROUNDING_CORRECTION_FACTOR).cast("bigint")


def ratio(
    numerator: Column,
    denominator: Column,
    decimals: int | None = None,
    default: float | None = None,
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or an operand is null.

    If ``decimals`` is given, round half away from zero and normalise negative zero to zero.
    """
    quotient = try_divide(numerator, denominator)
    if decimals is not None:
        scale = 10.0**decimals
        quotient = rint(quotient * (scale * ROUNDING_CORRECTION_FACTOR)) / scale + 0.0
    return quotient if default is None else fill_null(quotient, float(default))


def percentage(
    part: Column,
    total: Column,
    decimals: int | None = None,
    default: float | None = None,
) -> Column:
    """Return ``part`` as a percentage of ``total``. See :func:`ratio` for nulls and rounding."""
    return ratio(part * 100, total, decimals, default)
