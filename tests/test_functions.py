"""Edge-case tests for the scalar column functions."""

from __future__ import annotations

import math

from pyspark.sql.functions import col, expr, lit

from furlong.functions.arithmetic import clamp, ratio
from furlong.functions.rules import bucket_at_most
from furlong.functions.text import (
    name_key,
    number_from_digits,
    plain_number,
    strip_exponent,
)


def evaluate(spark, column_fn, *values):
    return list(
        spark.range(1).select(*(column_fn(lit(value)) for value in values)).first()
    )


def test_ratio_rounding_matches_integer_arithmetic(spark):
    pairs_df = spark.range(200_000).selectExpr(
        "id % 500 - 250 AS top", "id DIV 500 + 1 AS bottom"
    )
    for decimals in (2, 4):
        scale = 10**decimals
        exact = (
            expr(f"sign(top) * ((2 * abs(top) * {scale} + bottom) DIV (2 * bottom))")
            / scale
        )
        assert pairs_df.filter(
            ratio(col("top"), col("bottom"), decimals) != exact
        ).isEmpty()


def test_ratio_avoids_negative_zero_and_handles_zero_denominator(spark):
    rounded, fallback = evaluate(
        spark, lambda divisor: ratio(lit(-1), divisor, 2, 9), 1000, 0
    )
    assert math.copysign(1, rounded) == 1
    assert fallback == 9


def test_clamp_preserves_null(spark):
    assert evaluate(spark, lambda value: clamp(value, 0, 1), -3, 0.5, 7, None) == [
        0,
        0.5,
        1,
        None,
    ]


def test_bucket_upper_bounds_are_inclusive(spark):
    labels = evaluate(
        spark, lambda value: bucket_at_most(value, {1: "a", 2: "b"}, "c"), 1, 2, 3, None
    )
    assert labels == ["a", "b", "c", "c"]


def test_parses_malformed_saddlecloth_numbers(spark):
    # These malformed numbers are synthetic test data.
    numbers = ("13e+0", "07", "1a", "4e\n", "9" * 12)
    assert evaluate(spark, strip_exponent, *numbers) == [
        "13",
        "07",
        "1a",
        "4e\n",
        "9" * 12,
    ]
    assert evaluate(spark, number_from_digits, *numbers) == [130, 7, 1, 4, None]
    assert evaluate(spark, plain_number, *numbers) == [None, 7, None, None, None]


def test_name_key_lowercases_and_trims_spaces_but_not_other_whitespace(spark):
    assert evaluate(spark, name_key, " ÉCLAIR ", "Dash\t") == ["éclair", "dash\t"]
