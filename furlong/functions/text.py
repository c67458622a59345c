"""Cleaning and join key normalisation for scraped text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

from furlong.functions.rules import first_match


def match_first_pattern(
    text: Column, patterns: Mapping[str, object], default: object = None
) -> Column:
    """Return the value mapped to the first regex that matches the text, ignoring case."""
    rules = (
        (contains_pattern(text, pattern), result)
        for pattern, result in patterns.items()
    )
    return first_match(rules, default)


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether the text contains a case-insensitive regex match; null for null text."""
    return text.rlike(f"(?i){pattern}")


def decode_apostrophes(name: Column) -> Column:
    """Decode the HTML-escaped apostrophes in names from the timing feed."""
    return replace(name, lit("&#39;"), lit("'"))


def name_key(name: Column) -> Column:
    """Trim and lowercase a horse name for use as a join key across feeds."""
    return lower(trim(name))


def clean_horse_name(name: Column) -> Column:
    """Remove the plus sign that number formatting leaves after a capital E."""
    return replace(name, lit("E+"), lit("E"))


def strip_exponent(number: Column) -> Column:
    """Strip the scientific-notation suffix from a saddlecloth number: ``13e+0`` becomes ``13``."""
    return regexp_replace(number, r"[eE]\+?[0-9]*\z", "")


def number_from_digits(text: Column) -> Column:
    """Strip non-digits and cast to int; null if there are no digits or the value overflows."""
    return regexp_replace(text, "[^0-9]", "").try_cast("int")


def plain_number(text: Column) -> Column:
    """Cast the text to int if it consists of one to nine digits, otherwise return null."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def display_name(slug: Column) -> Column:
    """Convert a slug to a display name: ``black-caviar`` becomes ``Black Caviar``."""
    return initcap(replace(slug, lit("-"), lit(" ")))
