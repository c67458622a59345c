"""Racing constants and column expressions shared by features, snapshots and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from furlong.functions.rules import bucket_at_most

RUN_KEY = ("race_id", "horse_slug")
RACE_ORDER = ("race_date", "race_id")
RUN_ORDER = (*RACE_ORDER, "horse_slug")

# Form does not transfer between countries, so most horse history is partitioned by location.
HORSE_LOCATION_KEY = ("horse_slug", "location")

PERSON_ROLES = ("jockey", "trainer")
ROLES = ("horse", *PERSON_ROLES)

# Initial rating for an unrated horse, and the lower and upper rating bounds.
STARTING_RATING = 1200
RATING_LIMITS = (600, 2200)
RATING_TYPE = "decimal(10,2)"

# Positions at or above this are sentinel values for "did not finish" or "not recorded".
MIN_PLACEHOLDER_POSITION = 50

# Inclusive upper bounds of barrier / field size; higher values are "outer".
DRAW_GROUPS = {0.33: "inner", 0.66: "middle"}

# Inclusive upper bounds of 800 m position / field size in one race; higher values are "closer".
RUNNING_STYLE_THRESHOLDS = {
    0.2: "leader",
    0.4: "on_pace",
    0.6: "midfield",
    0.8: "off_pace",
}


def won() -> Column:
    """Return whether the horse won, including dead heats."""
    return col("final_position") == 1


def placed() -> Column:
    """Return whether the horse finished in the top three."""
    return col("final_position") <= 3


def finished() -> Column:
    """Return whether the horse completed the race."""
    return col("final_position") < MIN_PLACEHOLDER_POSITION


def null_if_placeholder(position: Column) -> Column:
    """Replace the feed's placeholder positions with null."""
    return when(position < MIN_PLACEHOLDER_POSITION, position)


def draw_group() -> Column:
    """Bucket the barrier into the inner, middle or outer third of the field; null if missing."""
    relative_draw = col("barrier") / col("total_runners")
    return when(
        relative_draw.isNotNull(), bucket_at_most(relative_draw, DRAW_GROUPS, "outer")
    )


def style_in_race() -> Column:
    """Classify the running style in the current race. Uses in-race data, so is not a predictor."""
    relative_pos = col("position_800m") / col("total_runners")
    return when(relative_pos.isNull(), "unknown").otherwise(
        bucket_at_most(relative_pos, RUNNING_STYLE_THRESHOLDS, "closer")
    )
