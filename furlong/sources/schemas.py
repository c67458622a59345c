"""Names and declared schemas of the raw racing tables."""

from __future__ import annotations

RESULTS = "race_results"
RACES = "races"
SECTIONALS = "race_results_sectional_times"
MARGINS = "races_derived_sectional_margins"
RATINGS = "horse_elo_ratings"
TRAINING = "race_training_dataset"
HORSES = "horses"
MEETINGS = "race_meetings"
TRACKS = "tracks"

# The timing feed records each runner's position at these distances from the start, in metres.
CHECKPOINT_SPACING = 200
CHECKPOINTS = {
    metres: f"position_{metres}m" for metres in range(200, 3000, CHECKPOINT_SPACING)
}

SCHEMAS: dict[str, dict[str, str]] = {
    TRAINING: {
        "id": "bigint",
        "race_id": "string",
        "horse_slug": "string",
        "horse_name": "string",
        "horse_number": "int",
        "race_date": "date",
        "jockey_slug": "string",
        "barrier": "int",
        "weight": "decimal(4,1)",
        "final_position": "int",
        "margin": "decimal(4,2)",
        "win_odds": "decimal(5,2)",
        "prize_money": "decimal(12,2)",
        "position_800m": "int",
        "position_400m": "int",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    RACES: {
        "race_id": "string",
        "meeting_id": "bigint",
        "race_date": "date",
        "race_number": "int",
        "track_name": "string",
        "race_distance": "int",
        "race_class": "string",
        "track_condition": "string",
        "track_weather": "string",
        "race_weather": "string",
        "track_info": "string",
        "location": "string",
    },
    MEETINGS: {
        "meeting_id": "bigint",
        "meeting_date": "date",
        "track_name": "string",
        "race_count": "string",
        "rainfall_mm": "string",
        "penetrometer": "string",
    },
    RESULTS: {
        "id": "bigint",
        "race_id": "string",
        "horse_name": "string",
        "horse_slug": "string",
        "horse_number": "string",
        "barrier": "int",
        "original_weight": "double",
        "position": "int",
        "margin": "double",
        "jockey": "string",
        "jockey_slug": "string",
        "trainer": "string",
        "trainer_slug": "string",
        "win_odds": "double",
        "prize_money": "double",
        "position_800m": "int",
        "position_400m": "int",
        "finish_status": "string",
        "scraped_at": "timestamp",
    },
    SECTIONALS: {
        "race_id": "string",
        "horse_number": "int",
        "horse_name": "string",
        "race_distance": "int",
        **dict.fromkeys(CHECKPOINTS.values(), "int"),
        "finish_position": "int",
        "finish_time": "double",
        "sectional_400m": "double",
        "sectional_800m": "double",
        "cumulative_800m": "double",
        "scraped_at": "timestamp",
    },
    MARGINS: {
        "race_id": "string",
        "horse_number": "int",
        "margin_400m": "double",
        "margin_800m": "double",
    },
    RATINGS: {
        "id": "bigint",
        "horse_slug": "string",
        "race_id": "string",
        "race_date": "date",
        "elo_before": "decimal(10,2)",
        "elo_after": "decimal(10,2)",
    },
    HORSES: {
        "id": "bigint",
        "horse_slug": "string",
        "horse_name": "string",
        "total_races": "int",
        "wins": "int",
        "places": "int",
        "last_race_date": "date",
        "win_percentage": "smallint",
        "place_percentage": "smallint",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    TRACKS: {
        "track_name": "string",
        "standard_name": "string",
        "location": "string",
        "track_direction": "string",
        "track_category": "string",
        "track_type": "string",
        "is_metro": "boolean",
    },
}


def declared_schema(table: str) -> str:
    """Return a table's schema as a DDL string for Spark's readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
