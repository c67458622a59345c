"""Builders for small racing test tables. All names, results and corrupted text are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from furlong.sources import schemas
from furlong.sources.tables import FolderTables

DEFAULT_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    **{
        f"decimal({p},{s})": pa.decimal128(p, s) for p in (4, 5, 10, 12) for s in (1, 2)
    },
}

TRACKS = [
    ("Hilltop", "Hilltop", "AU", "clockwise", "Metro", "Turf", True),
    ("Royal Hilltop", "Hilltop", "AU", "clockwise", "Metro", "Turf", False),
    ("Creekside", "Creekside", "AU", "anticlockwise", "Provincial", "Dirt", False),
    ("Harbour Park", "Harbour", "HK", "clockwise", "Metro", "Turf", True),
]
TRACK_NAMES = [*["Hilltop"] * 5, *["Harbour Park"] * 3, "Royal Hilltop", "Creekside"]
EDGE_CASE_TRACK_NAMES = ["Harbour", " hilltop", "Bay SYNTHETIC", None]
DISTANCES = [*[1200] * 5, 1000, 1300, 1600, 1650, 2000, 2200, 3200, 0, None, None]
CLASSES = [
    *(
        "Group 1",
        "G2 Fillies & Mares",
        "group 3",
        "Listed 2yo",
        "BM78",
        "Benchmark 94",
        "bm 5",
    ),
    *(
        "Class 4",
        "Class 2, Set Weights",
        "C6 Hcp",
        "Maiden 3-y-o",
        "MDN Fillies",
        "Open Mares",
    ),
    *("0 - 58", "Rest. 64", "3 Year Old", "x\nClass 1", "", None),
]
GOINGS = [
    *(
        "Firm 1",
        "Good",
        "Good 3",
        "GOOD 3",
        "Soft 5",
        "Soft7",
        " Soft 7",
        "Heavy 8",
        "Heavy 10",
    ),
    *("Yielding", "Wet Slow", "All Weather", "", None),
]
RAIL_NOTES = [
    *(
        "RAIL - True",
        "rail - true to the 900m, Out 2m after",
        "RAIL - +4.5m",
        "RAIL - Out 7.5m",
    ),
    *(
        "RAIL - Out\n3.m",
        "RAIL - out 3m",
        "Gates moved +1.5m",
        "Watered\nRAIL - True",
        None,
    ),
]
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        r"\N",
        'The "Boss", Too',
        "Two\nLines",
        "Old\r\nMac\r",
        "Back\\",
        '\\"',
        "#1 Fan",
    ),
    *("BLAZE+ AWAY", "Twin", "Twin", "É" * 60, None),
]
ODDS = [
    1.5,
    2.4,
    3.0,
    4.8,
    6.0,
    10.0,
    12.0,
    15.0,
    20.0,
    2.675,
    100.0,
    999.995,
    1001.0,
    0.0,
    None,
]


class RacingDataBuilder:
    """Build the raw racing tables as lists of rows. Unspecified columns default to null."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict[str, Any]]] = defaultdict(list)
        for track in TRACKS:
            self.add(
                schemas.TRACKS, **dict(zip(schemas.SCHEMAS[schemas.TRACKS], track))
            )

    def add(self, table: str, **values: Any) -> dict[str, Any]:
        """Add and return a row, defaulting its id to the next in sequence and its timestamps."""
        timestamps = dict.fromkeys(
            ("scraped_at", "created_at", "updated_at"), DEFAULT_TIMESTAMP
        )
        row = {"id": len(self.rows[table]) + 1, **timestamps, **values}
        self.rows[table].append(row)
        return row

    def race(self, race_id: str, iso_date: str, *finishers: str, **values: Any) -> None:
        """Add a race and the horses that ran in it, in finishing order."""
        attrs = {"track_name": "Hilltop", "race_distance": 1200} | values
        self.add(
            schemas.RACES,
            race_id=race_id,
            race_date=date.fromisoformat(iso_date),
            **attrs,
        )
        for position, horse in enumerate(finishers, start=1):
            self.result(race_id, horse, position)

    def result(
        self, race_id: str, horse: str | None, position: int | None, **values: Any
    ) -> dict:
        """Add one scraped result row for a runner."""
        run = {
            "race_id": race_id,
            "horse_slug": horse,
            "horse_name": horse,
            "position": position,
        }
        return self.add(
            schemas.RESULTS, **(run | {"finish_status": "FINISHED"} | values)
        )

    def write(self, folder: Path) -> str:
        """Write all tables to Parquet, including empty ones, and return the folder path."""
        for table in schemas.SCHEMAS:
            write_rows(table, self.rows[table], folder / f"{table}.parquet")
        return str(folder)

    def tables(self, spark: SparkSession, folder: Path) -> FolderTables:
        """Write the tables and return a ``FolderTables`` reader for them."""
        return FolderTables(spark, self.write(folder))


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows to one Parquet file with a table's declared schema."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in schemas.SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def build_edge_case_meetings() -> RacingDataBuilder:
    """Build a small ten-year racing dataset covering edge cases and data quality issues.

    One horse wins and one loses nearly every race, so both reach the rating limits. The data is
    skewed: one trainer has half the runners and one race is oversized. It also includes horses
    that run twice a day, duplicate rows and orphaned rows.
    """
    rng = random.Random(7)
    builder = RacingDataBuilder()
    day = date(2016, 6, 1)
    horses = [f"horse-{index}" for index in range(18)] + ["o'éclair--of-ARC", ""]
    for index in range(170):
        day += timedelta(days=rng.choice([0, 0, 0, 1, 7, 14, 28, 30, 60, 90]))
        is_upcoming = index >= 166
        race_date = (
            date(2026, 2, 1 + index % 2) if is_upcoming else min(day, date(2026, 1, 31))
        )
        race = _add_race(builder, rng, f"{rng.choice('aBé')}-{index}", race_date)
        runners = [
            "champion",
            *rng.sample(horses, rng.choice([1, 3, 5, 8, 13])),
            "plodder",
        ]
        if index == 60:
            runners += [f"extra-{i}" for i in range(120)]
        elif index % 40 == 7:
            runners = runners[1:2]
        for place, horse in enumerate(
            runners if index < 150 else reversed(runners), start=1
        ):
            _add_runner(builder, rng, race, horse, place, is_upcoming)

    builder.result("no-such-race", "horse-1", 1)
    builder.add(
        schemas.SECTIONALS, race_id="no-such-race", horse_number=1, horse_name="horse-1"
    )
    builder.add(
        schemas.TRAINING, race_id="withdrawn", horse_slug="horse-1", position_800m=2
    )
    builder.add(
        schemas.HORSES, horse_slug="champion", horse_name="stale", total_races=0
    )
    builder.add(schemas.HORSES, horse_slug="never-ran")
    builder.add(schemas.MEETINGS, meeting_id=1, race_count=" 8 ", penetrometer="n/a")
    ids = list(range(1, len(builder.rows[schemas.RESULTS]) + 1))
    rng.shuffle(ids)
    for row, shuffled_id in zip(builder.rows[schemas.RESULTS], ids):
        row["id"] = shuffled_id
    return builder


def _sample_usual_or_edge_case(
    rng: random.Random, usual_value: Any, edge_cases: list
) -> Any:
    return usual_value if rng.random() < 0.85 else rng.choice(edge_cases)


def _add_race(
    builder: RacingDataBuilder, rng: random.Random, race_id: str, day: date
) -> dict:
    return builder.add(
        schemas.RACES,
        race_id=race_id,
        race_date=day,
        track_name=_sample_usual_or_edge_case(
            rng, rng.choice(TRACK_NAMES), EDGE_CASE_TRACK_NAMES
        ),
        race_distance=rng.choice(DISTANCES),
        race_class=rng.choice(CLASSES),
        track_condition=rng.choice(GOINGS),
        race_weather=rng.choice(["Fine", "Light RAIN", None]),
        track_info=rng.choice(RAIL_NOTES),
        location=rng.choice(["AU", "HK", None]),
    )


def _add_runner(
    builder: RacingDataBuilder,
    rng: random.Random,
    race: dict,
    horse: str,
    place: int,
    is_upcoming: bool,
) -> None:
    def sample_position() -> int | None:
        return (
            rng.choice([*range(1, 9), None, None, None]) if rng.random() < 0.98 else 99
        )

    def sample_scraped_at() -> datetime:
        delay = timedelta(
            days=_sample_usual_or_edge_case(rng, 0, [-1, 40, 3000]),
            seconds=rng.random() * 86_400,
        )
        return datetime.combine(race["race_date"], datetime.min.time(), UTC) + delay

    key = {"race_id": race["race_id"]}
    name = _sample_usual_or_edge_case(rng, horse, EDGE_CASE_NAMES)
    sectional_name = name and name.replace("'", rng.choice(["'", "&#39;"]))
    edge_case_numbers = [
        f"{place}e",
        f"{place}E+0",
        f"0{place}",
        f"{place}e\n",
        "-",
        "",
        "9" * 12,
        None,
    ]
    status = "ACCEPTED" if is_upcoming else "FINISHED"
    for _ in range(_sample_usual_or_edge_case(rng, 1, [2, 3])):
        builder.result(
            race["race_id"],
            horse if rng.random() < 0.98 else None,
            (
                None
                if is_upcoming
                else _sample_usual_or_edge_case(
                    rng, min(place, 49), [1, 2, 50, 99, None]
                )
            ),
            finish_status=_sample_usual_or_edge_case(rng, status, ["finished", None]),
            horse_name=name,
            horse_number=_sample_usual_or_edge_case(rng, str(place), edge_case_numbers),
            barrier=_sample_usual_or_edge_case(rng, rng.randint(1, 9), [None, 0, 24]),
            original_weight=_sample_usual_or_edge_case(
                rng, rng.randint(104, 120) / 2, [None, 0.0, 55.25, 1000.0]
            ),
            margin=_sample_usual_or_edge_case(
                rng, (place - 1) * 0.75, [None, 99.99, 99.994, 120.0]
            ),
            jockey_slug=_sample_usual_or_edge_case(
                rng, f"jockey-{rng.randint(1, 5)}", [None, f"visitor-{place}"]
            ),
            trainer_slug=rng.choice([*["big-yard"] * 3, "yard-a", "yard-b", None]),
            win_odds=rng.choice(ODDS),
            prize_money=rng.choice([None, 1500.005, 1e10]),
            position_800m=sample_position(),
            position_400m=sample_position(),
            scraped_at=sample_scraped_at(),
        )
    if rng.random() < 0.7:
        sectional = {
            "horse_name": _sample_usual_or_edge_case(
                rng, sectional_name, [f" {horse.upper()} ", "Withdrawn"]
            ),
            "finish_position": _sample_usual_or_edge_case(rng, place, [None, 21, 99]),
            "finish_time": _sample_usual_or_edge_case(
                rng, 70 + rng.randint(0, 300) / 100, [None, 0.0]
            ),
            "sectional_400m": _sample_usual_or_edge_case(
                rng, rng.choice([23.7, 24.1]), [None, 0.0]
            ),
            "sectional_800m": _sample_usual_or_edge_case(
                rng, 23 + rng.randint(0, 99) / 100, [None]
            ),
            "cumulative_800m": _sample_usual_or_edge_case(rng, 47.3, [None, 48.05]),
            "scraped_at": sample_scraped_at(),
            **{
                checkpoint: sample_position()
                for checkpoint in schemas.CHECKPOINTS.values()
            },
        }
        margins = {
            "margin_400m": _sample_usual_or_edge_case(rng, place / 2, [None]),
            "margin_800m": place * 0.7,
        }
        for _ in range(_sample_usual_or_edge_case(rng, 1, [2])):
            builder.add(schemas.SECTIONALS, **key, horse_number=place, **sectional)
            builder.add(schemas.MARGINS, **key, horse_number=place, **margins)
    key |= {"horse_slug": horse, "race_date": race["race_date"]}
    if rng.random() < 0.8:
        elo_before, elo_after = (
            _sample_usual_or_edge_case(
                rng, Decimal(rng.randint(4790, 4830)) / 4, [None]
            )
            for _ in "ab"
        )
        builder.add(schemas.RATINGS, **key, elo_before=elo_before, elo_after=elo_after)
    if rng.random() < 0.4:
        stale_row = {
            "horse_name": name,
            "final_position": place,
            "weight": Decimal("55.5"),
        }
        builder.add(
            schemas.TRAINING,
            **key,
            **stale_row,
            position_800m=sample_position(),
            position_400m=sample_position(),
        )
