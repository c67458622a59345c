"""Test helpers for comparing a query's result with its reference SQL or with another result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.sources.schemas import SCHEMAS
from furlong.specs import load_specification

TOLERANCE = 1e-9


def expected(query_name: str, folder: str | Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(load_specification(query_name)).to_arrow_table()


def assert_frames_equal(
    actual_df: DataFrame | pa.Table, expected_df: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance."""
    actual_df, expected_df = (_as_arrow(table) for table in (actual_df, expected_df))
    assert _schema_signature(actual_df) == _schema_signature(expected_df)
    assert actual_df.num_rows == expected_df.num_rows
    differences = [
        (name, actual_row[name], expected_row[name], actual_row)
        for actual_row, expected_row in zip(
            _sorted_rows(actual_df), _sorted_rows(expected_df)
        )
        if actual_row != expected_row
        for name in actual_row
        if not _is_close(actual_row[name], expected_row[name])
    ]
    assert (
        not differences
    ), f"{len(differences)} values differ, first: {differences[:2]}"


def index_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict keyed by one column or a tuple of columns, asserting unique keys."""
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual_value: object, expected_value: object) -> bool:
    if isinstance(actual_value, float) and isinstance(expected_value, float):
        return math.isclose(
            actual_value, expected_value, rel_tol=TOLERANCE / 1000, abs_tol=TOLERANCE
        )
    return actual_value == expected_value
