"""Reference SQL that specifies each query's expected output.

Each specification is written in DuckDB's dialect and stored in a ``sql`` directory next to the
code it describes. It defines the result without regard to scalability, and the tests validate the
Spark implementation against it. The library itself never runs this SQL.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

PACKAGE = Path(__file__).parent
SHARED_VIEWS = PACKAGE / "sources" / "sql" / "views.sql"


@cache
def specified() -> dict[str, Path]:
    """Return the path of each reference SQL file, keyed by query name."""
    paths = sorted(PACKAGE.glob("*/sql/*.sql"))
    return {path.stem: path for path in paths if path != SHARED_VIEWS}


def load_specification(query_name: str) -> str:
    """Return a query's reference SQL as a single statement over the raw tables."""
    return f"{SHARED_VIEWS.read_text()}SELECT * FROM (\n{specified()[query_name].read_text()})"
