r"""Read and write the CSV dialect used by database bulk loaders.

There is no header. Null is an unquoted ``\N``, distinct from the empty string. Quotes are escaped
by doubling, backslash is not an escape character, and whitespace and line breaks are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORDS_PER_FILE = 30_000

CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "nullValue": r"\N",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_bulk_csv(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write a DataFrame to a new folder as CSV files small enough to load individually."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(folder)


def read_bulk_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a bulk CSV folder with an explicit schema, failing on any malformed record."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
