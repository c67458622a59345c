"""Helpers for inspecting shuffled columns and checking shuffle file cleanup."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from furlong.sources.scratch import ScratchFolder


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def leaves_shuffle_files(spark: SparkSession) -> bool:
    """Run a probe job and return whether its shuffle files remain on disk afterwards."""
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
    with ScratchFolder(spark, "probe") as scratch:
        scratch.bucketed(spark.range(10), "id", 2)
    return bool(set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) - existing_files)
