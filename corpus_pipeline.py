"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. The first stage drops documents with null or short text,
and the second removes duplicate rows. Nulls in other columns pass through, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import first, row_number, struct, xxhash64

from furlong.llm.decontamination import drop_contaminated
from furlong.llm.frames import read_table
from furlong.llm.mixing import mix_sources
from furlong.llm.near_duplicates import drop_near_duplicates
from furlong.llm.quality import drop_low_quality
from furlong.llm.queries import SHARDS
from furlong.llm.sharding import assign_shards
from furlong.sources.scratch import ScratchFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or come from hosts where most fail."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity >= 80%), keeping the first per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample documents so each source's share is proportional to the square root of its size."""
    return mix_sources(docs, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, shard and slot columns, shuffling each copy of a document independently."""
    doc_hash = xxhash64("doc_id", "text")
    doc_window = Window.partitionBy(doc_hash).orderBy("doc_id")
    copy_key = struct(first(doc_hash).over(doc_window), row_number().over(doc_window))
    return assign_shards(docs, SHARDS, group=copy_key)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared scratch folder."""
    scratch = ScratchFolder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.stage(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs
