"""Tests for the bucketed writes used to build large wide tables, bucketing rows by horse once."""

from __future__ import annotations
from furlong.sources.buckets import BucketSpec
from furlong.sources.scratch import ScratchFolder
from furlong.sources.store import TableStore
from tests.large.shuffles import shuffled_columns


def test_multi_pass_write_creates_one_file_per_bucket(spark, tiny_partitions):
    with ScratchFolder(spark, "test") as scratch:
        multi_pass_df = scratch.bucketed(spark.range(200), "id", 7, passes=3)
        assert len(multi_pass_df.inputFiles()) == 7
        joined_df = multi_pass_df.join(
            scratch.bucketed(spark.range(200), "id", 7), "id"
        )
        assert sorted(row.id for row in joined_df.collect()) == list(range(200))


def test_reopened_store_preserves_bucketing(spark, store):
    store.commit(
        {"phase": store.write_bucketed("phase", spark.range(20), BucketSpec("id", 3))}
    )
    counts_df = TableStore(spark, store.root).read("phase").groupBy("id").count()
    assert not shuffled_columns(counts_df)
    assert counts_df.count() == 20
