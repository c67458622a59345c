"""Partitioned tables that let incremental updates read only the affected partitions.

Runs are partitioned by race month, since an incoming batch mostly affects the latest month.
Tables looked up by horse, person or race are hash-partitioned on that key.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, month, pmod, xxhash64, year

from furlong.operators.skew import prepare_for_skew_join
from furlong.session import shuffle_partitions
from furlong.sources.store import TableStore, TableVersion

BUCKETS = "hash_buckets"
MIN_BUCKETS = 16

MONTH_UPPER_BOUND = 2**31


def race_month() -> Column:
    """Return the race month as a ``yyyyMM`` integer, such as 202403."""
    return year("race_date") * 100 + month("race_date")


def get_layout_metadata(store: TableStore) -> dict[str, int]:
    """Return the metadata that pins a store's bucket count. Commit it with any bucketed table."""
    return {
        BUCKETS: store.note(BUCKETS)
        or max(shuffle_partitions(store.spark), MIN_BUCKETS)
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is unique on ``key``, and whose rows never move to another partition."""

    store: TableStore
    name: str
    key: Sequence[str]
    partition: Column

    @classmethod
    def by_month(
        cls, store: TableStore, name: str, key: Sequence[str]
    ) -> PartitionedTable:
        """Return a table partitioned by race month."""
        return cls(store, name, key, race_month())

    @classmethod
    def by_hash(
        cls, store: TableStore, name: str, key: Sequence[str], *hash_columns: str
    ) -> PartitionedTable:
        """Return a table hash-partitioned on ``hash_columns``."""
        return cls(
            store,
            name,
            key,
            pmod(xxhash64(*hash_columns), lit(get_layout_metadata(store)[BUCKETS])),
        )

    def read(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.store.load(self.store.version(self.name), partitions)

    def around(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to.

        The result has the columns of ``like`` (default ``df``), even if the table does not exist.
        """
        like = df if like is None else like
        if self.name not in self.store:
            return like.limit(0)
        affected_partitions = {
            partition_id
            for (partition_id,) in df.select(self.partition).distinct().collect()
        }
        return self.read(affected_partitions).select(*like.columns)

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Read stored rows matching ``df`` on ``join_keys``, which must determine the partition."""
        keys_df = prepare_for_skew_join(df.select(*join_keys).distinct())
        return self.around(df, like).join(keys_df, list(join_keys), "left_semi")

    def patched(self, updates_df: DataFrame) -> TableVersion:
        """Upsert the rows and return a new table version, which is not visible until committed."""
        patch = self.store.write(self.name, updates_df, self.partition)
        return self.store.patched(self.name, patch, self.key, self.partition)
