"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from furlong.session import COMPACT_CODEC
from furlong.sources.buckets import BucketSpec
from furlong.sources.files import UniquePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    Only local mode, which needs no shared storage, can fall back to a temporary folder.
    That folder is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="furlong-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary folder for staging intermediate DataFrames.

    When used as a context manager, it is deleted on exit. If a lazy result still depends on it,
    cleanup is left to the checkpoint folder's retention policy. Set ``compact`` to trade CPU
    time for smaller files.
    """

    def __init__(self, spark: SparkSession, label: str, compact: bool = False) -> None:
        self._spark = spark
        self._options = {"compression": COMPACT_CODEC} if compact else {}
        self._folder = UniquePath(
            spark, get_checkpoint_folder(spark), f"furlong-{label}"
        )
        self._stages: dict[DataFrame, UniquePath] = {}
        self.path = self._folder.path

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialise a DataFrame and read it back to truncate its lineage.

        Parquet is used instead of a checkpoint so that downstream reads can prune columns.
        """
        folder = UniquePath(self._spark, self.path, "stage")
        df.write.options(**self._options).partitionBy(*partition_by).parquet(
            folder.path
        )
        staged_df = self._spark.read.schema(df.schema).parquet(folder.path)
        self._stages[staged_df] = folder
        return staged_df

    def bucketed(
        self,
        df: DataFrame,
        key: str,
        num_buckets: int | None,
        *sort_columns: str,
        passes: int = 1,
    ) -> DataFrame:
        """Stage a DataFrame bucketed by ``key`` so joins and windows on that key avoid a shuffle.

        If ``num_buckets`` is None, it is staged without bucketing. See :meth:`BucketSpec.write`
        for ``sort_columns`` and ``passes``.
        """
        if num_buckets is None:
            return self.stage(df)
        folder = UniquePath(self._spark, self.path, "stage")
        bucket_spec = BucketSpec(key, num_buckets)
        bucket_spec.write(
            df, folder.path, *sort_columns, passes=passes, **self._options
        )
        staged_df = bucket_spec.read(self._spark, folder.path, df.schema)
        self._stages[staged_df] = folder
        return staged_df

    def release(self, staged_df: DataFrame) -> None:
        """Delete the files of a DataFrame staged here. This is a no-op for any other DataFrame."""
        if staged_df in self._stages:
            self._stages.pop(staged_df).remove()
