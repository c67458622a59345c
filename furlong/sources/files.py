"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lock."""


class UniquePath:
    """A path with a unique random suffix. Only paths created this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete this path."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a text file. Raise FileExistsError if it already exists."""
    temp_file = UniquePath(spark, folder, "_draft")
    _create_text_file(spark, temp_file.path, text)
    file_system, target = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_file.path)[1], target
    ):
        temp_file.remove()
        raise FileExistsError(f"{folder}/{name}")


@contextmanager
def lock(spark: SparkSession, folder: str, holder: str) -> Iterator[None]:
    """Hold an exclusive lock for the duration of the block.

    Each run writes its own lock file to the folder and proceeds only if no other exists. A killed
    run leaves a stale lock file that must be removed manually.
    """
    lock_file = UniquePath(spark, folder, "claim")
    _create_text_file(spark, lock_file.path, holder)
    try:
        other_locks = [
            name for name in list_names(spark, folder) if name != lock_file.name
        ]
        if other_locks:
            raise AlreadyRunningError(
                f"another run is in progress; its claim is {folder}/{other_locks[0]}"
            )
        yield
    finally:
        lock_file.remove()


def _create_text_file(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        stream = file_system.create(hadoop_path, False)
    except Py4JJavaError as error:
        raise OSError(f"cannot create {path}") from error
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
