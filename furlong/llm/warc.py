"""Write web pages to byte-for-byte reproducible WARC archives and read them back."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from furlong.llm import warc_records
from furlong.llm.arrays import SLICE_BYTES, slice_batches
from furlong.llm.frames import salted_join
from furlong.llm.splitters import find_range_index, target_range_size, split_ranges
from furlong.session import shuffle_partitions
from furlong.sources import files
from furlong.sources.scratch import ScratchFolder

# Commit marker containing the manifest table's name. An archive is visible only once it exists.
COMMIT_FILE = "MANIFEST"

MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "n_records": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)

# Range boundaries depend only on the data, never on the cluster, to keep the output deterministic.
MIN_RANGES = 256
MIN_RANGE_BYTES = 32 << 10
FILES_PER_RANGE = 4
HEADER_BYTES = 500

MIN_LONG = -(2**63)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    collection: str = "pages",
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 128 << 20,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write a gzipped record for each row of ``page_id``, ``url``, ``html``; return the manifest.

    Pages are range-partitioned and sorted by id. Each task rolls over to a new file before the
    compressed size would exceed ``max_file_bytes``; an oversized record gets its own file.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response record and the others as revisit records that refer to it.

    Every header and digest is derived from the rows, ``collection`` and ``date``. Each file is
    written to a temporary path and renamed to include its content hash, so task retries are
    idempotent. Readers see nothing until the manifest is committed. Raises ``FileExistsError`` if
    the folder already contains a committed archive.

    A null ``html`` is written as an empty payload. Null ids sort first. Duplicate rows each get a
    record, and ties for the largest id are all stored as responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{COMMIT_FILE}"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("long")
    records = pages.select(
        coalesce(page_id, lit(MIN_LONG)).alias("key"),
        page_id,
        xxhash64(payload).alias("variant"),
        "url",
        payload.alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        info_record = warc_records.build_info_record(collection, date)
        for range_index, range_rows in groupby(rows, itemgetter("range")):
            encoded = warc_records.build_page_records(range_rows, collection, date)
            parts = groupby(
                _assign_file_numbers(encoded, max_file_bytes - len(info_record)),
                itemgetter(0),
            )
            entries = [
                _write_file(
                    folder,
                    f"{collection}-{range_index:06d}-{part:05d}",
                    info_record,
                    part_records,
                )
                for part, part_records in parts
            ]
            yield pa.RecordBatch.from_pylist(entries, MANIFEST)

    with ScratchFolder(spark, "warc") as scratch:
        payload_metadata = {
            "size": length("payload").cast("long") + HEADER_BYTES,
            "digest": unhex(sha2("payload", 256)),
        }
        index = scratch.stage(records.withColumns(payload_metadata).drop("payload"))
        target_bytes = target_range_size(
            index, MIN_RANGES, FILES_PER_RANGE * max_file_bytes
        )
        splitters = split_ranges(index, max(target_bytes, MIN_RANGE_BYTES)).splitters

        # Union the revisit markers with the pages to avoid shuffling the payloads a second time.
        page_window = Window.partitionBy("range", "page_id", "variant")
        markers_first = page_window.orderBy(col("payload").isNotNull(), "url")
        original = first("original").over(
            markers_first.rowsBetween(Window.unboundedPreceding, 0)
        )
        sorted_records = (
            records.unionByName(
                _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
            )
            .withColumn("range", find_range_index(splitters, col("key")))
            .repartition("range")
            .withColumn("original", original)
            .where(col("payload").isNotNull())
            .sortWithinPartitions("range", "page_id", "variant", "url")
        )
        manifest = files.UniquePath(spark, folder, "manifest")
        sorted_records.mapInArrow(
            write_partition, from_arrow_schema(MANIFEST)
        ).write.parquet(manifest.path)
    files.publish_text(spark, folder, COMMIT_FILE, manifest.name)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, page count, SHA-256 and page id range of each committed archive file."""
    if not files.exists(spark, f"{folder}/{COMMIT_FILE}"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    manifest_name = files.read_text(spark, f"{folder}/{COMMIT_FILE}")
    return spark.read.schema(from_arrow_schema(MANIFEST)).parquet(
        f"{folder}/{manifest_name}"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files listed in an archive's manifest, returning one row per page.

    A revisit has a null ``payload``, and ``refers_to`` identifies the page that stores it.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) always describe the full payload. Files are
    streamed, and a digest mismatch or a missing record fails the job.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(folder, entry)

    manifest = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return manifest.mapInArrow(
        read_partition, from_arrow_schema(warc_records.PAGE_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url``, ``html`` from :func:`read_warc` output, resolving revisits."""
    is_response = col("record_type") == "response"
    join_key = struct(
        coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
    )
    keyed_df = records.withColumn("holder", join_key)
    payloads = (
        keyed_df.where(is_response)
        .select("holder", "payload")
        .dropDuplicates(["holder"])
    )
    revisits = keyed_df.where(~is_response).drop("payload")
    resolved_revisits = salted_join(revisits, payloads, "holder", "page_id")
    restored_df = keyed_df.where(is_response).unionByName(resolved_revisits)
    return restored_df.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the duplicate pages, each with the ``original`` page that stores its payload."""
    large_pages = index.where(col("size") >= min_bytes + HEADER_BYTES)
    originals = (
        large_pages.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        salted_join(large_pages, originals, "digest", "key")
        .where(col("original.page_id") > col("key"))
        .select("key", "page_id", "variant", "original")
    )


def _assign_file_numbers(
    records: Iterable[tuple[int, bytes]], max_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (file number, page id, record), starting a new file before exceeding ``max_bytes``."""
    part = part_bytes = 0
    for page_id, record in records:
        if part_bytes and part_bytes + len(record) > max_bytes:
            part, part_bytes = part + 1, 0
        part_bytes += len(record)
        yield part, page_id, record


def _write_file(
    folder: str,
    stem: str,
    info_record: bytes,
    records: Iterable[tuple[int, int, bytes]],
) -> dict:
    """Write a temporary file, rename it using its content hash and return its manifest entry."""
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{stem}-{uuid.uuid4().hex}.open"
    digest = hashlib.sha256(info_record)
    entry = {"n_bytes": len(info_record), "n_records": 0}
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        stream.write(info_record)
        for _, page_id, record in records:
            stream.write(record)
            digest.update(record)
            entry.setdefault("first_page_id", page_id)
            entry["last_page_id"] = page_id
            entry["n_bytes"] += len(record)
            entry["n_records"] += 1
    file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    file_system.move(temp_path, f"{path}/{file_name}")
    return entry | {"file": file_name, "sha256": digest.hexdigest()}


def _read_file(folder: str, entry: dict) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    pages, buffered_bytes, page_count = [], 0, 0
    with file_system.open_input_stream(
        f"{path}/{entry['file']}", compression=None
    ) as stream:
        for page_count, page in enumerate(
            warc_records.read_pages(gzip.GzipFile(fileobj=stream)), 1
        ):
            pages.append(page | {"file": entry["file"]})
            buffered_bytes += HEADER_BYTES + page["payload_bytes"]
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(pages, warc_records.PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
    if page_count != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {page_count} of its {entry['n_records']} pages"
        )
    yield pa.RecordBatch.from_pylist(pages, warc_records.PAGE_SCHEMA)


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)
