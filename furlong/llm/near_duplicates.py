"""Near-duplicate clustering with tensored MinHash LSH, verifying every edge on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Small groups of MinHash values form each document's half-band keys, and every pair of those is
   an LSH bucket key. Half-band keys unique to one document are dropped before pairing.
3. Each bucket is assigned a *leader*: the smallest id that shares any bucket with its smallest id.
   The members of one leader's buckets form a *candidate group*, so that a set of near duplicates
   is compared once, however many keys they share.
4. Each candidate group is compared in bounded blocks, which emit one edge per member rather than
   all pairs. Large groups are hash-partitioned twice, with different seeds, to connect the blocks.
5. Most members are connected by then. The remaining *outliers* are compared with all the group's
   blocks, unless their component shares too few shingles with other components for another edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from furlong.llm.arrays import (
    get_bucket_count,
    combine,
    find_duplicates,
    pack_buckets,
    slice_batches,
    unpack_records,
)
from furlong.llm.components import connected_components
from furlong.llm.frames import hint_shuffle_hash, stage_narrow, row_struct
from furlong.llm.minhash import (
    SimilarityConfig,
    half_band_keys,
    cluster_similar_sets,
    shingle_sets,
)
from furlong.operators.skew import prepare_for_skew_join
from furlong.sources.scratch import ScratchFolder

# Target block size. A block holds fewer documents if their text reaches the byte target first.
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 4 << 20

# A component's shingle record is unresolved (OPEN), known to occur in another component (SHARED),
# or an uncounted marker that shows matching OPEN records to be shared (WITNESS).
GROUP_SHINGLE = np.dtype([("hash", "u8"), ("parent", "i8"), ("kind", "i1")])
OPEN, SHARED, WITNESS = range(3)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id
    in the document's connected component, and the document with that id is marked ``kept``.

    Null texts and texts without words match nothing. Neither do rows with a null id, which are
    kept and have a null component. Rows that share an id are treated as one document, with the
    edges of all its texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    output_folder = ScratchFolder(spark, "near-duplicates")
    with ScratchFolder(spark, "minhash") as scratch:
        sketches = scratch.stage(_compute_sketches(texts, config))
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        parents = _link_duplicates(texts, valid_sketches, config, scratch)
        return stage_narrow(
            output_folder,
            sketches.join(parents, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("parent", "doc_id").alias("component_id"),
                col("parent").isNull().alias("kept"),
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id (including null) and the same text are deduplicated to one row.
    """
    duplicate_ids = (
        group_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    keyed = docs.select("doc_id", xxhash64("text").alias("variant"), row_struct())
    dedup_window = Window.partitionBy("doc_id", "variant").orderBy("variant")
    return (
        keyed.join(hint_shuffle_hash(duplicate_ids), "doc_id", "left_anti")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_shingles = shingle_sets(batch["text"], config.shingle_words)
            half_keys = half_band_keys(doc_shingles, config)
            offsets = np.arange(
                0, half_keys.size + 1, half_keys.shape[1], dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in doc_shingles
                    ],
                    "halves": pa.ListArray.from_arrays(offsets, half_keys.ravel()),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, halves array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidate_groups(
    representatives: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the ``leaders`` of each document that shares an LSH bucket with another."""
    half_keys = representatives.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = prepare_for_skew_join(
        half_keys.groupBy("half").count().filter(col("count") > 1)
    )
    candidates = stage_narrow(
        scratch,
        half_keys.join(shared_half_keys, "half", "left_semi")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("half")).alias("halves"))
        .filter(size("halves") > 1),
    )
    later_half_keys = F.slice("halves", col("place") + 2, size("halves"))
    bucket_keys = (
        candidates.select("*", posexplode("halves").alias("place", "half"))
        .select("doc_id", "half", explode(later_half_keys).alias("other_half"))
        .select("doc_id", xxhash64("half", "other_half").alias("key"))
    )
    buckets = bucket_keys.groupBy("key").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    bucket_min_ids = prepare_for_skew_join(buckets.filter(col("size") > 1).drop("size"))
    min_ids_by_doc = stage_narrow(
        scratch,
        bucket_keys.join(bucket_min_ids, "key")
        .groupBy("doc_id")
        .agg(collect_set("first").alias("firsts")),
    )
    leader_lookup = min_ids_by_doc.select(
        col("doc_id").alias("first"), array_min("firsts").alias("leader")
    )
    return (
        min_ids_by_doc.select("doc_id", explode("firsts").alias("first"))
        .join(leader_lookup, "first")
        .groupBy("doc_id")
        .agg(collect_set("leader").alias("leaders"))
    )


def _link_duplicates(
    texts: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Map each non-root document to ``parent``, the smallest id in its connected component."""
    representatives = stage_narrow(
        scratch,
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("halves").alias("halves"),
        ),
    )
    duplicate_digests = representatives.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("parent")
    )
    exact_edges = sketches.join(duplicate_digests, "digest").select("doc_id", "parent")

    weight = greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS))
    members = scratch.stage(
        texts.join(
            hint_shuffle_hash(_find_candidate_groups(representatives, scratch)),
            "doc_id",
        )
        .distinct()
        .select(
            explode("leaders").alias("leader"), "doc_id", "text", weight.alias("load")
        )
    )
    num_blocks = col("blocks")
    group_sizes = members.groupBy("leader").agg(
        _block_count(F.sum("load")).alias("blocks")
    )
    large_groups = stage_narrow(scratch, group_sizes.filter(num_blocks > 1))

    block_ids = array(
        _assign_block("blocks"), num_blocks + _assign_block("blocks", deal=2)
    )
    tiles = when(num_blocks.isNull(), array(lit(0))).otherwise(block_ids)
    sized_members = members.join(large_groups, "leader", "left")
    near_edges = _compare_within_tiles(
        sized_members.withColumns({"tiles": tiles, "parent": col("doc_id")}), config
    )
    parents = connected_components(exact_edges.unionByName(near_edges), scratch)
    if large_groups.isEmpty():
        return parents

    large_group_members = members.join(large_groups, "leader", "left_semi").join(
        parents, "doc_id", "left"
    )
    large_group_members = stage_narrow(
        scratch, large_group_members.withColumn("parent", coalesce("parent", "doc_id"))
    )
    linkable_members = stage_narrow(
        scratch, _filter_linkable_members(large_group_members, config)
    )
    merges = connected_components(
        _compare_within_tiles(_outlier_tiles(linkable_members, scratch), config),
        scratch,
    )
    remapped_parents = parents.join(merges.toDF("parent", "merged"), "parent", "left")
    return merges.union(remapped_parents.select("doc_id", coalesce("merged", "parent")))


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_BYTES)


def _assign_block(block_count_col: str, deal: int = 1) -> Column:
    return pmod(xxhash64(lit(deal), "doc_id"), col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _outlier_tiles(members: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Assign tiles so that each outlier is compared with every other member of its candidate group.

    Outliers are the members outside the group's largest component. Their blocks are numbered first,
    and a tile pairs an outlier block with itself or with any later block.
    """
    components = members.groupBy("leader", "parent").agg(F.sum("load").alias("load"))
    num_outlier_blocks = _block_count(F.sum("load") - F.max("load"))
    num_main_blocks = _block_count(F.max("load"))
    layouts = components.groupBy("leader").agg(
        F.max(struct("load", "parent"))["parent"].alias("main"),
        num_outlier_blocks.alias("stray_blocks"),
        num_main_blocks.alias("main_blocks"),
        (num_outlier_blocks + num_main_blocks).alias("blocks"),
    )
    members_with_layout = members.join(stage_narrow(scratch, layouts), "leader")

    is_outlier = col("parent") != col("main")
    main_block = col("stray_blocks") + _assign_block("main_blocks")
    block_id = when(is_outlier, _assign_block("stray_blocks")).otherwise(main_block)
    paired_blocks = when(is_outlier, _all_block_ids("blocks")).otherwise(
        _all_block_ids("stray_blocks")
    )
    tiles = transform(
        paired_blocks,
        lambda other_id: least(block_id, other_id) * col("blocks")
        + greatest(block_id, other_id),
    )
    return members_with_layout.filter(col("stray_blocks") > 0).withColumn(
        "tiles", tiles
    )


def _compare_within_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Link each member's ``parent`` to the smallest connected parent in each of its ``tiles``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(
                *(batch[name].to_pylist() for name in ("leader", "tile", "parent")),
                shingle_sets(batch["text"], config.shingle_words),
            )
        )
        threshold, edges = config.ratio, []
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, ids, doc_shingles = zip(*tile)
            parents = (
                ids[root] for root in cluster_similar_sets(doc_shingles, threshold)
            )
            edges += [
                {"doc_id": src, "parent": dst}
                for src, dst in set(zip(ids, parents))
                if src != dst
            ]
            if len(edges) >= BLOCK_DOCUMENTS:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    return (
        members.select("leader", explode("tiles").alias("tile"), "parent", "text")
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile", "parent")
        .mapInArrow(find_edges, "doc_id long, parent long")
    )


def _filter_linkable_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep members whose component shares enough shingles with other components for another edge.

    This prunes candidate groups caused by many unrelated documents quoting the same passage.
    """

    def add_shingle_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes = [
                len(shingles)
                for shingles in shingle_sets(batch["text"], config.shingle_words)
            ]
            yield batch.append_column("size", pa.array(sizes))

    threshold = config.ratio
    sized_members = members.mapInArrow(
        add_shingle_counts, f"{members.schema.toDDL()}, size long"
    )
    shared_counts = prepare_for_skew_join(
        _count_shared_shingles(members, config.shingle_words)
    )
    can_meet_threshold = threshold.denominator * col(
        "shared"
    ) >= threshold.numerator * col("size")
    return sized_members.join(shared_counts, "parent").filter(can_meet_threshold)


def _count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return an upper bound, per ``parent``, on the shingles it shares with other components."""
    max_shingles = F.sum(ceil(octet_length("text") / 2))
    num_buckets = get_bucket_count(texts.agg(max_shingles).first()[0])
    bucket_schema = pa.schema({"bucket": pa.int64(), "entries": pa.binary()})

    def build_records(hashes: np.ndarray, parents: np.ndarray, kind: int) -> np.ndarray:
        return np.rec.fromarrays(
            [hashes, parents, np.full(len(hashes), kind)], GROUP_SHINGLE
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_shingles = shingle_sets(batch["text"], shingle_words)
            hashes = np.concatenate(doc_shingles)
            parents = np.repeat(
                batch["parent"].to_numpy(), [len(shingles) for shingles in doc_shingles]
            )
            _, is_new = find_duplicates(combine(hashes, parents))
            hashes, parents = hashes[is_new], parents[is_new]
            # Salt shingles shared within the slice with their parent id to avoid hot keys.
            is_shared, is_first = find_duplicates(hashes)
            records = [
                build_records(hashes, parents, OPEN)[~is_shared],
                build_records(combine(hashes, parents), parents, SHARED)[is_shared],
                build_records(hashes, parents, WITNESS)[is_shared & is_first],
            ]
            yield pa.RecordBatch.from_pylist(
                pack_buckets(np.concatenate(records), num_buckets), bucket_schema
            )

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket["entries"], GROUP_SHINGLE)
        markers = records[records["kind"] == WITNESS]
        shingles = records[records["kind"] != WITNESS]
        shingles = shingles[
            find_duplicates(combine(shingles["hash"], shingles["parent"]))[1]
        ]
        has_duplicate = find_duplicates(np.append(shingles["hash"], markers["hash"]))[
            0
        ][: len(shingles)]
        parent_ids = shingles["parent"][has_duplicate | (shingles["kind"] == SHARED)]
        return pa.table(
            list(np.unique(parent_ids, return_counts=True)), ["parent", "shared"]
        )

    # Output depends on which rows share a slice, so sort to keep task retries deterministic.
    return (
        texts.select("parent", "text")
        .sortWithinPartitions("parent", "text")
        .mapInArrow(partition_shingles, "bucket long, entries binary")
        .groupBy("bucket")
        .applyInArrow(count_shared_in_bucket, "parent long, shared long")
        .groupBy("parent")
        .agg(F.sum("shared").alias("shared"))
    )
