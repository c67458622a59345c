"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge is a row ``(doc_id, parent)``. The result maps each linked document to the minimum id in its
component as ``parent``; that root has no row of its own. No step collects an adjacency list.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from furlong.llm.frames import stage_narrow
from furlong.sources.scratch import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute connected components in a number of iterations logarithmic in component size.

    Most documents are leaves. They are pruned up front and assigned to their minimum parent's
    component at the end, so the iterations run on a much smaller graph.
    """
    stage = partial(stage_narrow, scratch)
    cols = ("doc_id", "parent")
    oriented = edges.select(
        greatest(*cols).alias("doc_id"), least(*cols).alias("parent")
    )
    edges = stage(oriented.filter(col("doc_id") > col("parent")))
    parent_stats = stage(_aggregate_parents(edges))
    leaves = parent_stats.filter(~col("is_parent"))

    core_edges = stage(_small_star(edges, parent_stats, col("is_parent")))
    while not _is_star_forest(parent_stats := stage(_aggregate_parents(core_edges))):
        relinked = _large_star(core_edges, parent_stats)
        core_edges = stage(
            _small_star(relinked, stage(_aggregate_parents(relinked)), lit(True))
        )

    leaf_edges = leaves.join(
        core_edges.withColumnRenamed("doc_id", "lowest"), "lowest", "left"
    )
    return core_edges.union(leaf_edges.select("doc_id", coalesce("parent", "lowest")))


def _aggregate_parents(edges: DataFrame) -> DataFrame:
    """Return each child's minimum and maximum parent, and whether it is itself a parent."""
    parent_nodes = edges.select(
        col("parent").alias("doc_id"), lit(None).alias("parent")
    )
    return (
        edges.unionByName(parent_nodes)
        .groupBy("doc_id")
        .agg(
            F.min("parent").alias("lowest"),
            F.max("parent").alias("highest"),
            bool_or(col("parent").isNull()).alias("is_parent"),
        )
        .filter(col("lowest").isNotNull())
    )


def _is_star_forest(parent_stats: DataFrame) -> bool:
    return (
        parent_stats.filter(col("is_parent") | (col("lowest") < col("highest"))).count()
        == 0
    )


def _large_star(edges: DataFrame, parent_stats: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = edges.join(
        parent_stats.withColumnRenamed("doc_id", "parent"), "parent", "left"
    )
    return joined.select("doc_id", coalesce("lowest", "parent").alias("parent"))


def _small_star(
    edges: DataFrame, parent_stats: DataFrame, keep_node: Column
) -> DataFrame:
    """Link a node's other parents, and the node itself if ``keep_node``, to its minimum parent."""
    is_min_parent = col("parent") == col("lowest")
    child = when(is_min_parent, col("doc_id")).otherwise(col("parent"))
    joined = edges.join(parent_stats, "doc_id").filter(keep_node | ~is_min_parent)
    return joined.select(
        child.alias("doc_id"), col("lowest").alias("parent")
    ).distinct()
