"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    factorial,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from furlong.llm.frames import salted_join, stage_narrow, row_struct
from furlong.llm.sharding import document_size
from furlong.sources.scratch import ScratchFolder

# A rate travels as two 8-byte numbers, so this many of them are a few megabytes.
MAX_BROADCAST_SOURCES = 200_000

ADDED_COLUMNS = ("rate", "n_copies", "copy", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Repeat documents so that each ``source`` supplies its target share of the bytes.

    Shares follow ``weights``, in which an unlisted source has none and a source without documents
    is ignored. By default they follow ``size ** (1 / temperature)``, which lifts small sources. The
    expected output is ``epochs`` times the input. A document's number of copies is Poisson with its
    source's ``rate`` as mean, so some documents get none even at a high rate. It is drawn by
    inversion from a hash of seed, id and text: a retried task draws the same.

    Returns one row per copy, with the input's columns, globally ordered by a hash. ``annotate``
    adds that ``shuffle_key``, ``rate``, ``n_copies`` and ``copy`` (from 0), in place of input
    columns of those names. A null source is a source like any other, a null text weighs one byte,
    and repeated rows draw alike.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights not negative"
        )
    source_key = xxhash64("source").alias("source_key")
    sizes = docs.groupBy("source").agg(F.sum(document_size()).alias("size"))
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = stage_narrow(
        ScratchFolder(docs.sparkSession, "mix"),
        sizes.select(source_key, "size", weight.alias("weight")),
    )
    count, total_size, total_weight = sources.agg(
        F.count("*"), F.sum("size"), F.sum("weight")
    ).first()
    bytes_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rate = col("weight") * bytes_per_weight / col("size")
    rates = sources.select("source_key", rate.alias("rate"))

    draw = xxhash64(lit(seed), "doc_id", "text")
    keyed = docs.select(source_key, draw.alias("draw"), row_struct())
    if count <= MAX_BROADCAST_SOURCES:
        rated = keyed.join(broadcast(rates), "source_key", "left")
    else:
        rated = salted_join(keyed, rates, "source_key", "draw")

    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    copies = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    added = ADDED_COLUMNS if annotate else ()
    kept = [name for name in docs.columns if name.lower() not in added]
    return (
        rated.withColumn("n_copies", poisson_quantile(col("rate"), uniform))
        .withColumn("copy", explode(copies))
        .withColumn("shuffle_key", xxhash64("draw", "copy"))
        .orderBy("shuffle_key")
        .select(*(col("row")[name].alias(name) for name in kept), *added)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """The smallest count at which the Poisson distribution function reaches the probability.

    The search covers nine standard deviations and ten counts around the mean. The mass outside is
    too small for a double to tell from nothing, and starting there keeps large means from
    underflowing.
    """
    reach = ceil(9 * sqrt(mean)) + 10
    low = greatest(floor(mean) - reach, lit(0))
    log_mass = when(low == 0, -mean).otherwise(
        low * log(mean) - mean - _log_factorial(low)
    )

    def state(count: Column, mass: Column, wanting: Column) -> Column:
        return struct(
            count.alias("count"), mass.alias("mass"), (wanting - mass).alias("wanting")
        )

    def advance(at: Column, count: Column) -> Column:
        following = state(count, at["mass"] * mean / count, at["wanting"])
        return when(at["wanting"] > 0, following).otherwise(at)

    counts = sequence(low + 1, floor(mean) + reach)
    return aggregate(counts, state(low, exp(log_mass), probability), advance)["count"]


def _log_factorial(count: Column) -> Column:
    """Exact while the factorial fits a long, and by Stirling's series beyond."""
    n = count.cast("double")
    series = n * log(n) - n + log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)
    return when(count <= 20, log(factorial(count.cast("int")))).otherwise(series)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    table = map_from_arrays(
        lit(list(named)).cast("array<string>"),
        lit(list(named.values())).cast("array<double>"),
    )
    listed = coalesce(try_element_at(table, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(listed)
