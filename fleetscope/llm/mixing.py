"""Mixing the sources of a collection to target weights by Poisson replication.

Each source gets a repetition rate, the mean number of times one of its
documents should appear. A number hashed from the document is looked up in the
inverse of the Poisson distribution with that mean, which gives every document
its own whole count without any coordination between tasks. A high rate is split into
equal parts with a draw each, whose sum has the same distribution, so that the inverse
stays a short list. The copies are then spread over the output in an order that a second hash fixes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text import free_prefix, unit_hash, unit_value, whole_text
from fleetscope.session import saved

#: Up to so many sources their rates are broadcast, under a kilobyte each; beyond that Spark
#: shuffles by source.
BROADCAST_SOURCES = 20_000
#: Greatest mean of one draw. Longest list of counts for it, which practically none passes.
DRAW_RATE, DRAW_COUNTS = 16, 84


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                 temperature: float = 0.5, source_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """``source, size, rate``: how often each source's documents should appear on average.

    ``weights`` states the share of the mixed text each source should have; a
    source that it leaves out gets none. Without it, shares follow each source's
    size to the power ``temperature``, which lifts small sources. Sizes are
    bytes of text, and the mix is as large as the input. Null is a source of its
    own. A source without any text keeps its documents once.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.octet_length(whole_text(text_col))).alias("size"))
    if weights is None:
        wanted = F.pow(F.col("size"), F.lit(float(temperature)))
    else:
        listed = F.lit(0.0)
        for name, weight in weights.items():
            listed = F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight)).otherwise(listed)
        wanted = F.when(F.col("size") > 0, listed).otherwise(0.0)
    sized = sizes.withColumn("wanted", wanted)
    totals = sized.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    return sized.join(F.broadcast(totals)).select(
        "source", "size",
        F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(F.try_divide(
            F.col("wanted") * F.col("all_size"), F.col("all_wanted") * F.col("size")),
            F.lit(0.0))).alias("rate"))


def _with_chances(rates: DataFrame) -> DataFrame:
    """``source, draws, at_most``: the draws for each document, and for each draw the chance of
    a count of at most 0, 1, 2, ..."""
    log_factorials = F.array(*[F.lit(math.lgamma(n + 1)) for n in range(DRAW_COUNTS)])
    mean = F.col("rate") / F.col("draws")
    chances = F.transform(log_factorials, lambda log, n: F.exp(n * F.ln(mean) - mean - log))
    sums = F.transform(chances, lambda _, n: F.aggregate(
        F.slice("chances", 1, n + 1), F.lit(0.0), lambda total, p: total + p))
    return (
        rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / DRAW_RATE), F.lit(1)))
        .withColumn("chances", chances)
        .select("source", "draws", F.when(F.col("rate") > 0, sums).otherwise(
            F.array(F.lit(1.0))).alias("at_most"))
    )


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                temperature: float = 0.5, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents repeated to the target weights, in a shuffled order.

    All columns of ``docs`` plus ``copy`` (from 1) and ``position``, the hash
    that orders the mix; where ``docs`` has a column of that name, it stays and the new
    one is left out. Counts depend on id, text and ``seed`` alone, so a rerun
    gives the same mix; rows that repeat both get equal counts.
    """
    own = free_prefix(docs)
    rates = saved(_with_chances(source_rates(docs, weights, temperature, source_col, text_col)),
                  "source-rates")
    rates = rates.select([F.col(c).alias(own + c) for c in rates.columns])
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    at_most, hashed = F.col(f"{own}at_most"), F.col(f"{own}hash")

    def drawn(n: Column) -> Column:
        chance = F.when(n == 0, unit_value(hashed)).otherwise(unit_hash(hashed, n))
        return F.size(F.filter(at_most, lambda p: p <= chance))

    count = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col(f"{own}draws") - 1), F.lit(0),
                        lambda total, n: total + drawn(n))
    new = [c for c in ("copy", "position") if c not in map(str.lower, docs.columns)]
    return (
        docs.join(rates, docs[source_col].eqNullSafe(F.col(f"{own}source")))
        .withColumn(f"{own}hash", F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]))
        .withColumn(f"{own}count", count).where(F.col(f"{own}count") > 0)
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), f"{own}count")).alias(f"{own}copy"))
        .withColumn(f"{own}position", F.xxhash64(F.lit(seed + 1), id_col, text_col, f"{own}copy"))
        .repartition(f"{own}position").sortWithinPartitions(f"{own}position")
        .select(*docs.columns, *[F.col(own + c).alias(c) for c in new])
    )
