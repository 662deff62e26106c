"""Connected components by random contraction.

Every round renames the vertices by a random one-to-one mapping and merges each
vertex into the smallest name among itself and its neighbours. That removes a
constant share of the vertices on average, whatever the shape of the graph, so
a chain needs a number of rounds that grows with the logarithm of its length.
Every step is a partial aggregation or a join whose hot keys Spark can split.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import saved

_LOW_HALF = 0xFFFFFFFF


def _renamed(name: Column, seed: int) -> Column:
    """A one-to-one scrambling of 64-bit names (a two-step Feistel network)."""
    low = name.bitwiseAND(F.lit(_LOW_HALF))
    left = F.shiftrightunsigned(name, 32).bitwiseXOR(
        F.hash(F.lit(seed), low).cast("long").bitwiseAND(F.lit(_LOW_HALF)))
    right = low.bitwiseXOR(
        F.hash(F.lit(~seed), left).cast("long").bitwiseAND(F.lit(_LOW_HALF)))
    return F.shiftleft(left, 32).bitwiseOR(right)


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest id reachable. Edges count in both directions;
    repeated edges and loops are harmless, edges with a null end are ignored.
    """
    pairs = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    links = saved(pairs.union(pairs.select("b", "a")).distinct(), "component-links")
    labels = links.select(F.col("a").alias("id"), F.col("a").alias("name")).distinct()
    links = links.where("a != b")
    for seed in count(1):
        if links.isEmpty():
            break
        links = links.select(_renamed(F.col("a"), seed).alias("a"),
                             _renamed(F.col("b"), seed).alias("b"))
        merged = saved(
            links.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("name"), F.least("a", "b").alias("into")),
            "component-merges")
        labels = saved(
            labels.select("id", _renamed(F.col("name"), seed).alias("name"))
            .join(merged, "name", "left")
            .select("id", F.coalesce("into", "name").alias("name")),
            "component-labels")
        links = saved(
            links.join(merged.toDF("a", "a_into"), "a").join(merged.toDF("b", "b_into"), "b")
            .where("a_into != b_into")
            .select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct(),
            "component-links")
    smallest = labels.groupBy("name").agg(F.min("id").alias("component"))
    return labels.join(smallest, "name").select("id", "component")
