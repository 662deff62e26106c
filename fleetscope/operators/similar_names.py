"""Drivers who may be entered twice, found by names that differ by a few letters.

Two names that are at most n edits apart become equal when at most n letters are
deleted from each. Every name is therefore listed under all texts that deleting up
to n letters leaves, and only names that share such a text are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetscope.session import saved


def _plain(name: str) -> Column:
    """Composed Unicode, lower case and no outer white space; null if nothing is left."""
    # Defined in here, so that it travels to the executors with the job.
    def compose(names: pd.Series) -> pd.Series:
        return names.map(lambda text: None if text is None else unicodedata.normalize(
            "NFC", unicodedata.normalize("NFC", text).lower()).strip() or None)

    return F.pandas_udf(compose, StringType())(name)


def _shortened(texts: Column, edits: int) -> Column:
    """The texts and all that is left of them when up to ``edits`` letters are deleted."""
    def without_one(text: Column) -> Column:
        return F.when(F.length(text) > 0, F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1),
                               F.substring(text, i + 1, F.length(text))))).otherwise(F.array(text))

    for _ in range(edits):
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))
    return texts


def possible_duplicate_drivers(driver: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of drivers whose names are at most ``max_edits`` edits apart.

    An edit inserts, deletes or replaces one letter. Case, outer white space and the
    way that accents are encoded don't count. Returns ``driver_a, name_a, driver_b,
    name_b, edits`` with the smaller id first; drivers without a name have no pair.

    Names are compared once however many drivers have them, so a common name adds only
    the pairs that it really makes.
    """
    # Saved, so that names are composed once and not for every join.
    named = saved(driver.select("driver_id", "name", _plain("name").alias("plain")).where(
        "plain IS NOT NULL AND driver_id IS NOT NULL"), "driver-names")
    texts = named.select("plain").distinct()
    # A name has about a hundred shortened texts, so even a few names are work for all cores.
    listed = texts.repartition(driver.sparkSession.sparkContext.defaultParallelism, "plain").select(
        "plain", F.explode(_shortened(F.array("plain"), max_edits)).alias("left"))
    # Hashes keep the join small; names that only share a hash are sorted out by their edits.
    listed = listed.select("plain", F.xxhash64("left").alias("key"))
    # Spark takes the list to be as small as the names and would send it whole to every
    # executor, through the driver's memory. The hint has both sides shuffled instead.
    near = (
        listed.withColumnRenamed("plain", "plain_a").hint("merge")
        .join(listed.withColumnRenamed("plain", "plain_b"), "key")
        .where("plain_a < plain_b")
        .select("plain_a", "plain_b", F.levenshtein("plain_a", "plain_b", max_edits).alias("edits"))
        .where("edits >= 0").distinct())
    either = near.unionByName(near.select(
        F.col("plain_b").alias("plain_a"), F.col("plain_a").alias("plain_b"), "edits")).unionByName(
        texts.select(F.col("plain").alias("plain_a"), F.col("plain").alias("plain_b"),
                     F.lit(0).alias("edits")))

    def side(name: str) -> DataFrame:
        return named.select(F.col("driver_id").alias(f"driver_{name}"),
                            F.col("name").alias(f"name_{name}"), F.col("plain").alias(f"plain_{name}"))

    return (either.join(side("a"), "plain_a").join(side("b"), "plain_b")
            .where("driver_a < driver_b")
            .select("driver_a", "name_a", "driver_b", "name_b", "edits"))
