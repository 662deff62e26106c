"""Exact de-duplication of texts with frequent texts handled apart.

Texts are compared by the SHA-256 of their normalised form. A frequent-items
sketch (the Misra-Gries family) names every digest that could hold more than a
small share of all rows. Those digests are counted exactly, and the few winners
are broadcast, so copies of a frequent text never meet in one task. All other
digests have few rows each and use an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.text import ascii_lower, whole_text
from fleetscope.session import saved

#: Frequent digests that are looked up by broadcast: a fixed bound on its size.
FREQUENT = 10_000
#: Counters in each sketch. No digest with more than about 1 / 9,000 of the rows is missed.
COUNTERS = 65_536
#: Sketches are first merged in this many groups, so that no task merges those of all tasks.
MERGE_GROUPS = 64


def frequent_values(df: DataFrame, column: str) -> DataFrame:
    """At most ``FREQUENT`` values of a long ``column``, all really frequent ones among them."""
    return (
        df.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate({column}, {COUNTERS})").alias("sketch"))
        .groupBy(F.lit(0).alias("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")).alias("found"))
        .where("found.count > 1")
        .select(F.col("found.item").alias(column))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays for every group of equal texts.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty. One row per input row, in no order: the id, ``keep_id``
    (largest id of the group), ``group_size`` (rows), ``kept`` and
    ``text_sha256``. A null id never wins against another and is kept only in a
    group without ids. Rows that repeat an id and text all get the same answer.
    """
    digests = saved(
        docs.select(F.col(id_col).alias("id"),
                    F.sha2(ascii_lower(whole_text(text_col)), 256).alias("text_sha256"))
        .withColumn("short", F.xxhash64("text_sha256")),
        "text-digests")
    facts = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    frequent = frequent_values(digests, "short")
    winners = saved(
        digests.join(F.broadcast(frequent), "short").groupBy("text_sha256").agg(*facts),
        "frequent-texts")
    by_text = Window.partitionBy("text_sha256")
    common = digests.drop("short").join(F.broadcast(winners), "text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "id", F.max("id").over(by_text).alias("keep_id"),
        F.count("*").over(by_text).alias("group_size"))
    return common.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
