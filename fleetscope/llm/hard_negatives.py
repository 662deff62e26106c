"""Mining hard negatives: near vectors of other labels, but not too near.

For contrastive training an anchor needs positives, the nearest vectors of its own
label, and negatives of other labels that score well below each positive but not
far below. The vectors are dealt out to blocks with a cover tree each. Every anchor
visits every block, and what the blocks find is merged.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm import cover_tree
from fleetscope.llm.cover_tree import CoverTree
from fleetscope.session import saved

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(cover_tree)

#: Vectors in a block on average, and anchors that visit it together.
BLOCK_ROWS, ANCHOR_ROWS = 4096, 16384


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _parts(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil(rows.count() / size))


def _visited(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor, positive, id, score``: what each block has to offer for each window.

    Anchors have ``id, label, vector`` and ``windows``, an array of
    ``positive, low, high``. Every window gets the ``k`` best of a block.
    """
    blocks, groups = _parts(rows, BLOCK_ROWS), _parts(anchors, ANCHOR_ROWS)
    unit = ["size", "block", "part"]

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (table.withColumn("size", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast(
                    "array<long>"))).groupBy(*unit))

    def visit(inside: pa.Table, visitors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor": [], "positive": [], "id": [], "score": []}
        if len(inside) and len(visitors):
            tree = CoverTree(_matrix(inside["vector"]))
            ids = inside["id"].to_numpy()[tree.order]
            labels = inside["label"].to_numpy()[tree.order]
            queries = _matrix(visitors["vector"])
            own_labels = visitors["label"].to_numpy()
            for n, (anchor, windows) in enumerate(zip(
                    visitors["id"].to_pylist(), visitors["windows"].to_pylist())):
                usable = ((labels == own_labels[n]) == same_label) & (ids != anchor)
                low, high = (np.array([w[end] for w in windows]) for end in ("low", "high"))
                for window, (rows, scores) in zip(windows, tree.greatest(
                        queries[n], low, high, k, ids, usable)):
                    out["anchor"] += [anchor] * len(rows)
                    out["positive"] += [window["positive"]] * len(rows)
                    out["id"] += ids[rows].tolist()
                    out["score"] += scores.tolist()
        return pa.table(out, pa.schema([
            ("anchor", pa.int64()), ("positive", pa.int64()), ("id", pa.int64()),
            ("score", pa.float64())]))

    return dealt(rows, "block", blocks, "part", groups).cogroup(
        dealt(anchors, "part", groups, "block", blocks)).applyInArrow(
            visit, "anchor long, positive long, id long, score double")


def _first(found: DataFrame, k: int, *per: str) -> DataFrame:
    best = Window.partitionBy(*per).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, anchors: DataFrame, positives: int = 5,
                        negatives: int = 10, percent: tuple[int, int] = (30, 90),
                        id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """The best negatives of every anchor and positive.

    ``anchors`` has the ids of the anchors in its column ``id_col``. An anchor's
    positives are the ``positives`` other vectors of its label with the greatest
    inner product. The negatives of each are the ``negatives`` vectors of other
    labels with the greatest inner product among those between the two ``percent``
    of the positive's. Ties go to the smaller id. Where fewer qualify, all are taken;
    a positive without any has no row.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Inner products are taken in double precision and are exact for
    whole components while they stay below 2^53 divided by 100. Rows with a null id,
    label or vector, or with a null or non-finite component, take no part. Of rows
    that share an id the one with the smallest label, then vector, counts. Vectors of
    different length never meet.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    rows = saved(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                 .select("id", F.xxhash64("row.label").alias("label"), "row.vector"),
                 "labelled-vectors")
    asked = saved(rows.join(anchors.select(F.col(id_col).cast("long").alias("id")), "id",
                            "left_semi"), "anchors")

    def window(positive, low, high):
        return F.struct(positive.cast("long").alias("positive"), low.cast("double").alias("low"),
                        high.cast("double").alias("high"))

    everything = F.array(window(F.lit(None), F.lit(-math.inf), F.lit(math.inf)))
    near = saved(_first(_visited(rows, asked.withColumn("windows", everything), True, positives),
                        positives, "anchor").select(
        "anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")),
        "positives")
    low, high = (F.col("positive_score") * p for p in percent)
    windows = near.where(low <= high).groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(window(F.col("positive"), low, high)).alias("windows"))
    # Windows are in hundredths, so that whole products are compared exactly.
    hundredfold = F.transform("vector", lambda x: x * 100)
    found = _visited(rows, asked.withColumn("vector", hundredfold).join(windows, "id"),
                     False, negatives)
    return (
        _first(found, negatives, "anchor", "positive").join(near, ["anchor", "positive"])
        .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                F.col("id").alias("negative_id"), "positive_score",
                (F.col("score") / 100).alias("negative_score")))
