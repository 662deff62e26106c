"""Overview of stored datasets: how many, how many rows, how much storage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dataset_overview(spark: SparkSession, datasets: Mapping[str, str], *,
                     fmt: str = "parquet") -> DataFrame:
    """One row: ``collections, total_docs, storage_mb``.

    ``datasets`` maps a name to its stored path. Rows are counted exactly,
    every stored row included (Parquet answers a bare count from its footers).
    Storage is the total length of the stored files, listed through the
    ``binaryFile`` source without reading their contents, in MiB to one place.
    """
    if not datasets:
        return spark.createDataFrame([(0, 0, 0.0)],
                                     "collections bigint, total_docs bigint, storage_mb double")
    counts = [
        spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows"))
        for path in datasets.values()
    ]
    sizes = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet" if fmt == "parquet" else "*")
        .load(path).select(F.col("length").alias("bytes"))
        for path in datasets.values()
    ]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts + sizes)
    return parts.agg(
        F.lit(len(datasets)).cast("bigint").alias("collections"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_docs"),
        F.round(F.coalesce(F.sum("bytes"), F.lit(0)) / F.lit(1024 * 1024), 1)
        .cast("double").alias("storage_mb"),
    )
