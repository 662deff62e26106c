"""Merging successive, overlapping telemetry extracts into one table.

The target is a folder of Parquet files partitioned by UTC reading month and
then by extract id. Merging an extract writes, into that extract's own
partitions, the documents whose ``_id`` no other extract holds yet. The write
replaces only those partitions, so running the merge again (a retry after a
failure, or a repeated extract) gives the same target and never duplicates a
document.

Copies of a document are identical, so they share their reading month. The
lookup of documents already present therefore reads only the target months
that occur in the extract (a short list, collected to the driver and applied
as a partition filter), not the whole history, and compares (reading month,
``_id``). Months rather than days keep the partition count small although
faulty device clocks scatter a few readings over many years.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import utc_date, utc_month
from fleetscope.session import nothing_written, saved

EXTRACT_COLUMN = "extract_id"
DATE_COLUMN = "reading_month"
HELD_COLUMN = "_held"


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The target as written so far, or None before the first merge."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
    return df if EXTRACT_COLUMN in df.columns else None


def merge_extract(spark: SparkSession, extract: DataFrame, target: str, extract_id: int) -> int:
    """Merge one extract into ``target``; returns the documents it inserted.

    The extract's copies are removed (one row per ``_id``, values kept as
    they are); documents already held by *another* extract are left out.
    Excluding its own partitions makes the merge repeatable. The extract is saved before its months are
    listed, so that a source that changes meanwhile does no harm.
    """
    fresh = saved(extract.withColumn(DATE_COLUMN, utc_month(utc_date("ts"))), "extract")
    months = [row[0] for row in fresh.select(DATE_COLUMN).distinct().collect()]
    if not months:
        return 0
    rows = fresh.withColumn(HELD_COLUMN, F.lit(False))
    existing = _existing(spark, target)
    if existing is not None:
        present = (
            existing.where(F.col(DATE_COLUMN).isin(months)
                           & (F.col(EXTRACT_COLUMN) != F.lit(extract_id)))
            .select(DATE_COLUMN, "_id", F.lit(True).alias(HELD_COLUMN))
        )
        rows = rows.unionByName(present, allowMissingColumns=True)
    (
        # Ranges of months and ids: a few files for each month, and a busy one in many tasks.
        # They also bring all rows of an id together, so that documents move only once.
        rows.repartitionByRange(DATE_COLUMN, "_id")
        .groupBy(DATE_COLUMN, "_id")
        .agg(F.bool_or(HELD_COLUMN).alias(HELD_COLUMN),
             F.first(F.struct(*[c for c in extract.columns if c != "_id"])).alias("document"))
        .where(~F.col(HELD_COLUMN))
        .select("_id", "document.*", DATE_COLUMN, F.lit(extract_id).alias(EXTRACT_COLUMN))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN, EXTRACT_COLUMN)
        .parquet(target)
    )
    return (
        spark.read.parquet(target).where(F.col(EXTRACT_COLUMN) == F.lit(extract_id)).count()
    )


def read_merged(spark: SparkSession, target: str, columns: list[str] | None = None) -> DataFrame:
    """The merged table: one row per ``_id``, in the extracts' own columns."""
    df = spark.read.parquet(target).drop(EXTRACT_COLUMN, DATE_COLUMN)
    return df.select(*columns) if columns else df
