"""Counting every document once in a stream, without keeping ids in memory.

Copies of a document (same ``_id``) can arrive days apart, but they share
their time. Each micro-batch's new documents are therefore stored by calendar
month, and a later batch looks its ids up in the months it touches. That is
exact however late a copy arrives, and executors hold no state between batches.

A view that counts keeps one small summary per micro-batch. Summaries of
several batches merge into one, so readers merge what is stored, and
``sinks.compact_log`` can do so ahead of them. A batch that is run again after a
stop replaces its own folders, which leaves everything as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.time import utc_date
from fleetscope.session import nothing_written
from fleetscope.streaming import sinks

MONTH = "month"
#: Documents, or rows of a summary, that go to one file. Only larger batches write more files.
FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class MergedView:
    """A live view made of one summary per micro-batch.

    ``choose`` takes the documents that count (``_id``, ``ts`` and the fields
    needed), ``summarise`` makes summary rows of them, ``merge`` turns the
    summary rows of any number of batches into one set, and ``finish`` gives
    those the columns of the view. Where copies of a document change no summary
    (``copies_matter`` is false), documents are not stored.
    """

    choose: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    copies_matter: bool = True


def _month(ts: str) -> Column:
    """The UTC month of a time as a number such as 202403, whatever the session's time zone."""
    day = utc_date(ts)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def new_documents(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The documents of ``batch`` that no earlier batch held, each once, stored under ``path``.

    Documents without a time share a month of their own.
    """
    spark = batch.sparkSession
    dated = batch.withColumn(MONTH, _month("ts"))
    # One short row per calendar month.
    files = {row[MONTH]: -(-row["count"] // FILE_ROWS)
             for row in dated.groupBy(MONTH).count().collect()}
    months = sorted(files)
    fresh = dated.dropDuplicates(["_id"])
    try:
        stored = spark.read.schema(f"_id string, {MONTH} int, {sinks.BATCH_COLUMN} bigint").option(
            "basePath", path).parquet(f"{path}/{MONTH}={{{','.join(map(str, months))}}}")
        earlier = stored.where(F.col(sinks.BATCH_COLUMN) < batch_id).select("_id")
        fresh = fresh.join(earlier, "_id", "left_anti")
    except AnalysisException as error:
        if not nothing_written(error):
            raise
    # A month's documents go to as many tasks as it needs files.
    several = F.create_map(*[F.lit(x) for month in files.items() for x in month] or [
        F.lit(0), F.lit(1)])
    (
        fresh.withColumn(sinks.BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .repartition(max(1, sum(files.values())), MONTH,
                     F.pmod(F.xxhash64("_id"), several[F.col(MONTH)]))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH, sinks.BATCH_COLUMN).parquet(path)
    )
    try:
        return spark.read.schema(batch.schema).parquet(
            f"{path}/{MONTH}=*/{sinks.BATCH_COLUMN}={batch_id}")
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], batch.schema)


def store_documents(docs: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Store every document of a stream under ``path`` once, on its first arrival."""
    return sinks.each_batch(docs, lambda batch, n: new_documents(batch, n, path),
                            checkpoint, trigger)


def read_documents(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """What ``store_documents`` has stored of the stream ``docs``."""
    try:
        return spark.read.schema(docs.schema).parquet(path).select(docs.columns)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], docs.schema)


def maintain(view: MergedView, docs: DataFrame, root: str,
             trigger: dict | None = None) -> StreamingQuery:
    """Keep ``view`` of a stream current: documents, summaries and progress go under ``root``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        if view.copies_matter:
            fresh = new_documents(batch, batch_id, f"{root}/documents")
        # A summary has at most as many rows as the batch, and mostly far fewer.
        view.summarise(fresh).repartition(-(-fresh.count() // FILE_ROWS) or 1).write.mode(
            "overwrite").parquet(f"{root}/view/{sinks.BATCH_COLUMN}={batch_id}")

    return sinks.each_batch(view.choose(docs), add, f"{root}/checkpoint", trigger)


def read_view(spark: SparkSession, view: MergedView, docs: DataFrame, root: str,
              snapshot: str | None = None) -> DataFrame:
    """The view as it stands; ``snapshot`` is a folder written by ``sinks.compact_log``."""
    try:
        summaries = sinks.read_changelog(spark, f"{root}/view", snapshot).drop(sinks.BATCH_COLUMN)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        summaries = view.summarise(view.choose(spark.createDataFrame([], docs.schema)))
    return view.finish(view.merge(summaries))
