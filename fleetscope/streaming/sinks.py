"""Sinks for streaming views.

* ``append_files``: append-only Parquet with the file sink's exactly-once
  commit log, for feeds.
* ``changelog``: each micro-batch's changed rows are written as one partition
  ``batch_id=<n>``; a replayed batch replaces its own partition, so the log is
  exactly-once. ``read_changelog_view`` upserts it: the latest row per key.

A changelog grows with every micro-batch, and so does reading it.
``compact_changelog`` writes the view as it stands through the last committed
batch into a new snapshot folder; readers given that snapshot read only the
batches after it. Nothing is changed or deleted in place, so a compaction can
run while the stream writes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.session import nothing_written

BATCH_COLUMN = "batch_id"


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_files(stream: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each row to Parquet files under ``path`` exactly once."""
    return _writer(stream, checkpoint, trigger, "append").format("parquet").start(path)


def each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], object], checkpoint: str,
               trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch and its number to ``handle``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)

    return _writer(stream, checkpoint, trigger, mode).foreachBatch(run).start()


def _changelog_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )
    return write


def changelog(stream: DataFrame, path: str, checkpoint: str,
              trigger: dict | None = None, mode: str = "update") -> StreamingQuery:
    """Write each micro-batch's updated rows to ``path/batch_id=<n>``."""
    return each_batch(stream, _changelog_batch(path), checkpoint, trigger, mode)


def _latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the whole row of its latest batch (``batch_id`` included)."""
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _snapshot_through(snapshot: str) -> int:
    match = re.search(r"through=(\d+)/?$", snapshot)
    if not match:
        raise ValueError(f"not a changelog snapshot folder: {snapshot}")
    return int(match.group(1))


def read_changelog(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """The changelog rows, starting from ``snapshot`` when one is given."""
    log = spark.read.parquet(path)
    if snapshot is None:
        return log
    through = _snapshot_through(snapshot)
    base = spark.read.parquet(snapshot).select(*log.columns)
    return base.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(through)))


def read_changelog_view(spark: SparkSession, path: str, keys: Sequence[str],
                        schema_of: DataFrame | None = None,
                        snapshot: str | None = None) -> DataFrame:
    """The upserted view of a changelog: per key, the row of the latest batch.

    With no batch written yet, an empty view with ``schema_of``'s columns.
    ``snapshot`` is a folder written by ``compact_changelog``.
    """
    try:
        log = read_changelog(spark, path, snapshot)
    except AnalysisException as error:
        if schema_of is None or not nothing_written(error):
            raise
        return spark.createDataFrame([], schema_of.schema)
    return _latest_rows(log, keys).drop(BATCH_COLUMN)


def compact_log(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame],
                snapshots: str, previous: str | None = None) -> str | None:
    """Write ``merge`` of all committed batches to ``snapshots/through=<n>``.

    The newest batch folder may still be written or replayed by the running
    stream, so the snapshot stops one batch before it. ``previous`` is the
    snapshot the compaction starts from, if any. Returns the new snapshot
    folder, or None when there is nothing new to compact.
    """
    log = read_changelog(spark, path, previous)
    newest = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    through = int(newest) - 1
    if through < 0 or (previous is not None and through <= _snapshot_through(previous)):
        return None
    folder = f"{snapshots.rstrip('/')}/through={through}"
    merged = merge(log.where(F.col(BATCH_COLUMN) <= F.lit(through)))
    if BATCH_COLUMN not in merged.columns:
        merged = merged.withColumn(BATCH_COLUMN, F.lit(through))
    merged.write.mode("overwrite").parquet(folder)
    return folder


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], snapshots: str,
                      previous: str | None = None) -> str | None:
    """``compact_log`` for a changelog: per key, the row of the latest batch."""
    return compact_log(spark, path, lambda log: _latest_rows(log, keys), snapshots, previous)
