"""Helpers for telemetry documents extracted from a document store.

Extracts overlap, so the same document (same ``_id``, identical content) can
appear more than once. Devices also re-send a measurement under a new ``_id``;
that is a different document unless a report collapses re-sends on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every field of a sensor reading except its document id.
CONTENT_FIELDS = ["ts", "meta", "speed", "fuel_level", "engine_temp", "readings"]


def unique_documents(df: DataFrame, id_col: str = "_id") -> DataFrame:
    """Keep each document once.

    Copies share their ``_id`` and are identical, so any filter or projection
    gives the same row for every copy, and removing duplicate rows of the
    projection keeps exactly one row per document. That is a hash aggregate
    on the projected columns: partial per task, then one shuffle hashed on the
    whole row (``_id`` included), which spreads evenly however skewed the
    vehicles are. (Keeping one row per ``_id`` with ``dropDuplicates([id])``
    would need ``first()`` over strings, which Spark can only run as a
    sort-based aggregate.) Call this after filtering and projecting, so the
    shuffle carries only the rows and columns the report needs.

    Grouping normalises floating-point keys (``-0.0`` becomes ``0.0``, every
    NaN the same NaN), which no aggregate can tell apart. Jobs that write
    documents out keep one row per ``_id`` with ``dropDuplicates`` instead,
    so values stay exactly as stored.
    """
    if id_col not in df.columns:
        raise ValueError(f"unique_documents needs the document id column {id_col!r}")
    return df.distinct()


def newest_per_key(df: DataFrame, key: str, values: list[str], time_col: str = "ts",
                   tie_col: str = "_id") -> DataFrame:
    """One row per ``key`` (NULL is a group of its own) taken from its row with the
    greatest ``time_col``, and among those the greatest ``tie_col``.

    All rows go through one hash aggregation only: the newest time per key
    (fixed-width, partial per task). Then, among the few rows at exactly that
    time (a semi-join with the per-key table, which Spark broadcasts when it
    is small), ``max_by`` picks the greatest tie column; its struct buffer
    needs a sort-based aggregate, but only over those few rows. Returns ``key``, ``time_col``
    and ``values``; a value the chosen row lacks stays NULL.
    """
    newest = df.groupBy(key).agg(F.max(time_col).alias("_newest")).withColumnRenamed(key, "_key")
    at_newest = df.join(
        newest,
        F.col(key).eqNullSafe(F.col("_key")) & F.col(time_col).eqNullSafe(F.col("_newest")),
        "left_semi",
    )
    picked = at_newest.groupBy(key).agg(
        F.max_by(F.struct(time_col, *values), F.col(tie_col)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in [time_col, *values]])
