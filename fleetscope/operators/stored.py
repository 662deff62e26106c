"""Jobs on the stored tables themselves: column profiles and repaired vehicle ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import folded
from fleetscope.operators.reshape import flatten_documents


def _column_profile(values: DataFrame, table: str, column: str) -> DataFrame:
    # Grouping by value is exact, and no task needs to hold a column's distinct values.
    per_value = values.groupBy(F.col(f"`{column}`").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_count",
             "null_count", "distinct_count",
             ((F.col("row_count") > 0) & (F.col("distinct_count") == F.col("row_count")))
             .alias("is_key"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column, and whether it identifies rows.

    Fields of a struct count as columns of their own, named by their path. Each
    column is read by itself, so a columnar file is read once in all.
    """
    profiles = []
    for table, rows in tables.items():
        flat = flatten_documents(rows)
        profiles += [_column_profile(flat, table, column) for column in flat.columns]
    return reduce(DataFrame.unionByName, profiles)


def repair_vehicle_ids(records: DataFrame, vehicle: DataFrame) -> DataFrame:
    """``records`` with misspelled vehicle ids put right, and the id as it was in ``old_vehicle_id``.

    An id that differs from exactly one vehicle's only by letter case or outer
    white space becomes that vehicle's. Ids like several vehicles' stay as they are.
    """
    spelled = vehicle.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    unmistakable = spelled.groupBy(folded("vehicle_id").alias("_alike")).agg(
        F.min("vehicle_id").alias("_stored"), F.count(F.lit(1)).alias("_spellings")
    ).where("_spellings = 1").drop("_spellings")
    old = F.col("vehicle_id")
    return records.withColumn("_alike", folded("vehicle_id")).join(
        unmistakable, "_alike", "left"
    ).select(*[F.coalesce("_stored", old).alias(c) if c == "vehicle_id" else F.col(c)
               for c in records.columns], old.alias("old_vehicle_id"))


def vehicle_id_changes(repaired: DataFrame, table: str, id_column: str) -> DataFrame:
    """One row per record that ``repair_vehicle_ids`` changed."""
    return repaired.where(F.col("vehicle_id") != F.col("old_vehicle_id")).select(
        F.lit(table).alias("source_table"), F.col(id_column).alias("record_id"),
        "old_vehicle_id", F.col("vehicle_id").alias("new_vehicle_id"))
