"""What changed in a table between two exports of it.

An export is saved in ranges of consecutive keys, together with a digest of each
range. Two exports are compared by their digests first, and only ranges that differ
are read. In a large table most ranges are old and stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE = "key_range"


def _digest(columns: list[str], seed: int) -> Column:
    """A number for a whole row. Hashing skips nulls, so their places are hashed as well."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")


def save_export(table: DataFrame, key: str, path: str, keys_per_range: int = 1_000_000) -> None:
    """Write an export under ``path``: ``rows`` by range of the whole-number ``key``, and ``digests``.

    Rows without a key cannot be told apart and are left out.
    """
    # An export without rows has no other file to tell its columns.
    table.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/columns")
    (
        table.where(F.col(key).isNotNull())
        .withColumn(RANGE, F.floor(F.col(key) / keys_per_range))
        .repartitionByRange(RANGE, key)
        .write.mode("overwrite").partitionBy(RANGE).parquet(f"{path}/rows")
    )
    columns = sorted(table.columns)
    # Order and place don't matter in a sum, while two sums and a count tell sets of rows apart.
    _rows(table.sparkSession, path).groupBy(RANGE).agg(
        F.struct(F.lit(keys_per_range).alias("keys"), F.count("*").alias("rows"),
                 F.sum(_digest(columns, 1)).alias("first"),
                 F.sum(_digest(columns, 2)).alias("second")).alias("digest")
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/digests")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add(RANGE, "long")).parquet(f"{path}/rows")


def differing_ranges(spark: SparkSession, earlier: str, later: str) -> list[int]:
    """The ranges whose rows are not the same in both exports: one number per range."""
    digests = [spark.read.parquet(f"{path}/digests") for path in (earlier, later)]
    sizes = digests[0].union(digests[1]).select("digest.keys").distinct().collect()
    if len(sizes) > 1:
        raise ValueError("the exports were saved in ranges of different length")
    before, after = (d.withColumnRenamed("digest", name)
                     for d, name in zip(digests, ("before", "after")))
    return [row[0] for row in before.join(after, RANGE, "full").where(
        ~F.col("before").eqNullSafe(F.col("after"))).select(RANGE).collect()]


def changed_records(spark: SparkSession, earlier: str, later: str, key: str) -> DataFrame:
    """One row per ``key`` whose record differs between two saved exports.

    ``change`` is ``added``, ``removed`` or ``changed``, and ``changed_columns`` lists
    the differing columns of a changed record by name. A null equals only a null.
    Both exports have the same columns. If a key repeats in an export, the least of its
    rows counts.
    """
    ranges = differing_ranges(spark, earlier, later)

    def records(path: str, name: str) -> DataFrame:
        rows = _rows(spark, path).where(F.col(RANGE).isin(ranges)).drop(RANGE)
        return rows.groupBy(key).agg(F.min(F.struct(*sorted(set(rows.columns) - {key}))).alias(name))

    both = records(earlier, "before").join(records(later, "after"), key, "full")
    columns = both.schema["before"].dataType.names
    if columns != both.schema["after"].dataType.names:
        raise ValueError("the exports have different columns")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c))
        for c in columns]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
    return both.select(
        key, F.coalesce(change, F.lit("changed")).alias("change"),
        F.when(change.isNull(), differing).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns")
    ).where("change != 'changed' OR size(changed_columns) > 0")
