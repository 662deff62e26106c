"""Date-partitioned layout for sensor readings.

Readings are written once per document into ``reading_date=<UTC date>``
folders, sorted by ``ts`` inside each date, so a trailing-window read lists and
opens only the dates it needs. Clock-fault dates (1970, far future) simply get
folders of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import InstantLike, parse_instant, trailing_cutoff, utc_date

DATE_COLUMN = "reading_date"


def partition_readings_by_date(readings: DataFrame, path: str, *, time_col: str = "ts",
                               id_col: str = "_id",
                               num_partitions: int | None = None) -> DataFrame:
    """Write ``readings`` under ``path`` partitioned by UTC date of ``time_col``.

    Any time-stamped collection with a document id works; sensor readings
    are the main user.

    Rows are range-partitioned on (date, ts, _id): a busy date is split over
    several tasks and files instead of landing in one, and the copies of a
    document (identical rows, so the same date, ``ts`` and ``_id``) meet in
    one partition, so they are removed there without another shuffle. The
    kept row is written as it was read, bit for bit. Only the dates present in
    ``readings`` are replaced on a re-run; other dates stay.

    Returns ``reading_date, reading_count`` read back from the written layout.
    """
    spark = readings.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = readings.withColumn(DATE_COLUMN, utc_date(time_col))
    laid_out = (
        dated.repartitionByRange(n, DATE_COLUMN, time_col, id_col)
        .dropDuplicates([DATE_COLUMN, time_col, id_col])
        .sortWithinPartitions(DATE_COLUMN, time_col)
    )
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .parquet(path)
    )
    return (
        spark.read.parquet(path)
        .groupBy(DATE_COLUMN)
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )


def read_since(spark: SparkSession, path: str, cutoff: InstantLike,
               time_col: str = "ts") -> DataFrame:
    """Documents at or after ``cutoff`` from the date-partitioned layout.

    The filter on the partition column prunes every folder before the
    cutoff's UTC date; the filter on ``ts`` is pushed into the Parquet scan of
    the remaining ones. There is no upper bound.
    """
    first_day = parse_instant(cutoff).date()
    return (
        spark.read.parquet(path)
        .where(F.col(DATE_COLUMN) >= F.lit(first_day))
        .where(F.col(time_col) >= trailing_cutoff(cutoff))
        .drop(DATE_COLUMN)
    )


# Documents per UTC date, as the layout written from the sensor readings holds them.
READINGS_PER_DATE_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS reading_date, CAST(COUNT(*) AS BIGINT) AS reading_count
FROM (SELECT DISTINCT ON (_id) * FROM sensor_readings)
GROUP BY 1
"""
