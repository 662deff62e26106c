"""A saved log of each vehicle's day, kept current as extracts arrive.

The store holds every record taken in so far (``records``, merged by id, see
``sources.extracts``) and for each extract a summary of the records that it was the
first to bring (``log``). Sums, counts and extremes add up, so readers merge the
summaries into the log. A late record thus corrects its day without that day, or any
other, being worked out anew, and an extract taken in again replaces its own summary
with the same one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import utc_date
from fleetscope.sources.extracts import EXTRACT_COLUMN, merge_extract
from fleetscope.streaming.sinks import BATCH_COLUMN, compact_log, read_changelog


def _number(field: str) -> Column:
    return F.when(~F.isnan(field), F.col(field))


def dated_records(trip: DataFrame, alert: DataFrame, maintenance: DataFrame,
                  sensor_readings: DataFrame) -> DataFrame:
    """The records that belong to a vehicle's day, in one table. Those without a
    vehicle id or time belong to none."""
    def records(table: DataFrame, kind: str, record_id: str, vehicle: str, time: Column,
                **measures: Column) -> DataFrame:
        return table.select(
            F.concat(F.lit(f"{kind}:"), F.col(record_id).cast("string")).alias("_id"),
            F.lit(kind).alias("kind"), F.col(vehicle).alias("vehicle_id"), time.alias("ts"),
            *[value.alias(name) for name, value in measures.items()],
        ).where("vehicle_id IS NOT NULL AND ts IS NOT NULL")

    midnight = F.timestamp_seconds(F.unix_date("maintenance_date") * F.lit(86_400).cast("bigint"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        records(trip, "trip", "trip_id", "vehicle_id", F.col("start_time"),
                km=F.col("total_distance")),
        records(alert, "alert", "alert_id", "vehicle_id", F.col("alert_timestamp")),
        records(maintenance, "service", "maintenance_id", "vehicle_id", midnight),
        records(sensor_readings, "reading", "_id", "meta.vehicle_id", F.col("ts"),
                speed=_number("speed"), engine_temp=_number("engine_temp"),
                voltage=_number("readings.voltage")),
    ])


def _merged(summaries: DataFrame) -> DataFrame:
    greatest = {"max_engine_temp": F.max, "min_voltage": F.min}
    return summaries.groupBy("vehicle_id", "day").agg(*[
        greatest.get(c, F.sum)(c).alias(c) for c in summaries.columns
        if c not in ("vehicle_id", "day", BATCH_COLUMN)])


def take_in(spark: SparkSession, records: DataFrame, store: str, extract_id: int) -> None:
    """Add an extract's ``dated_records`` to ``store`` and bring its log up to date."""
    if not merge_extract(spark, records, f"{store}/records", extract_id):
        return
    first_brought = spark.read.parquet(f"{store}/records").where(
        F.col(EXTRACT_COLUMN) == extract_id)
    first_brought.groupBy("vehicle_id", utc_date("ts").alias("day")).agg(
        F.count_if(F.col("kind") == "trip").alias("trips"), F.sum("km").alias("total_km"),
        F.count_if(F.col("kind") == "alert").alias("alerts"),
        F.count_if(F.col("kind") == "service").alias("services"),
        F.count_if(F.col("kind") == "reading").alias("readings"),
        F.sum("speed").alias("speed_sum"), F.count("speed").alias("speeds"),
        F.max("engine_temp").alias("max_engine_temp"), F.min("voltage").alias("min_voltage"),
    ).write.mode("overwrite").parquet(f"{store}/log/{BATCH_COLUMN}={extract_id}")


def compact(spark: SparkSession, store: str, previous: str | None = None) -> str | None:
    """Merge the summaries of all extracts but the newest into one, for ``read_log``.

    Returns the new snapshot's folder, or none if nothing is new since ``previous``.
    """
    return compact_log(spark, f"{store}/log", _merged, f"{store}/snapshots", previous)


def read_log(spark: SparkSession, store: str, snapshot: str | None = None) -> DataFrame:
    """The log as it stands: one row per vehicle and UTC day with any record."""
    return _merged(read_changelog(spark, f"{store}/log", snapshot)).select(
        "vehicle_id", "day", "trips",
        F.coalesce("total_km", F.lit(0)).cast("decimal(20,2)").alias("total_km"),
        "alerts", "services", "readings", F.try_divide("speed_sum", "speeds").alias("avg_speed"),
        "max_engine_temp", "min_voltage")
