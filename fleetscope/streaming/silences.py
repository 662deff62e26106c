"""Vehicles that fall silent, from a stream of their documents.

Time is cut into periods as long as the silence to report. Two documents of the same
period are never that far apart, so the first and the last time of each vehicle and
period tell all there is to know. They are the least and the greatest of whatever
arrives: late documents only move them, and copies change nothing. The silences are
what lies between the periods, worked out whenever the view is read. So one is
reported while it lasts, and goes, shrinks or splits if a late document shows that
the vehicle was not silent after all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import DEFAULT_AS_OF, MICROS_PER_HOUR, InstantLike, instant
from fleetscope.streaming.arrivals import MergedView

#: Documents dated before this come from a device clock that was never set.
CLOCKS_START = "2000-01-01T00:00:00Z"


def silent_vehicles(as_of: InstantLike = DEFAULT_AS_OF, hours: int = 24) -> MergedView:
    """Silences of over ``hours`` per vehicle: ``vehicle_id, silent_since, resumed_at``.

    ``resumed_at`` is null where the silence lasts at ``as_of``. Documents without a
    vehicle id are left out, and so are those dated before 2000 or after ``as_of``,
    which is the present in a live view: their device clocks were wrong. The time
    before a vehicle's first document is no silence. A view kept under one folder
    must always be given the same ``hours``.
    """
    length = hours * MICROS_PER_HOUR
    now = F.unix_micros(instant(as_of))

    def merge(periods: DataFrame) -> DataFrame:
        return periods.groupBy("vehicle_id", "period").agg(
            F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))

    def silences(periods: DataFrame) -> DataFrame:
        # A vehicle has one row per period, however many documents it sends.
        following = F.lead("first_us").over(Window.partitionBy("vehicle_id").orderBy("period"))
        return (
            periods.where(F.col("first_us") <= now).withColumn("resumed_us", following)
            .where(F.coalesce("resumed_us", now) - F.col("last_us") > length)
            .select("vehicle_id", F.timestamp_micros("last_us").alias("silent_since"),
                    F.timestamp_micros("resumed_us").alias("resumed_at")))

    time = F.unix_micros("ts")
    return MergedView(
        choose=lambda readings: readings.where(
            F.col("meta.vehicle_id").isNotNull() & (F.col("ts") >= instant(CLOCKS_START))
            & (F.col("ts") <= instant(as_of))
        ).select(F.col("meta.vehicle_id").alias("vehicle_id"), "ts"),
        summarise=lambda docs: merge(docs.select(
            "vehicle_id", F.floor(time / length).alias("period"), time.alias("first_us"),
            time.alias("last_us"))),
        merge=merge, finish=silences, copies_matter=False)


# Silences of over 24 hours up to 2024-04-01, from every pair of documents that follow each other.
SILENT_VEHICLES_SQL = """
SELECT vehicle_id, ts AS silent_since, resumed_at FROM (
  SELECT meta.vehicle_id AS vehicle_id, ts,
         lead(ts) OVER (PARTITION BY meta.vehicle_id ORDER BY ts) AS resumed_at
  FROM sensor_readings
  WHERE meta.vehicle_id IS NOT NULL AND ts BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00'
        AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
) WHERE coalesce(resumed_at, TIMESTAMPTZ '2024-04-01 00:00:00+00') - ts > INTERVAL 24 HOURS
"""
