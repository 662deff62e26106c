"""Streaming transformations of the live views.

Documents arrive in any order and copies of a document (same ``_id``) can
arrive days apart. Views that count are therefore kept as summaries of new
documents (see ``streaming.arrivals``). Device clocks are sometimes years off,
so no view except the explicitly watermarked one puts a watermark on ``ts``: a
single future-dated reading would otherwise close every open hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.bands import battery_band
from fleetscope.functions.time import DEFAULT_AS_OF, InstantLike, instant, utc_hour
from fleetscope.streaming.arrivals import MergedView


def _added(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merges summaries by adding up all columns but the ``keys``."""
    return lambda summaries: summaries.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in summaries.columns if c not in keys])


#: Mean GPS speed per vehicle and UTC hour, all time.
HOURLY_SPEED = MergedView(
    choose=lambda readings: readings.where(F.col("meta.sensor_type") == "gps").select(
        "_id", "ts", F.col("meta.vehicle_id").alias("vehicle_id"), "speed"),
    summarise=lambda docs: docs.groupBy("vehicle_id", utc_hour("ts").alias("hour")).agg(
        F.sum("speed").alias("speed_sum"), F.count("speed").alias("speeds")),
    merge=_added("vehicle_id", "hour"),
    finish=lambda merged: merged.select(
        "vehicle_id", "hour", F.try_divide("speed_sum", "speeds").alias("avg_speed")),
)

#: Number of battery documents per voltage band.
BATTERY_DISTRIBUTION = MergedView(
    choose=lambda readings: readings.where(F.col("meta.sensor_type") == "battery").select(
        "_id", "ts", F.col("readings.voltage").alias("voltage")),
    summarise=lambda docs: docs.groupBy(battery_band("voltage").alias("bucket")).agg(
        F.count("*").alias("cnt")),
    merge=_added("bucket"),
    finish=lambda merged: merged,
)

#: Road-condition statistics per condition and UTC hour, all time.
ENVIRONMENTAL_CONDITIONS = MergedView(
    choose=lambda observed: observed.select(
        "_id", "ts", "readings.road_condition", "readings.temperature", "readings.humidity"),
    summarise=lambda docs: docs.groupBy("road_condition", utc_hour("ts").alias("hour")).agg(
        F.sum("temperature").alias("temperature_sum"), F.count("temperature").alias("temperatures"),
        F.sum("humidity").alias("humidity_sum"), F.count("humidity").alias("humidities"),
        F.count("*").alias("reading_count")),
    merge=_added("road_condition", "hour"),
    finish=lambda merged: merged.select(
        "road_condition", "hour",
        F.try_divide("temperature_sum", "temperatures").alias("avg_temperature"),
        F.try_divide("humidity_sum", "humidities").alias("avg_humidity"), "reading_count"),
)

#: Number and latest time of harsh-braking events per driver.
HARSH_BRAKING = MergedView(
    choose=lambda behavior: behavior.where(F.col("event_type") == "harsh_braking").select(
        "_id", "ts", F.col("meta.driver_id").alias("driver_id")),
    summarise=lambda docs: docs.groupBy("driver_id").agg(
        F.count("*").alias("total_events"), F.max("ts").alias("latest_event")),
    merge=lambda summaries: summaries.groupBy("driver_id").agg(
        F.sum("total_events").alias("total_events"), F.max("latest_event").alias("latest_event")),
    finish=lambda merged: merged,
)


def clock_faults(readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """GPS documents dated after ``as_of``, whose device clock must have been wrong."""
    return readings.where((F.col("meta.sensor_type") == F.lit("gps"))
                          & (F.col("ts") > instant(as_of)))


def hourly_speed_watermarked(readings: DataFrame, lateness: str = "10 minutes",
                             as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """Hourly GPS speed per vehicle, emitted once when its hour closes; append mode.

    The watermark trails the newest ``ts`` seen by ``lateness``; a reading
    for an hour that has already closed is dropped. Copies are removed within
    the same watermark. Readings dated after ``as_of`` are left to
    ``clock_faults``: one of them would otherwise move the watermark ahead and
    drop every later reading.
    """
    plausible = F.col("ts") <= instant(as_of)
    docs = (
        readings.where((F.col("meta.sensor_type") == F.lit("gps")) & plausible)
        .select("_id", F.col("meta.vehicle_id").alias("vehicle_id"), "ts", "speed")
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["_id"])
    )
    return (
        docs.groupBy(F.window("ts", "1 hour").alias("w"), "vehicle_id")
        .agg(F.avg("speed").alias("avg_speed"), F.count("*").alias("reading_count"))
        .select("vehicle_id", F.col("w.start").alias("hour"), "avg_speed", "reading_count")
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Each vehicle's newest document (greatest ``ts``, then ``_id``); update mode.

    The state holds one candidate per vehicle; an older document arriving
    later loses the comparison and changes nothing.
    """
    latest = readings.groupBy(F.col("meta.vehicle_id").alias("vehicle_id")).agg(
        F.max_by(F.struct("ts", "speed", "fuel_level", "engine_temp"),
                 F.struct("ts", "_id")).alias("doc")
    )
    return latest.select("vehicle_id", "doc.ts", "doc.speed", "doc.fuel_level", "doc.engine_temp")


def alert_feed(alerts: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Alerts of known vehicles with make and model; append mode.

    A stateless stream-static join: each micro-batch of alerts is joined with
    the vehicle table, which Spark broadcasts while it is under the broadcast
    size limit and shuffles otherwise.
    """
    return alerts.join(
        vehicle.select("vehicle_id", "manufacturer", "vehicle_model"), "vehicle_id", "inner"
    ).select("alert_id", "vehicle_id", "manufacturer", "vehicle_model", "alert_type",
             "severity_level", "alert_timestamp")


# Final rows of each counting view once a whole table has streamed through:
# the same aggregates over the table, each document once.
HOURLY_SPEED_FINAL_SQL = """
SELECT meta.vehicle_id AS vehicle_id,
       date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, AVG(speed) AS avg_speed
FROM (SELECT DISTINCT ON (_id) * FROM sensor_readings) WHERE meta.sensor_type = 'gps'
GROUP BY 1, 2
"""

BATTERY_DISTRIBUTION_FINAL_SQL = """
SELECT CASE WHEN readings.voltage IS NULL OR isnan(readings.voltage) THEN 'Critical (<11.5)'
            WHEN readings.voltage >= 13.0 THEN 'Excellent (13.0+)'
            WHEN readings.voltage >= 12.5 THEN 'Good (12.5-12.9)'
            WHEN readings.voltage >= 12.0 THEN 'Fair (12.0-12.4)'
            WHEN readings.voltage >= 11.5 THEN 'Low (11.5-11.9)'
            ELSE 'Critical (<11.5)' END AS bucket, CAST(COUNT(*) AS BIGINT) AS cnt
FROM (SELECT DISTINCT ON (_id) * FROM sensor_readings) WHERE meta.sensor_type = 'battery'
GROUP BY 1
"""

ENVIRONMENTAL_CONDITIONS_FINAL_SQL = """
SELECT readings.road_condition AS road_condition,
       date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       AVG(readings.temperature) AS avg_temperature, AVG(readings.humidity) AS avg_humidity,
       CAST(COUNT(*) AS BIGINT) AS reading_count
FROM (SELECT DISTINCT ON (_id) * FROM env_readings) GROUP BY 1, 2
"""

HARSH_BRAKING_FINAL_SQL = """
SELECT meta.driver_id AS driver_id, CAST(COUNT(*) AS BIGINT) AS total_events, MAX(ts) AS latest_event
FROM (SELECT DISTINCT ON (_id) * FROM behavior) WHERE event_type = 'harsh_braking'
GROUP BY 1
"""

LATEST_READING_FINAL_SQL = """
SELECT vehicle_id, ts, speed, fuel_level, engine_temp FROM (
  SELECT meta.vehicle_id AS vehicle_id, ts, speed, fuel_level, engine_temp,
         row_number() OVER (PARTITION BY meta.vehicle_id ORDER BY ts DESC, _id DESC) AS rn
  FROM sensor_readings
) WHERE rn = 1
"""
