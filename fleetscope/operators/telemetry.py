"""Telemetry reports over nested sensor, driving-event and road documents.

Every report filters first (the predicates on ``meta.sensor_type``, ``ts`` and
``event_type`` reach the Parquet scan, nested fields included), projects the
few fields it needs, and only then removes same-``_id`` copies, so the
de-duplication shuffle is as small as it can be. It is hashed on the whole
projected row, ``_id`` included, which no vehicle skew can unbalance, and
copies are collapsed per task before it. Aggregations are partial per task
before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.bands import battery_band
from fleetscope.functions.buckets import balanced_buckets
from fleetscope.functions.documents import newest_per_key, unique_documents
from fleetscope.functions.time import (
    InstantLike,
    parse_instant,
    trailing_cutoff,
    utc_date,
    utc_hour,
)
from fleetscope.operators import sqltext
from fleetscope.operators.reshape import category_shares, hierarchy_totals

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
# Driving-event types that get their own column in the driver event matrix.
EVENT_TYPES = ["speeding", "idling", "harsh_braking", "rapid_acceleration", "sharp_turn"]



def _vehicle():
    return F.col("meta.vehicle_id")


def _sensor_type():
    return F.col("meta.sensor_type")


def _driver():
    return F.col("meta.driver_id")


def _gps(readings: DataFrame) -> DataFrame:
    return readings.where(_sensor_type() == F.lit("gps"))


def hourly_average_speed(sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                         hours: int = 24) -> DataFrame:
    """Mean GPS speed per vehicle and UTC hour over the trailing ``hours``.

    Only the exact type ``gps`` counts. The window is inclusive at its start
    and open-ended, so future-dated clock faults stay. A missing vehicle id is
    one NULL group. Each document counts once.
    """
    docs = unique_documents(
        _gps(sensor_readings).where(F.col("ts") >= trailing_cutoff(as_of, hours=hours))
        .select("_id", _vehicle().alias("vehicle_id"), "ts", "speed")
    )
    return (
        docs.groupBy("vehicle_id", utc_hour("ts").alias("hour"))
        .agg(F.avg("speed").alias("avg_speed"))
        .orderBy(F.asc("hour"), F.asc("vehicle_id"))
    )


HOURLY_AVERAGE_SPEED_SQL = f"""
SELECT meta.vehicle_id AS vehicle_id, {sqltext.utc_hour('ts')} AS hour, AVG(speed) AS avg_speed
FROM {sqltext.unique('sensor_readings')}
WHERE meta.sensor_type = 'gps' AND ts >= {sqltext.cutoff(hours=24)}
GROUP BY 1, 2 ORDER BY hour, vehicle_id NULLS FIRST
"""


def harsh_braking_by_driver(behavior: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                            days: int = 30) -> DataFrame:
    """Count and latest time of harsh-braking events per driver over ``days``.

    Only the exact text ``harsh_braking`` counts. A missing driver is one
    NULL group. Most events first.
    """
    docs = unique_documents(
        behavior.where((F.col("event_type") == F.lit("harsh_braking"))
                       & (F.col("ts") >= trailing_cutoff(as_of, days=days)))
        .select("_id", _driver().alias("driver_id"), "ts")
    )
    return (
        docs.groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("total_events"), F.max("ts").alias("latest_event"))
        .orderBy(F.desc("total_events"), F.asc("driver_id"))
    )


HARSH_BRAKING_BY_DRIVER_SQL = f"""
SELECT meta.driver_id AS driver_id, CAST(COUNT(*) AS BIGINT) AS total_events, MAX(ts) AS latest_event
FROM {sqltext.unique('behavior')}
WHERE event_type = 'harsh_braking' AND ts >= {sqltext.cutoff(days=30)}
GROUP BY 1 ORDER BY total_events DESC, driver_id NULLS FIRST
"""


def latest_reading_per_vehicle(sensor_readings: DataFrame) -> DataFrame:
    """The newest document of each vehicle, of any sensor type and age.

    The newest is the greatest ``ts``, then the greatest ``_id``. Its
    measures are reported as they are: a field it lacks stays NULL and is
    never filled from an older document. Computed with ``newest_per_key``:
    hash aggregates only, each partial per task, so a vehicle with a tenth of
    all documents is reduced like any other.
    """
    docs = sensor_readings.select(_vehicle().alias("vehicle_id"), "ts", "_id", "speed",
                                  "fuel_level", "engine_temp")
    return newest_per_key(docs, "vehicle_id", ["speed", "fuel_level", "engine_temp"])


LATEST_READING_PER_VEHICLE_SQL = """
SELECT vehicle_id, ts, speed, fuel_level, engine_temp FROM (
  SELECT meta.vehicle_id AS vehicle_id, ts, speed, fuel_level, engine_temp,
         row_number() OVER (PARTITION BY meta.vehicle_id ORDER BY ts DESC, _id DESC) AS rn
  FROM sensor_readings
) WHERE rn = 1
"""


def _battery_docs(sensor_readings: DataFrame) -> DataFrame:
    return unique_documents(
        sensor_readings.where(_sensor_type() == F.lit("battery"))
        .select("_id", F.col("readings.voltage").alias("voltage"))
    )


def battery_status_distribution(sensor_readings: DataFrame) -> DataFrame:
    """Battery documents per voltage band, most populated band first.

    Counts documents, not vehicles. A missing, NULL or NaN voltage is
    critical. Bands without documents are absent.
    """
    return (
        _battery_docs(sensor_readings)
        .groupBy(battery_band("voltage").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc("bucket"))
    )


BATTERY_STATUS_DISTRIBUTION_SQL = f"""
SELECT {sqltext.battery_band('readings.voltage')} AS bucket, CAST(COUNT(*) AS BIGINT) AS cnt
FROM {sqltext.unique('sensor_readings')} WHERE meta.sensor_type = 'battery'
GROUP BY 1 ORDER BY cnt DESC, bucket
"""


def battery_band_shares(sensor_readings: DataFrame) -> DataFrame:
    """Share of battery documents per voltage band, as a pie shows."""
    shares = category_shares(battery_status_distribution(sensor_readings), "bucket", "cnt")
    return shares.select("bucket", F.col("value").cast("bigint").alias("value"), "share")


BATTERY_BAND_SHARES_SQL = f"""
SELECT {sqltext.battery_band('readings.voltage')} AS bucket, CAST(COUNT(*) AS BIGINT) AS value,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {sqltext.unique('sensor_readings')} WHERE meta.sensor_type = 'battery'
GROUP BY 1
"""


def _recent_events(behavior: DataFrame, as_of: InstantLike, days: int) -> DataFrame:
    return unique_documents(
        behavior.where(F.col("ts") >= trailing_cutoff(as_of, days=days))
        .select("_id", _driver().alias("driver"), "event_type")
    )


def event_counts_by_driver(behavior: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                           days: int = 7) -> DataFrame:
    """Driving events per driver and exact event type over the trailing ``days``.

    Missing drivers and event types are NULL group members.
    """
    return (
        _recent_events(behavior, as_of, days)
        .groupBy("driver", "event_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


EVENT_COUNTS_BY_DRIVER_SQL = f"""
SELECT meta.driver_id AS driver, event_type, CAST(COUNT(*) AS BIGINT) AS count
FROM {sqltext.unique('behavior')} WHERE ts >= {sqltext.cutoff(days=7)}
GROUP BY 1, 2
"""


def event_hierarchy_totals(behavior: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                           days: int = 7) -> DataFrame:
    """Tree-map totals of recent events: by event type, then by driver."""
    counts = event_counts_by_driver(behavior, as_of, days)
    out = hierarchy_totals(counts, ["event_type", "driver"], "count")
    return out.select("level", "event_type", "driver", F.col("value").cast("bigint").alias("value"))


EVENT_HIERARCHY_TOTALS_SQL = f"""
WITH c AS (
  SELECT meta.driver_id AS driver, event_type, COUNT(*) AS n
  FROM {sqltext.unique('behavior')} WHERE ts >= {sqltext.cutoff(days=7)}
    AND meta.driver_id IS NOT NULL AND event_type IS NOT NULL
  GROUP BY 1, 2
)
SELECT 1 AS level, event_type, CAST(NULL AS BIGINT) AS driver, CAST(SUM(n) AS BIGINT) AS value
FROM c GROUP BY event_type
UNION ALL
SELECT 2 AS level, event_type, driver, CAST(n AS BIGINT) AS value FROM c
"""


def _road_stats() -> list:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def _road_docs(env_readings: DataFrame) -> DataFrame:
    return env_readings.select(
        "_id", "ts",
        F.col("readings.road_condition").alias("road_condition"),
        F.col("readings.temperature").alias("temperature"),
        F.col("readings.humidity").alias("humidity"),
    )


def environmental_conditions(env_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                             days: int = 1) -> DataFrame:
    """Mean temperature, mean humidity and observations per road condition.

    Over the trailing ``days``. Conditions are exact text; a missing one is
    the NULL group. Observations without measures still count.
    """
    docs = unique_documents(
        _road_docs(env_readings.where(F.col("ts") >= trailing_cutoff(as_of, days=days)))
        .drop("ts")
    )
    return (
        docs.groupBy("road_condition").agg(*_road_stats())
        .orderBy(F.desc("reading_count"), F.asc("road_condition"))
    )


ENVIRONMENTAL_CONDITIONS_SQL = f"""
SELECT readings.road_condition AS road_condition, AVG(readings.temperature) AS avg_temperature,
       AVG(readings.humidity) AS avg_humidity, CAST(COUNT(*) AS BIGINT) AS reading_count
FROM {sqltext.unique('env_readings')} WHERE ts >= {sqltext.cutoff(days=1)}
GROUP BY 1 ORDER BY reading_count DESC, road_condition NULLS FIRST
"""


def environmental_conditions_daily(env_readings: DataFrame) -> DataFrame:
    """Daily mean temperature, humidity and observations per road condition."""
    docs = unique_documents(_road_docs(env_readings))
    return docs.groupBy(utc_date("ts").alias("day"), "road_condition").agg(*_road_stats())


ENVIRONMENTAL_CONDITIONS_DAILY_SQL = f"""
SELECT {sqltext.utc_date('ts')} AS day, readings.road_condition AS road_condition,
       AVG(readings.temperature) AS avg_temperature, AVG(readings.humidity) AS avg_humidity,
       CAST(COUNT(*) AS BIGINT) AS reading_count
FROM {sqltext.unique('env_readings')} GROUP BY 1, 2
"""


def engine_readings_by_vehicle(sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                               hours: int = 24) -> DataFrame:
    """Engine temperature and fuel statistics per vehicle over the trailing ``hours``."""
    docs = unique_documents(
        sensor_readings.where((_sensor_type() == F.lit("engine"))
                              & (F.col("ts") >= trailing_cutoff(as_of, hours=hours)))
        .select("_id", _vehicle().alias("vehicle_id"), "engine_temp", "fuel_level")
    )
    return docs.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("engine_temp").alias("avg_engine_temp"),
        F.max("engine_temp").alias("max_engine_temp"),
        F.min("fuel_level").alias("min_fuel_level"),
    )


ENGINE_READINGS_BY_VEHICLE_SQL = f"""
SELECT meta.vehicle_id AS vehicle_id, CAST(COUNT(*) AS BIGINT) AS readings,
       AVG(engine_temp) AS avg_engine_temp, MAX(engine_temp) AS max_engine_temp,
       MIN(fuel_level) AS min_fuel_level
FROM {sqltext.unique('sensor_readings')}
WHERE meta.sensor_type = 'engine' AND ts >= {sqltext.cutoff(hours=24)}
GROUP BY 1
"""


def fleet_speed_by_manufacturer_hour(sensor_readings: DataFrame, vehicle: DataFrame,
                                     as_of: InstantLike = DEFAULT_AS_OF,
                                     hours: int = 24) -> DataFrame:
    """Mean GPS speed and reporting vehicles per manufacturer and UTC hour.

    Readings are reduced to sums and counts per (vehicle, hour) before they
    meet ``vehicle``, so the join carries one row per vehicle-hour; vehicle
    ids are unique there, which makes the vehicle count a plain row count.
    """
    docs = unique_documents(
        _gps(sensor_readings).where(F.col("ts") >= trailing_cutoff(as_of, hours=hours))
        .select("_id", _vehicle().alias("vehicle_id"), "ts", "speed")
    )
    per_vehicle_hour = docs.groupBy("vehicle_id", utc_hour("ts").alias("hour")).agg(
        F.sum("speed").alias("speed_sum"), F.count("speed").alias("speed_n")
    )
    return (
        per_vehicle_hour.join(vehicle.select("vehicle_id", "manufacturer"), "vehicle_id", "inner")
        .groupBy("manufacturer", "hour")
        .agg(
            F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("avg_speed"),
            F.count(F.lit(1)).cast("bigint").alias("vehicles"),
        )
    )


FLEET_SPEED_BY_MANUFACTURER_HOUR_SQL = f"""
SELECT v.manufacturer, {sqltext.utc_hour('r.ts')} AS hour, AVG(r.speed) AS avg_speed,
       CAST(COUNT(DISTINCT r.meta.vehicle_id) AS BIGINT) AS vehicles
FROM {sqltext.unique('sensor_readings')} r JOIN vehicle v ON r.meta.vehicle_id = v.vehicle_id
WHERE r.meta.sensor_type = 'gps' AND r.ts >= {sqltext.cutoff(hours=24)}
GROUP BY 1, 2
"""


def latest_battery_by_vehicle(sensor_readings: DataFrame) -> DataFrame:
    """Each vehicle's newest battery voltage (greatest ``ts``, then ``_id``) and band."""
    docs = (
        sensor_readings.where((_sensor_type() == F.lit("battery")) & _vehicle().isNotNull())
        .select(_vehicle().alias("vehicle_id"), "ts", "_id",
                F.col("readings.voltage").alias("voltage"))
    )
    latest = newest_per_key(docs, "vehicle_id", ["voltage"])
    return latest.select("vehicle_id", "ts", "voltage", battery_band("voltage").alias("band"))


LATEST_BATTERY_BY_VEHICLE_SQL = f"""
SELECT vehicle_id, ts, voltage, {sqltext.battery_band('voltage')} AS band FROM (
  SELECT meta.vehicle_id AS vehicle_id, ts, readings.voltage AS voltage,
         row_number() OVER (PARTITION BY meta.vehicle_id ORDER BY ts DESC, _id DESC) AS rn
  FROM sensor_readings WHERE meta.sensor_type = 'battery' AND meta.vehicle_id IS NOT NULL
) WHERE rn = 1
"""


def top_vehicles_by_readings(sensor_readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most documents, ranked 1 to ``k``.

    Ties go to the smaller vehicle id. The ranking is a top-k (each task
    keeps its best ``k``), and the rank is numbered over those ``k`` rows only.
    """
    docs = unique_documents(
        sensor_readings.where(_vehicle().isNotNull()).select("_id", _vehicle().alias("vehicle_id"))
    )
    top = (
        docs.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("documents"))
        .orderBy(F.desc("documents"), F.asc("vehicle_id"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("documents"), F.asc("vehicle_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "vehicle_id", F.col("documents").cast("bigint").alias("documents"))


TOP_VEHICLES_BY_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, meta.vehicle_id) AS INTEGER) AS rank,
       meta.vehicle_id AS vehicle_id, CAST(COUNT(*) AS BIGINT) AS documents
FROM {sqltext.unique('sensor_readings')} WHERE meta.vehicle_id IS NOT NULL
GROUP BY meta.vehicle_id
ORDER BY rank LIMIT 10
"""


def driver_event_matrix(behavior: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    """One row per driver, one count column per driving-event type.

    A fixed-column pivot written as conditional counts: one aggregation, no
    job to discover the columns. Other spellings and NULL types count
    nowhere; drivers with no counted event are absent.
    """
    docs = unique_documents(
        behavior.where((F.col("ts") >= trailing_cutoff(as_of, days=days))
                       & _driver().isNotNull() & F.col("event_type").isin(EVENT_TYPES))
        .select("_id", _driver().alias("driver_id"), "event_type")
    )
    return docs.groupBy("driver_id").agg(
        *[F.count_if(F.col("event_type") == F.lit(t)).cast("bigint").alias(t) for t in EVENT_TYPES]
    )


DRIVER_EVENT_MATRIX_SQL = f"""
SELECT meta.driver_id AS driver_id,
       {', '.join(f"CAST(COUNT(*) FILTER (WHERE event_type = '{t}') AS BIGINT) AS {t}" for t in EVENT_TYPES)}
FROM {sqltext.unique('behavior')}
WHERE ts >= {sqltext.cutoff(days=30)} AND meta.driver_id IS NOT NULL
  AND event_type IN ({', '.join(f"'{t}'" for t in EVENT_TYPES)})
GROUP BY 1
"""


def hourly_speed_heatmap(sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                         hours: int = 24) -> DataFrame:
    """Heat-map matrix of hourly mean GPS speed over the trailing day.

    One row per vehicle (known id), one column per UTC hour from the hour of
    ``as_of - hours`` to the hour before ``as_of``, named ``yyyy-MM-dd HH:00``.
    The columns are fixed from ``as_of`` alone, so no job runs to find them;
    cells without readings are NULL, and readings outside those hours (the
    future-dated ones) are left out of the picture.
    """
    end = parse_instant(as_of)
    start = end - dt.timedelta(hours=hours)
    first = start.replace(minute=0, second=0, microsecond=0)
    slots = []
    moment = first
    while moment < end:
        slots.append(moment)
        moment += dt.timedelta(hours=1)
    labels = [m.strftime("%Y-%m-%d %H:00") for m in slots]
    docs = unique_documents(
        _gps(sensor_readings)
        .where((F.col("ts") >= trailing_cutoff(start)) & (F.col("ts") < trailing_cutoff(end))
               & _vehicle().isNotNull() & F.col("speed").isNotNull())
        .select("_id", _vehicle().alias("vehicle_id"), "ts", "speed")
    )
    # The slot number is counted from epoch hours, so the column a reading
    # lands in does not depend on the session time zone.
    slot = ((F.unix_micros(utc_hour("ts")) - F.lit(int(first.timestamp()) * 1_000_000))
            / F.lit(3_600_000_000)).cast("int")
    per_cell = (
        docs.groupBy("vehicle_id", slot.alias("slot"))
        .agg(F.avg("speed").alias("avg_speed"))
    )
    return per_cell.groupBy("vehicle_id").agg(
        *[F.max(F.when(F.col("slot") == F.lit(i), F.col("avg_speed"))).alias(name)
          for i, name in enumerate(labels)]
    )


def vehicle_sessions(sensor_readings: DataFrame, gap_minutes: int = 30,
                     num_buckets: int | None = None) -> DataFrame:
    """Driving sessions per vehicle from GPS readings.

    Readings of a vehicle, ordered by time, form one session until a reading
    comes more than ``gap_minutes`` (strictly) after the previous one. Each
    session: ``vehicle_id, session_start, session_end, reading_count,
    avg_speed``.

    No task needs all readings of a vehicle, or of any hour. Readings are
    range-partitioned on (vehicle, time, id) into ``num_buckets`` buckets
    (default: the shuffle partition count) whose bounds Spark samples from the
    data, so buckets hold similar numbers of rows however the readings are
    skewed (see ``functions.buckets``). Readings are ordered within (vehicle,
    bucket); a small summary per (vehicle, bucket) (first and last time,
    latest session start), ordered per vehicle, then decides whether a
    bucket's first reading continues a session of an earlier bucket, and
    which one.
    """
    gap = gap_minutes * 60 * 1_000_000
    docs = balanced_buckets(
        unique_documents(
            _gps(sensor_readings).where(_vehicle().isNotNull())
            .select("_id", _vehicle().alias("vehicle_id"), "ts", "speed")
        ).withColumn("us", F.unix_micros("ts")),
        "vehicle_id", ["us", "_id"], num_buckets,
    )
    in_bucket = Window.partitionBy("vehicle_id", "bucket").orderBy("us", "_id")
    prev = F.lag("us").over(in_bucket)
    marked = docs.withColumn("first_in_bucket", prev.isNull()).withColumn(
        "inner_start", F.when(prev.isNotNull() & (F.col("us") - prev > F.lit(gap)), F.col("us")))
    summary = marked.groupBy("vehicle_id", "bucket").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.max("inner_start").alias("last_inner_start"),
    )
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("bucket")
    before = by_vehicle.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("last_us").over(by_vehicle)
    summary = summary.withColumn(
        "opens", prev_last.isNull() | (F.col("first_us") - prev_last > F.lit(gap))
    ).withColumn(
        "bucket_last_start",
        F.coalesce("last_inner_start", F.when(F.col("opens"), F.col("first_us"))),
    ).withColumn(
        "carried", F.last("bucket_last_start", ignorenulls=True).over(before)
    ).select("vehicle_id", "bucket", "opens", "carried")
    starts = marked.join(summary, ["vehicle_id", "bucket"]).withColumn(
        "own_start",
        F.when(F.col("first_in_bucket"), F.when(F.col("opens"), F.col("us")))
        .otherwise(F.col("inner_start")),
    )
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = starts.withColumn(
        "session_us", F.coalesce(F.max("own_start").over(running), F.col("carried"))
    )
    return sessions.groupBy("vehicle_id", "session_us").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("reading_count"), F.avg("speed").alias("avg_speed"),
    ).select("vehicle_id", "session_start", "session_end", "reading_count", "avg_speed")


VEHICLE_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (_id) _id, meta.vehicle_id AS vehicle_id, ts, speed FROM sensor_readings
  WHERE meta.sensor_type = 'gps' AND meta.vehicle_id IS NOT NULL
), f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL '30 minutes'
                 THEN 1 ELSE 0 END AS opens
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, _id)
), s AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vehicle_id ORDER BY ts, _id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f
)
SELECT vehicle_id, MIN(ts) AS session_start, MAX(ts) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS reading_count, AVG(speed) AS avg_speed
FROM s GROUP BY vehicle_id, session
"""
