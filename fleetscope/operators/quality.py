"""Data-quality jobs: validation, re-sent documents, orphaned records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.documents import CONTENT_FIELDS, unique_documents
from fleetscope.functions.time import InstantLike, instant, trailing_cutoff

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
# Sensor types a reading may carry, and the earliest believable device time.
KNOWN_SENSOR_TYPES = ["gps", "engine", "battery"]
EARLIEST_VALID_TIME = "2000-01-01T00:00:00Z"


def reading_problems(sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """Every reading with ``reasons``: the rules it fails, sorted, possibly empty.

    Rules: ``missing_vehicle`` (no ``meta`` or vehicle id),
    ``unknown_sensor_type`` (not exactly gps, engine or battery),
    ``bad_time`` (before 2000 or more than a day after ``as_of``),
    ``bad_voltage`` (NaN). NULL measures are not errors.
    """
    voltage = F.col("readings.voltage")
    sensor_type = F.col("meta.sensor_type")
    late_limit = trailing_cutoff(as_of, hours=-24)
    rules = [
        F.when(F.col("meta.vehicle_id").isNull(), F.lit("missing_vehicle")),
        F.when(sensor_type.isNull() | ~sensor_type.isin(KNOWN_SENSOR_TYPES),
               F.lit("unknown_sensor_type")),
        F.when((F.col("ts") < instant(EARLIEST_VALID_TIME)) | (F.col("ts") > late_limit),
               F.lit("bad_time")),
        F.when(F.isnan(voltage), F.lit("bad_voltage")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*rules)))
    return sensor_readings.withColumn("reasons", reasons)


def quarantine_invalid_readings(sensor_readings: DataFrame, output: str,
                                as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """Write valid documents to ``output/outcome=clean`` and failing ones, with their
    reasons, to ``output/outcome=quarantined``; return ``_id, reasons`` of the latter.

    Each document is checked and written once. Earlier output is replaced.
    """
    # One row per _id, written as read (a distinct would rewrite -0.0 as 0.0).
    checked = reading_problems(sensor_readings.dropDuplicates(["_id"]), as_of).withColumn(
        "outcome", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
    checked.write.mode("overwrite").partitionBy("outcome").parquet(output)
    written = sensor_readings.sparkSession.read.schema(checked.schema).parquet(output)
    return written.where("outcome = 'quarantined'").select("_id", "reasons")


def invalid_readings(sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """``_id, reasons`` of the documents that fail a rule, without writing."""
    checked = reading_problems(unique_documents(sensor_readings), as_of)
    return checked.where(F.size("reasons") > 0).select("_id", "reasons")


def _content_columns(df: DataFrame) -> list[str]:
    return [c for c in CONTENT_FIELDS if c in df.columns]


def collapse_resent_readings(sensor_readings: DataFrame) -> DataFrame:
    """One document per distinct content, the one with the smallest ``_id``.

    Content is every field but ``_id``; grouping treats NULL as NULL and NaN
    as NaN. Grouping on the content (which includes the time) spreads the
    work evenly and is partially aggregated per task. The kept row is taken
    whole with ``min_by``, so its values are exactly as stored.
    """
    content = _content_columns(sensor_readings)
    columns = sensor_readings.columns
    kept = sensor_readings.groupBy(*content).agg(
        F.min_by(F.struct(*columns), F.col("_id")).alias("_row")
    )
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def resent_readings_report(sensor_readings: DataFrame) -> DataFrame:
    """Per vehicle: documents, distinct contents, and re-sends (their difference).

    Every ``_id`` has exactly one content, so counting distinct ids per
    content and then summing per vehicle gives both figures from one pass.
    """
    content = _content_columns(sensor_readings)
    per_content = sensor_readings.groupBy(*content).agg(F.count_distinct("_id").alias("ids"))
    return (
        per_content.groupBy(F.col("meta.vehicle_id").alias("vehicle_id"))
        .agg(F.sum("ids").alias("documents"), F.count(F.lit(1)).alias("contents"))
        .select(
            "vehicle_id",
            F.col("documents").cast("bigint").alias("documents"),
            F.col("contents").cast("bigint").alias("contents"),
            (F.col("documents") - F.col("contents")).cast("bigint").alias("resent"),
        )
    )


def orphan_records_report(vehicle: DataFrame, driver: DataFrame, trip: DataFrame,
                          alert: DataFrame, maintenance: DataFrame,
                          sensor: DataFrame) -> DataFrame:
    """Fleet records pointing to a vehicle or driver that does not exist.

    ``unknown_vehicle``: a NULL vehicle id or one matching no vehicle exactly.
    ``unknown_driver``: a non-NULL driver id absent from ``driver``. Each
    check is an anti-join against the parent's key column.
    """
    vehicles = vehicle.select("vehicle_id")
    drivers = driver.select("driver_id")
    parts = []
    for name, df, id_col in [("trip", trip, "trip_id"), ("alert", alert, "alert_id"),
                             ("maintenance", maintenance, "maintenance_id"),
                             ("sensor", sensor, "sensor_id")]:
        orphans = df.select(id_col, "vehicle_id").join(vehicles, "vehicle_id", "left_anti")
        parts.append(orphans.select(
            F.lit(name).alias("source_table"), F.col(id_col).cast("bigint").alias("record_id"),
            F.lit("unknown_vehicle").alias("reason"), F.col("vehicle_id").alias("ref_value"),
        ))
    for name, df, id_col in [("trip", trip, "trip_id"), ("alert", alert, "alert_id")]:
        orphans = (df.where(F.col("driver_id").isNotNull()).select(id_col, "driver_id")
                   .join(drivers, "driver_id", "left_anti"))
        parts.append(orphans.select(
            F.lit(name).alias("source_table"), F.col(id_col).cast("bigint").alias("record_id"),
            F.lit("unknown_driver").alias("reason"),
            F.col("driver_id").cast("string").alias("ref_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_RECORDS_REPORT_SQL = """
SELECT 'trip' AS source_table, trip_id AS record_id, 'unknown_vehicle' AS reason, vehicle_id AS ref_value
FROM trip WHERE vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM vehicle)
UNION ALL
SELECT 'alert', alert_id, 'unknown_vehicle', vehicle_id
FROM alert WHERE vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM vehicle)
UNION ALL
SELECT 'maintenance', maintenance_id, 'unknown_vehicle', vehicle_id
FROM maintenance WHERE vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM vehicle)
UNION ALL
SELECT 'sensor', sensor_id, 'unknown_vehicle', vehicle_id
FROM sensor WHERE vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM vehicle)
UNION ALL
SELECT 'trip', trip_id, 'unknown_driver', CAST(driver_id AS VARCHAR)
FROM trip WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM driver)
UNION ALL
SELECT 'alert', alert_id, 'unknown_driver', CAST(driver_id AS VARCHAR)
FROM alert WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM driver)
"""

RESENT_READINGS_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (_id) * FROM sensor_readings),
c AS (
  SELECT meta.vehicle_id AS vehicle_id, COUNT(*) AS ids
  FROM u GROUP BY ts, meta, speed, fuel_level, engine_temp, readings
)
SELECT vehicle_id, CAST(SUM(ids) AS BIGINT) AS documents, CAST(COUNT(*) AS BIGINT) AS contents,
       CAST(SUM(ids) - COUNT(*) AS BIGINT) AS resent
FROM c GROUP BY vehicle_id
"""

INVALID_READINGS_SQL = """
WITH u AS (SELECT DISTINCT ON (_id) * FROM sensor_readings),
r AS (
  SELECT _id, list_sort(list_distinct([
    CASE WHEN meta.vehicle_id IS NULL THEN 'missing_vehicle' END,
    CASE WHEN meta.sensor_type IS NULL OR meta.sensor_type NOT IN ('gps', 'engine', 'battery')
         THEN 'unknown_sensor_type' END,
    CASE WHEN ts < TIMESTAMPTZ '2000-01-01 00:00:00+00'
           OR ts > TIMESTAMPTZ '2024-04-02 00:00:00+00' THEN 'bad_time' END,
    CASE WHEN isnan(readings.voltage) THEN 'bad_voltage' END
  ])) AS reasons
  FROM u
)
SELECT _id, reasons FROM r WHERE len(reasons) > 0
"""



# One document per distinct content, keeping the smallest id.
COLLAPSED_READINGS_SQL = """
SELECT MIN(_id) AS _id, ts, meta, speed, fuel_level, engine_temp, readings
FROM sensor_readings
GROUP BY ts, meta, speed, fuel_level, engine_temp, readings
"""
