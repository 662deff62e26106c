"""Declared schemas of the fleet tables and telemetry collections.

Relational tables are flat. Telemetry documents keep their nesting: a field a
document lacks reads as NULL, and a measure that is not a number reads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)

VEHICLE = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("manufacturer", StringType()),
        StructField("vehicle_model", StringType()),
        StructField("engine_type", StringType()),
        StructField("last_service_date", DateType()),
    ]
)

DRIVER = StructType(
    [
        StructField("driver_id", LongType()),
        StructField("name", StringType()),
    ]
)

TRIP = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("vehicle_id", StringType()),
        StructField("driver_id", LongType()),
        StructField("start_time", TimestampType()),
        StructField("total_distance", MONEY),
    ]
)

ALERT = StructType(
    [
        StructField("alert_id", LongType()),
        StructField("vehicle_id", StringType()),
        StructField("driver_id", LongType()),
        StructField("alert_type", StringType()),
        StructField("severity_level", StringType()),
        StructField("alert_timestamp", TimestampType()),
    ]
)

MAINTENANCE = StructType(
    [
        StructField("maintenance_id", LongType()),
        StructField("vehicle_id", StringType()),
        StructField("maintenance_type", StringType()),
        StructField("maintenance_date", DateType()),
        StructField("maintenance_cost", MONEY),
    ]
)

SENSOR = StructType(
    [
        StructField("sensor_id", LongType()),
        StructField("vehicle_id", StringType()),
        StructField("sensor_type", StringType()),
        StructField("sensor_value", MONEY),
    ]
)

TRIP_END = StructType([StructField("trip_id", LongType()), StructField("end_time", TimestampType())])

SENSOR_READINGS = StructType(
    [
        StructField("_id", StringType()),
        StructField("ts", TimestampType()),
        StructField(
            "meta",
            StructType(
                [
                    StructField("vehicle_id", StringType()),
                    StructField("sensor_type", StringType()),
                ]
            ),
        ),
        StructField("speed", DoubleType()),
        StructField("fuel_level", DoubleType()),
        StructField("engine_temp", DoubleType()),
        StructField("readings", StructType([StructField("voltage", DoubleType())])),
    ]
)

BEHAVIOR = StructType(
    [
        StructField("_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("meta", StructType([StructField("driver_id", LongType())])),
        StructField("event_type", StringType()),
    ]
)

ENV_READINGS = StructType(
    [
        StructField("_id", StringType()),
        StructField("ts", TimestampType()),
        StructField(
            "readings",
            StructType(
                [
                    StructField("road_condition", StringType()),
                    StructField("temperature", DoubleType()),
                    StructField("humidity", DoubleType()),
                ]
            ),
        ),
    ]
)

FLEET_TABLES = {
    "vehicle": VEHICLE,
    "driver": DRIVER,
    "trip": TRIP,
    "alert": ALERT,
    "maintenance": MAINTENANCE,
    "sensor": SENSOR,
}

TELEMETRY_COLLECTIONS = {
    "sensor_readings": SENSOR_READINGS,
    "behavior": BEHAVIOR,
    "env_readings": ENV_READINGS,
}

ALL_DATASETS = {**FLEET_TABLES, **TELEMETRY_COLLECTIONS}

# Trip ends arrive apart from the fleet database, so they are not among its tables.
STORED_TABLES = {**ALL_DATASETS, "trip_end": TRIP_END}
