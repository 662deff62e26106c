"""Approximate distinct counts and quantiles.

These use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx``. Both are built per
task and merged after the shuffle, so their memory is fixed per group however
large or skewed the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetscope.functions.documents import unique_documents
from fleetscope.functions.time import utc_hour

MONEY = DecimalType(10, 2)


def approx_distinct_vehicles_per_hour(sensor_readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact GPS documents and approximate distinct vehicles per UTC hour.

    ``rsd`` is the sketch's relative standard deviation.
    """
    docs = unique_documents(
        sensor_readings.where((F.col("meta.sensor_type") == F.lit("gps"))
                              & F.col("meta.vehicle_id").isNotNull())
        .select("_id", "ts", F.col("meta.vehicle_id").alias("vehicle_id"))
    )
    return docs.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct("vehicle_id", rsd).cast("bigint").alias("approx_vehicles"),
    )


def approx_speed_quantiles_by_vehicle(sensor_readings: DataFrame,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile GPS speed per vehicle.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    docs = unique_documents(
        sensor_readings.where((F.col("meta.sensor_type") == F.lit("gps"))
                              & F.col("meta.vehicle_id").isNotNull()
                              & F.col("speed").isNotNull())
        .select("_id", F.col("meta.vehicle_id").alias("vehicle_id"), "speed")
    )
    out = docs.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("speed", [0.5, 0.95], accuracy).alias("q"),
    )
    return out.select("vehicle_id", "readings", F.col("q")[0].alias("p50_speed"),
                      F.col("q")[1].alias("p95_speed"))


def approx_trip_distance_quantiles(trip: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """One row: how many trips have a distance, and their approximate quartiles and 99th percentile.

    All quantiles are NULL when no trip has a distance.
    """
    d = F.col("total_distance")
    out = trip.agg(
        F.count(d).alias("distances"),
        F.percentile_approx(d, [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"),
    )
    return out.select(
        F.col("distances").cast("bigint").alias("distances"),
        *[F.col("q")[i].cast(MONEY).alias(name)
          for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def approx_distinct_drivers_by_event_type(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact documents and approximate distinct drivers per exact event type."""
    docs = unique_documents(
        behavior.select("_id", "event_type", F.col("meta.driver_id").alias("driver_id"))
    )
    return docs.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("driver_id", rsd).cast("bigint").alias("approx_drivers"),
    )
