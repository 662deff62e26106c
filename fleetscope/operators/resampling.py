"""Telemetry on a regular grid of hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.documents import unique_documents
from fleetscope.functions.time import (
    DEFAULT_AS_OF,
    MICROS_PER_HOUR,
    InstantLike,
    instant,
    trailing_cutoff,
)

MEASURES = {"speed": "speed", "fuel_level": "fuel_level", "engine_temp": "engine_temp",
            "voltage": "readings.voltage"}


def resampled_telemetry(vehicle: DataFrame, sensor_readings: DataFrame,
                        as_of: InstantLike = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Every vehicle's measures at each full hour of the ``days`` before ``as_of``.

    Returns ``vehicle_id, hour`` and the measures. One that was not taken exactly at the
    hour lies on the straight line between the nearest values before and after it,
    however far away; without both it is null. Values taken at the same moment count
    with their mean. Readings from before 2000 or after ``as_of`` (wrong device clocks)
    and values that are not finite are left out. ``as_of`` is a full hour.

    Only the first and the last value of each hour can be next to a point of the grid,
    and of everything before the grid only the last. A vehicle is therefore reduced to
    one row per hour before its rows are put in order.
    """
    start = F.unix_micros(trailing_cutoff(as_of, days=days))
    hours = days * 24
    values = {name: F.when(F.abs(field) < float("inf"), F.col(field))
              for name, field in MEASURES.items()}
    moments = unique_documents(
        sensor_readings.where(F.col("meta.vehicle_id").isNotNull()
                              & F.col("ts").between(instant("2000-01-01"), instant(as_of)))
        .select("_id", F.col("meta.vehicle_id").alias("vehicle_id"),
                F.unix_micros("ts").alias("us"), *[v.alias(n) for n, v in values.items()])
    ).groupBy("vehicle_id", "us").agg(*[F.avg(n).alias(n) for n in MEASURES])

    def known(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("us", F.col(name).alias("value")))

    ends = moments.groupBy(
        "vehicle_id", F.greatest(F.floor((F.col("us") - start) / MICROS_PER_HOUR), F.lit(-1))
        .cast("int").alias("slot")
    ).agg(*[end(known(n)).alias(f"{n}_{name}") for n in MEASURES
            for name, end in (("first", F.min), ("last", F.max))])
    # The slots before and after the grid hold its outer neighbours.
    grid = vehicle.select("vehicle_id", F.explode(
        F.sequence(F.lit(-1), F.lit(hours))).alias("slot")).join(ends, ["vehicle_id", "slot"], "left")
    in_order = Window.partitionBy("vehicle_id").orderBy("slot")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    now = start + F.col("slot") * F.lit(MICROS_PER_HOUR)

    def at_hour(name: str) -> Column:
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        part = (now - before["us"]) / (after["us"] - before["us"])
        return F.when(after["us"] == now, after["value"]).otherwise(
            before["value"] + (after["value"] - before["value"]) * part)

    return (
        grid.select("vehicle_id", "slot", *[
            near.alias(f"{n}_{name}") for n in MEASURES for name, near in (
                ("before", F.last(f"{n}_last", ignorenulls=True).over(earlier)),
                ("after", F.first(f"{n}_first", ignorenulls=True).over(from_here)))])
        .where(F.col("slot").between(0, hours - 1))
        .select("vehicle_id", F.timestamp_micros(now).alias("hour"),
                *[at_hour(n).alias(n) for n in MEASURES]))


def _resampled_sql(field: str, name: str) -> str:
    return f"""
{name}_values AS (
  SELECT meta.vehicle_id AS vehicle_id, ts, AVG({field}) AS v FROM docs
  WHERE isfinite({field}) GROUP BY ALL
), {name}_at AS (
  SELECT g.vehicle_id, g.hour, CASE WHEN b.ts = a.ts THEN a.v ELSE
         b.v + (a.v - b.v) * (epoch_us(g.hour) - epoch_us(b.ts)) / (epoch_us(a.ts) - epoch_us(b.ts))
         END AS {name}
  FROM grid g ASOF JOIN {name}_values b ON g.vehicle_id = b.vehicle_id AND g.hour >= b.ts
  ASOF JOIN {name}_values a ON g.vehicle_id = a.vehicle_id AND g.hour <= a.ts
)"""


# The same with the nearest values looked up for each point of the grid.
RESAMPLED_TELEMETRY_SQL = f"""
WITH docs AS (
  SELECT DISTINCT ON (_id) * FROM sensor_readings
  WHERE ts BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
), grid AS (
  SELECT vehicle_id, unnest(generate_series(TIMESTAMPTZ '2024-03-25 00:00:00+00',
         TIMESTAMPTZ '2024-03-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour FROM vehicle
), {", ".join(_resampled_sql(field, name) for name, field in MEASURES.items())}
SELECT vehicle_id, hour, speed, fuel_level, engine_temp, voltage
FROM grid LEFT JOIN speed_at USING (vehicle_id, hour) LEFT JOIN fuel_level_at USING (vehicle_id, hour)
LEFT JOIN engine_temp_at USING (vehicle_id, hour) LEFT JOIN voltage_at USING (vehicle_id, hour)
"""
