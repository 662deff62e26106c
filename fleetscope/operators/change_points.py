"""When the level of a measurement changed for good."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.buckets import BUCKET, balanced_buckets
from fleetscope.functions.documents import unique_documents
from fleetscope.functions.time import DEFAULT_AS_OF, InstantLike, instant


def voltage_change_points(sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                          drop: float = 0.5, min_readings: int = 3,
                          num_buckets: int | None = None) -> DataFrame:
    """The vehicles whose battery voltage fell by at least ``drop`` volts and stayed there.

    A vehicle's readings, in order of time, are split in two where the cumulative sum of
    the voltages lies highest above a straight line: the split that best tells two
    levels apart. It counts if both parts have ``min_readings`` or more and their means
    lie far enough apart; of equally good splits the earliest counts. Returns
    ``vehicle_id, changed_at`` (first reading after the split), ``voltage_before,
    voltage_after, readings_before, readings_after``.

    Readings without a finite voltage, or from before 2000 or after ``as_of`` (wrong
    device clocks), are left out. Voltages count in whole hundredths, so sums are exact.

    Cumulative sums run inside balanced buckets of (vehicle, time), and each bucket
    starts from the totals of those before it: no task needs all readings of a vehicle.
    """
    docs = unique_documents(
        sensor_readings.where(
            (F.col("meta.sensor_type") == "battery") & F.col("meta.vehicle_id").isNotNull()
            # Beyond this no voltage is real, and sums would overflow.
            & (F.abs("readings.voltage") < 1e6)
            & F.col("ts").between(instant("2000-01-01"), instant(as_of)))
        .select("_id", F.col("meta.vehicle_id").alias("vehicle_id"), "ts",
                F.round(F.col("readings.voltage") * 100).cast("long").alias("level")))
    rows = balanced_buckets(docs, "vehicle_id", ["ts", "_id"], num_buckets)
    earlier = Window.partitionBy("vehicle_id").orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("vehicle_id")
    zero = F.lit(0).cast("long")
    buckets = rows.groupBy("vehicle_id", BUCKET).agg(
        F.count("*").alias("n"), F.sum("level").alias("total")
    ).select("vehicle_id", BUCKET,
             F.coalesce(F.sum("n").over(earlier), zero).alias("n_carried"),
             F.coalesce(F.sum("total").over(earlier), zero).alias("carried"),
             F.sum("n").over(whole).alias("n"), F.sum("total").over(whole).alias("total"))
    before = Window.partitionBy("vehicle_id", BUCKET).orderBy("ts", "_id").rowsBetween(
        Window.unboundedPreceding, -1)
    k, below = F.col("k"), F.col("below")
    n, total = F.col("n"), F.col("total")

    def exact(column):
        return column.cast("decimal(19,0)")

    # Splits just before a row: k readings lie before it, and their levels sum up to below.
    splits = (
        rows.join(buckets, ["vehicle_id", BUCKET])
        .withColumn("k", F.col("n_carried") + F.count("*").over(before))
        .withColumn("below", F.col("carried") + F.coalesce(F.sum("level").over(before), zero))
        .where((k >= min_readings) & (n - k >= min_readings))
        .withColumn("height", exact(n) * exact(below) - exact(k) * exact(total)))
    best = splits.groupBy("vehicle_id").agg(F.max_by(
        F.struct("ts", "k", "below", "n", "total", "height"), F.struct("height", -k)).alias("best"))
    least = F.lit(Decimal(str(drop)) * 100)
    return (
        best.select("vehicle_id", "best.*")
        .where(F.col("height") >= exact(k) * (n - k).cast("decimal(12,0)") * least)
        .select("vehicle_id", F.col("ts").alias("changed_at"),
                (below / k / 100).alias("voltage_before"),
                ((total - below) / (n - k) / 100).alias("voltage_after"),
                k.alias("readings_before"), (n - k).alias("readings_after")))


# The same by trying every split of every vehicle.
VOLTAGE_CHANGE_POINTS_SQL = """
WITH r AS (
  SELECT meta.vehicle_id AS vehicle_id, ts, CAST(round(readings.voltage * 100) AS BIGINT) AS v,
         row_number() OVER (PARTITION BY meta.vehicle_id ORDER BY ts, _id) AS i
  FROM (SELECT DISTINCT ON (_id) * FROM sensor_readings)
  WHERE meta.sensor_type = 'battery' AND meta.vehicle_id IS NOT NULL
    AND isfinite(readings.voltage)
    AND ts BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
), split AS (
  SELECT a.vehicle_id, a.ts AS changed_at, COUNT(*) FILTER (WHERE b.i < a.i) AS k,
         COUNT(*) FILTER (WHERE b.i >= a.i) AS m, SUM(b.v) FILTER (WHERE b.i < a.i) AS below,
         SUM(b.v) FILTER (WHERE b.i >= a.i) AS above
  FROM r a JOIN r b USING (vehicle_id) GROUP BY a.vehicle_id, a.i, a.ts
)
SELECT vehicle_id, changed_at, below / k / 100 AS voltage_before, above / m / 100 AS voltage_after,
       k AS readings_before, m AS readings_after
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY m * below - k * above DESC, k) AS n
      FROM split WHERE k >= 3 AND m >= 3)
WHERE n = 1 AND m * below - k * above >= 50 * k * m
"""
