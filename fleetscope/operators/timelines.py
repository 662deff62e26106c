"""Reports that look up telemetry by time: what was known at, or recorded during, an event.

Events and documents of a vehicle (or driver) form one time line. It is cut into
balanced buckets (see ``functions.buckets``), a running aggregate answers within
each bucket, and one summary row per bucket carries the answer over its edges. No
event is ever paired with the documents around it, so the work grows with the
number of rows even where one vehicle holds a large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.buckets import balanced_buckets
from fleetscope.functions.documents import unique_documents

ORDER = ["ts", "kind", "event_id"]
# Each measure with its field in a document and the column that tells its time.
MEASURES = {
    "speed": ("speed", "speed_time"),
    "fuel_level": ("fuel_level", "fuel_time"),
    "engine_temp": ("engine_temp", "engine_time"),
    "voltage": ("readings.voltage", "voltage_time"),
}


def _up_to_here(key: str):
    return (Window.partitionBy(key, "bucket").orderBy(*ORDER)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _earlier_buckets(key: str):
    return (Window.partitionBy(key).orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1))


def alert_telemetry_context(alert: DataFrame, sensor_readings: DataFrame,
                            num_buckets: int | None = None) -> DataFrame:
    """Every alert with the last speed, fuel level, engine temperature and voltage
    that its vehicle had reported by then, and when.

    Each measure comes from the newest document that has it (neither NULL nor
    NaN) at or before the alert; equal times are settled by the greater ``_id``.
    The measures may come from different documents. Alerts without a vehicle or
    time have none.
    """
    fields = {name: F.col(field) for name, (field, _) in MEASURES.items()}
    documents = sensor_readings.where(F.col("meta.vehicle_id").isNotNull()).select(
        F.col("meta.vehicle_id").alias("vehicle_id"), "ts", F.lit(0).alias("kind"),
        F.col("_id").alias("event_id"),
        *[F.when(~F.isnan(field), field).alias(name) for name, field in fields.items()],
    ).dropna(how="all", subset=list(MEASURES))
    placed = F.col("vehicle_id").isNotNull() & F.col("alert_timestamp").isNotNull()
    # At equal times alerts (kind 1) follow the documents, which then count.
    alerts = alert.where(placed).select(
        "vehicle_id", F.col("alert_timestamp").alias("ts"), F.lit(1).alias("kind"),
        F.col("alert_id").cast("string").alias("event_id"),
        F.struct(*alert.columns).alias("alert"),
    )
    events = balanced_buckets(documents.unionByName(alerts, allowMissingColumns=True),
                              "vehicle_id", ORDER, num_buckets)
    # The greatest of these is the newest document with the measure.
    reported = {name: F.when(F.col(name).isNotNull(),
                             F.struct("ts", "event_id", F.col(name).alias("value")))
                for name in MEASURES}
    carried = events.groupBy("vehicle_id", "bucket").agg(
        *[F.max(report).alias(name) for name, report in reported.items()]
    ).select("vehicle_id", "bucket",
             *[F.max(name).over(_earlier_buckets("vehicle_id")).alias(f"{name}_before")
               for name in MEASURES])
    found = events.select(
        "vehicle_id", "bucket", "kind", "alert",
        *[F.max(report).over(_up_to_here("vehicle_id")).alias(f"{name}_here")
          for name, report in reported.items()],
    ).where("kind = 1").join(carried, ["vehicle_id", "bucket"])
    context = []
    for name, (_, time) in MEASURES.items():
        newest = F.coalesce(f"{name}_here", f"{name}_before")
        context += [newest["value"].alias(name), newest["ts"].alias(time)]
    return found.select("alert.*", *context).unionByName(alert.where(~placed),
                                                         allowMissingColumns=True)


def _totals_during(trips: DataFrame, documents: DataFrame, key: str, totals: list[str],
                   num_buckets: int | None) -> DataFrame:
    """Per trip, the sums of ``totals`` over the documents of its ``key`` from its start to its end.

    A trip's sum is the running total at its end less the one before its start.
    """
    def edge(time: str, kind: int) -> DataFrame:
        return trips.where(F.col(key).isNotNull() & F.col("minutes").isNotNull()).select(
            key, F.col(time).alias("ts"), F.lit(kind).alias("kind"),
            F.col("trip_id").cast("string").alias("event_id"), "trip_id")

    # At equal times: starts, then documents, then ends, so that both limits are included.
    events = balanced_buckets(
        documents.withColumn("kind", F.lit(1)).withColumnRenamed("_id", "event_id")
        .unionByName(edge("start_time", 0), allowMissingColumns=True)
        .unionByName(edge("end_time", 2), allowMissingColumns=True), key, ORDER, num_buckets)
    carried = events.groupBy(key, "bucket").agg(*[F.sum(t).alias(t) for t in totals]).select(
        key, "bucket", *[F.sum(t).over(_earlier_buckets(key)).alias(f"{t}_before") for t in totals])
    running = events.select(
        key, "bucket", "kind", "trip_id",
        *[F.sum(t).over(_up_to_here(key)).alias(f"{t}_here") for t in totals],
    ).where("kind <> 1").join(carried, [key, "bucket"])

    def signed(column: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == 2, F.col(column))
                                .otherwise(-F.col(column))), F.lit(0))

    return running.groupBy("trip_id").agg(
        *[(signed(f"{t}_here") + signed(f"{t}_before")).alias(t) for t in totals])


def trip_logbook(trip: DataFrame, trip_end: DataFrame, sensor_readings: DataFrame,
                 behavior: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """One line per trip: duration, average speed, and the telemetry recorded on the way.

    ``minutes`` is NULL without an end or when it precedes the start; such trips
    have no documents. ``avg_speed`` is the distance over the time in km/h,
    ``gps_speed`` the mean of the vehicle's GPS speeds (infinite or NaN if they
    hold such values). Events are the driver's. A document counts once, for every
    trip that was under way at its time, limits included.
    """
    span = F.unix_micros("end_time") - F.unix_micros("start_time")
    trips = trip.join(trip_end.select("trip_id", "end_time"), "trip_id", "left").withColumn(
        "minutes", F.when(span >= 0, span / F.lit(60e6)))
    # Decimal sums are exact, so that differences of running totals are as well. What does
    # not fit in one is kept apart, so that it never reaches the mean of another trip.
    speed = F.col("speed")
    exact = speed.try_cast("decimal(24,12)")
    infinite = float("inf")
    large = speed.isNotNull() & exact.isNull() & ~F.isnan(speed) & (F.abs(speed) < infinite)
    gps = unique_documents(
        sensor_readings.where((F.col("meta.sensor_type") == F.lit("gps"))
                              & F.col("meta.vehicle_id").isNotNull())
        .select("_id", F.col("meta.vehicle_id").alias("vehicle_id"), "ts", "speed")
    ).select("_id", "vehicle_id", "ts", F.lit(1).alias("gps_readings"), exact.alias("speed_sum"),
             speed.isNotNull().cast("int").alias("speeds"),
             F.when(large, speed).alias("large_sum"), large.cast("int").alias("large"),
             *[F.coalesce(is_so.cast("int"), F.lit(0)).alias(name) for name, is_so in (
                 ("no_number", F.isnan(speed)), ("above_all", speed == infinite),
                 ("below_all", speed == -infinite))])
    events = unique_documents(
        behavior.where(F.col("meta.driver_id").isNotNull())
        .select("_id", F.col("meta.driver_id").alias("driver_id"), "ts", "event_type")
    ).select("_id", "driver_id", "ts", F.lit(1).alias("events"),
             F.coalesce((F.col("event_type") == F.lit("harsh_braking")).cast("int"), F.lit(0))
             .alias("harsh_braking"))
    on_the_way = _totals_during(trips, gps, "vehicle_id",
                                ["gps_readings", "speed_sum", "speeds", "large_sum", "large",
                                 "no_number", "above_all", "below_all"], num_buckets)
    driving = _totals_during(trips, events, "driver_id", ["events", "harsh_braking"], num_buckets)
    speed_sum = (F.col("speed_sum").cast("double")
                 + F.when(F.col("large") > 0, F.col("large_sum")).otherwise(0.0)
                 + F.when(F.col("above_all") > 0, infinite).otherwise(0.0)
                 + F.when(F.col("below_all") > 0, -infinite).otherwise(0.0)
                 + F.when(F.col("no_number") > 0, float("nan")).otherwise(0.0))
    return trips.join(on_the_way, "trip_id", "left").join(driving, "trip_id", "left").select(
        "trip_id", "vehicle_id", "driver_id", "start_time", "end_time", "total_distance", "minutes",
        F.try_divide(F.col("total_distance").cast("double") * 60, F.col("minutes"))
        .alias("avg_speed"),
        F.coalesce("gps_readings", F.lit(0)).cast("bigint").alias("gps_readings"),
        F.try_divide(speed_sum, F.col("speeds")).alias("gps_speed"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("harsh_braking", F.lit(0)).cast("bigint").alias("harsh_braking"),
    )


TRIP_LOGBOOK_SQL = """
WITH timed AS (
  SELECT t.*, e.end_time, CASE WHEN e.end_time >= t.start_time
         THEN (epoch_us(e.end_time) - epoch_us(t.start_time)) / 6e7 END AS minutes
  FROM trip t LEFT JOIN trip_end e ON e.trip_id = t.trip_id
), gps AS (
  SELECT t.trip_id, COUNT(*) AS n, AVG(r.speed) AS speed
  FROM timed t JOIN (SELECT DISTINCT ON (_id) * FROM sensor_readings) r
    ON r.meta.vehicle_id = t.vehicle_id AND r.ts BETWEEN t.start_time AND t.end_time
  WHERE r.meta.sensor_type = 'gps' GROUP BY t.trip_id
), driving AS (
  SELECT t.trip_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE b.event_type = 'harsh_braking') AS harsh
  FROM timed t JOIN (SELECT DISTINCT ON (_id) * FROM behavior) b
    ON b.meta.driver_id = t.driver_id AND b.ts BETWEEN t.start_time AND t.end_time
  GROUP BY t.trip_id
)
SELECT t.trip_id, t.vehicle_id, t.driver_id, t.start_time, t.end_time, t.total_distance, t.minutes,
       CASE WHEN t.minutes > 0 THEN CAST(t.total_distance AS DOUBLE) * 60 / t.minutes END AS avg_speed,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS gps_readings, g.speed AS gps_speed,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS events, CAST(COALESCE(d.harsh, 0) AS BIGINT) AS harsh_braking
FROM timed t LEFT JOIN gps g ON g.trip_id = t.trip_id LEFT JOIN driving d ON d.trip_id = t.trip_id
"""

ALERT_TELEMETRY_CONTEXT_SQL = """
WITH newest AS (
  SELECT a.alert_id,
         max({'ts': r.ts, 'id': r._id, 'v': r.speed})
           FILTER (WHERE r.speed IS NOT NULL AND NOT isnan(r.speed)) AS s,
         max({'ts': r.ts, 'id': r._id, 'v': r.fuel_level})
           FILTER (WHERE r.fuel_level IS NOT NULL AND NOT isnan(r.fuel_level)) AS f,
         max({'ts': r.ts, 'id': r._id, 'v': r.engine_temp})
           FILTER (WHERE r.engine_temp IS NOT NULL AND NOT isnan(r.engine_temp)) AS e,
         max({'ts': r.ts, 'id': r._id, 'v': r.readings.voltage})
           FILTER (WHERE r.readings.voltage IS NOT NULL AND NOT isnan(r.readings.voltage)) AS b
  FROM alert a JOIN sensor_readings r
    ON r.meta.vehicle_id = a.vehicle_id AND r.ts <= a.alert_timestamp
  GROUP BY a.alert_id
)
SELECT a.*, n.s.v AS speed, n.s.ts AS speed_time, n.f.v AS fuel_level, n.f.ts AS fuel_time,
       n.e.v AS engine_temp, n.e.ts AS engine_time, n.b.v AS voltage, n.b.ts AS voltage_time
FROM alert a LEFT JOIN newest n ON n.alert_id = a.alert_id
"""
