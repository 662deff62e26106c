"""How long vehicles run between services, counting intervals that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import DEFAULT_AS_OF, InstantLike, parse_instant

#: How far above a half a share may lie and still count as a half: room for rounding.
ROOM = 1e-9


def interval_survival(intervals: DataFrame) -> DataFrame:
    """``days, share``: the share of service intervals that last longer than ``days``.

    Takes ``days`` and ``closed`` of each interval and returns the lengths that occur.
    An open interval counts as long as it has lasted so far (the Kaplan-Meier
    estimate), where leaving it out would make intervals look too short.
    """
    # One row per length in days: at most as many as the calendar since the first service.
    lengths = intervals.groupBy("days").agg(
        F.count_if("closed").alias("ended"), F.count("*").alias("n"))
    longest_first = Window.orderBy(F.desc("days"))
    survived = 1 - F.col("ended") / F.sum("n").over(longest_first)
    return lengths.withColumn("survived", survived).select(
        "days", F.product("survived").over(Window.orderBy("days")).alias("share"))


def time_to_next_service(vehicle: DataFrame, maintenance: DataFrame,
                         as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """``vehicle_id, last_service, days_since, expected_days`` of vehicles with any service.

    ``expected_days`` is the least whole number of days, from one on, by which half of
    the intervals that lasted as long as the vehicle's are over. It is null if the
    history is too short to tell. Services on the same day count once, those after
    ``as_of`` or of unknown vehicles not at all.
    """
    today = F.lit(parse_instant(as_of).date())
    services = (
        maintenance.where(F.col("maintenance_date") <= today)
        .select("vehicle_id", "maintenance_date").distinct()
        .join(vehicle.select("vehicle_id").distinct(), "vehicle_id", "left_semi"))
    # A vehicle has at most one row per day.
    following = F.lead("maintenance_date").over(
        Window.partitionBy("vehicle_id").orderBy("maintenance_date"))
    intervals = services.withColumn("next", following).select(
        "vehicle_id", F.col("maintenance_date").alias("last_service"),
        F.col("next").isNotNull().alias("closed"),
        F.date_diff(F.coalesce("next", today), "maintenance_date").alias("days"))
    curve = interval_survival(intervals)
    # Shares only fall, so the first length with half of a share is the next one in their order.
    reached = curve.select("share", F.col("days").alias("reached"), F.lit(None).cast("int").alias(
        "days")).unionByName(curve.select((F.col("share") * (0.5 + ROOM)).alias("share"), "days",
                                          F.lit(None).cast("int").alias("reached")))
    from_here = Window.orderBy(F.desc("share"), F.col("reached").isNotNull()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    halved = reached.withColumn("reached", F.min("reached").over(from_here)).where(
        "days IS NOT NULL")
    return intervals.where("NOT closed").join(halved, "days", "left").select(
        "vehicle_id", "last_service", F.col("days").alias("days_since"),
        (F.col("reached") - F.col("days")).alias("expected_days"))


# The same by looking at every day after each vehicle's last service.
TIME_TO_NEXT_SERVICE_SQL = """
WITH s AS (
  SELECT DISTINCT vehicle_id, maintenance_date AS day FROM maintenance
  WHERE maintenance_date <= DATE '2024-04-01' AND vehicle_id IN (SELECT vehicle_id FROM vehicle)
), i AS (
  SELECT vehicle_id, day, lead(day) OVER w IS NOT NULL AS closed,
         CAST(coalesce(lead(day) OVER w, DATE '2024-04-01') - day AS INTEGER) AS days
  FROM s WINDOW w AS (PARTITION BY vehicle_id ORDER BY day)
), d AS (SELECT CAST(unnest(range(0, (SELECT max(days) FROM i) + 1)) AS INTEGER) AS t),
left_over AS (
  SELECT t, 1 - COUNT(*) FILTER (WHERE closed AND days = t) / COUNT(*) AS part
  FROM d JOIN i ON days >= t GROUP BY t
), curve AS (
  SELECT a.t, product(b.part) AS share FROM left_over a JOIN left_over b ON b.t BETWEEN 1 AND a.t
  GROUP BY a.t UNION ALL SELECT 0, 1.0
)
SELECT vehicle_id, day AS last_service, days AS days_since,
       (SELECT CAST(min(c.t) - i.days AS INTEGER) FROM curve c, curve own
        WHERE own.t = i.days AND c.t > i.days AND c.share <= own.share * (0.5 + 1e-9)) AS expected_days
FROM i WHERE NOT closed
"""
