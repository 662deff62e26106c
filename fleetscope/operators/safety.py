"""Safety reports: alert statistics, risky drivers, speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetscope.functions.documents import unique_documents
from fleetscope.functions.numeric import exact_mean, exact_percent
from fleetscope.functions.time import InstantLike, trailing_cutoff, utc_date, utc_hour
from fleetscope.operators import sqltext
from fleetscope.operators.fleet import driver_performance
from fleetscope.operators.reshape import category_shares, pivot_mean, stacked_totals

TOTAL = DecimalType(20, 2)
MONEY = DecimalType(10, 2)
DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
# The severity the risk rules count, and the three a severity matrix shows.
HIGH = "High"
SEVERITIES = ["High", "Medium", "Low"]


def _alert_counts(alert: DataFrame) -> DataFrame:
    return alert.groupBy("alert_type", "severity_level").agg(F.count(F.lit(1)).alias("count"))


def alert_statistics(alert: DataFrame) -> DataFrame:
    """Alerts per exact (type, severity) with their percentage of all alerts.

    The percentage is ``count * 100 / total`` in exact decimals, rounded half
    away from zero, so the column need not add up to 100. The total is a
    window over the grouped rows (one per category pair), not a second scan.
    """
    counts = _alert_counts(alert)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "alert_type", "severity_level",
        F.col("count").cast("bigint").alias("count"),
        exact_percent(F.col("count"), total).alias("percentage"),
    ).orderBy(F.desc("count"), F.asc("alert_type"), F.asc("severity_level"))


ALERT_STATISTICS_SQL = f"""
SELECT alert_type, severity_level, CAST(COUNT(*) AS BIGINT) AS count,
       {sqltext.exact_percent('COUNT(*)', '(SELECT COUNT(*) FROM alert)')} AS percentage
FROM alert GROUP BY alert_type, severity_level
ORDER BY count DESC, alert_type NULLS FIRST, severity_level NULLS FIRST
"""


def alert_type_shares(alert: DataFrame) -> DataFrame:
    """Share of alerts per alert type, severities merged, as a pie shows."""
    shares = category_shares(_alert_counts(alert), "alert_type", "count")
    return shares.select("alert_type", F.col("value").cast("bigint").alias("value"), "share")


ALERT_TYPE_SHARES_SQL = """
SELECT alert_type, CAST(COUNT(*) AS BIGINT) AS value,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM alert WHERE alert_type IS NOT NULL GROUP BY alert_type
"""


def alert_severity_matrix(alert: DataFrame) -> DataFrame:
    """Alert counts with types as rows and High, Medium, Low as columns.

    Each cell is the mean of the (single) count in it, as a heat map of the
    alert statistics shows it; NULL where a type has no alert of a severity.
    Other severity spellings are ignored.
    """
    matrix = pivot_mean(_alert_counts(alert), "alert_type", "severity_level", "count", SEVERITIES)
    return matrix.select("alert_type", *[F.col(s).cast("double").alias(s) for s in SEVERITIES])


ALERT_SEVERITY_MATRIX_SQL = """
SELECT alert_type,
       CAST(NULLIF(COUNT(*) FILTER (WHERE severity_level = 'High'), 0) AS DOUBLE) AS High,
       CAST(NULLIF(COUNT(*) FILTER (WHERE severity_level = 'Medium'), 0) AS DOUBLE) AS Medium,
       CAST(NULLIF(COUNT(*) FILTER (WHERE severity_level = 'Low'), 0) AS DOUBLE) AS Low
FROM alert WHERE alert_type IS NOT NULL AND severity_level IN ('High', 'Medium', 'Low')
GROUP BY alert_type
"""


def high_risk_drivers(driver: DataFrame, alert: DataFrame, risk_threshold: int = 5) -> DataFrame:
    """Drivers with more than ``t`` High alerts or more than ``2t`` alerts in all.

    Only the exact text ``High`` counts as high. Both counts come from one
    aggregation, filtered on their aliases. ``t`` must be at least 0, so a
    driver without alerts never qualifies and an inner join suffices.
    """
    if risk_threshold < 0:
        raise ValueError("risk_threshold must be >= 0")
    t = int(risk_threshold)
    per_driver = (
        alert.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count_if(F.col("severity_level") == F.lit(HIGH)).alias("high_alert_count"),
            F.count(F.lit(1)).alias("total_alerts"),
        )
        .where((F.col("high_alert_count") > F.lit(t)) | (F.col("total_alerts") > F.lit(2 * t)))
    )
    return (
        driver.select("driver_id", "name")
        .join(per_driver, "driver_id", "inner")
        .select(
            "driver_id", "name",
            F.col("high_alert_count").cast("bigint").alias("high_alert_count"),
            F.col("total_alerts").cast("bigint").alias("total_alerts"),
        )
        .orderBy(F.desc("high_alert_count"), F.asc("driver_id"))
    )


def speed_by_vehicle(sensor: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Exact mean (two places) and maximum speed-transmitter value per vehicle.

    Only the exact type ``speed transmitter`` counts. NULL means (all values
    NULL) sort first, as a relational database sorts them descending.
    """
    per_vehicle = (
        sensor.where(F.col("sensor_type") == F.lit("speed transmitter"))
        .groupBy("vehicle_id")
        .agg(exact_mean("sensor_value").alias("avg_speed"),
             F.max("sensor_value").cast(MONEY).alias("max_speed"))
    )
    return (
        per_vehicle.join(vehicle.select("vehicle_id", "manufacturer", "vehicle_model"),
                         "vehicle_id", "inner")
        .select("vehicle_id", "manufacturer", "vehicle_model", "avg_speed", "max_speed")
        .orderBy(F.desc_nulls_first("avg_speed"), F.asc("vehicle_id"))
    )


def driver_alert_rate(driver: DataFrame, trip: DataFrame, alert: DataFrame) -> DataFrame:
    """Alerts per 100 km driven for every driver, from true counts.

    The rate is NULL when the driver's total distance is not positive.
    """
    trips = (
        trip.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_distance").alias("km"))
    )
    alerts = (
        alert.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    km = F.coalesce(F.col("km"), F.lit(0)).cast(TOTAL)
    n_alerts = F.coalesce(F.col("alerts"), F.lit(0))
    return (
        driver.select("driver_id", "name")
        .join(trips, "driver_id", "left")
        .join(alerts, "driver_id", "left")
        .select(
            "driver_id", "name",
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            km.alias("total_km"),
            n_alerts.cast("bigint").alias("alerts"),
            F.when(km > 0, (n_alerts * 100).cast("double") / km.cast("double"))
            .alias("alerts_per_100km"),
        )
    )


DRIVER_ALERT_RATE_SQL = """
WITH t AS (SELECT driver_id, COUNT(*) AS trips, SUM(total_distance) AS km FROM trip GROUP BY 1),
     a AS (SELECT driver_id, COUNT(*) AS alerts FROM alert GROUP BY 1)
SELECT d.driver_id, d.name, CAST(COALESCE(t.trips, 0) AS BIGINT) AS trips,
       CAST(COALESCE(t.km, 0) AS DECIMAL(20,2)) AS total_km,
       CAST(COALESCE(a.alerts, 0) AS BIGINT) AS alerts,
       CASE WHEN COALESCE(t.km, 0) > 0
            THEN CAST(COALESCE(a.alerts, 0) * 100 AS DOUBLE) / CAST(t.km AS DOUBLE) END AS alerts_per_100km
FROM driver d LEFT JOIN t ON t.driver_id = d.driver_id LEFT JOIN a ON a.driver_id = d.driver_id
"""


def driver_safety_profile(driver: DataFrame, alert: DataFrame, behavior: DataFrame,
                          as_of: InstantLike = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per driver: alert counts from fleet records, recent event counts from telemetry.

    Driving events are those at or after ``as_of`` minus ``days``, each
    document once. Only the exact texts ``harsh_braking`` and ``speeding``
    count in their columns; every event counts in ``events``.
    """
    alerts = (
        alert.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count_if(F.col("severity_level") == F.lit(HIGH)).alias("high_alerts"),
            F.count(F.lit(1)).alias("total_alerts"),
        )
    )
    recent = unique_documents(
        behavior.where((F.col("ts") >= trailing_cutoff(as_of, days=days))
                       & F.col("meta.driver_id").isNotNull())
        .select("_id", F.col("meta.driver_id").alias("driver_id"), "event_type")
    )
    events = recent.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == F.lit("harsh_braking")).alias("harsh_braking"),
        F.count_if(F.col("event_type") == F.lit("speeding")).alias("speeding"),
    )
    zero = F.lit(0)
    return (
        driver.select("driver_id", "name")
        .join(alerts, "driver_id", "left")
        .join(events, "driver_id", "left")
        .select(
            "driver_id", "name",
            *[F.coalesce(c, zero).cast("bigint").alias(c)
              for c in ["high_alerts", "total_alerts", "events", "harsh_braking", "speeding"]],
        )
    )


DRIVER_SAFETY_PROFILE_SQL = f"""
WITH a AS (
  SELECT driver_id, COUNT(*) FILTER (WHERE severity_level = 'High') AS high_alerts,
         COUNT(*) AS total_alerts FROM alert GROUP BY 1
), e AS (
  SELECT meta.driver_id AS driver_id, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE event_type = 'harsh_braking') AS harsh_braking,
         COUNT(*) FILTER (WHERE event_type = 'speeding') AS speeding
  FROM {sqltext.unique('behavior')} WHERE ts >= {sqltext.cutoff(days=30)} GROUP BY 1
)
SELECT d.driver_id, d.name,
       CAST(COALESCE(a.high_alerts, 0) AS BIGINT) AS high_alerts,
       CAST(COALESCE(a.total_alerts, 0) AS BIGINT) AS total_alerts,
       CAST(COALESCE(e.events, 0) AS BIGINT) AS events,
       CAST(COALESCE(e.harsh_braking, 0) AS BIGINT) AS harsh_braking,
       CAST(COALESCE(e.speeding, 0) AS BIGINT) AS speeding
FROM driver d LEFT JOIN a ON a.driver_id = d.driver_id LEFT JOIN e ON e.driver_id = d.driver_id
"""


def alert_trend_daily(alert: DataFrame) -> DataFrame:
    """Alerts and distinct affected vehicles per UTC day and exact severity."""
    return (
        alert.where(F.col("alert_timestamp").isNotNull())
        .groupBy(utc_date("alert_timestamp").alias("day"), "severity_level")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("alerts"),
            F.count_distinct("vehicle_id").cast("bigint").alias("vehicles"),
        )
    )


ALERT_TREND_DAILY_SQL = f"""
SELECT {sqltext.utc_date('alert_timestamp')} AS day, severity_level,
       CAST(COUNT(*) AS BIGINT) AS alerts, CAST(COUNT(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM alert WHERE alert_timestamp IS NOT NULL GROUP BY 1, 2
"""


def alerts_by_driver_name(driver: DataFrame, trip: DataFrame, alert: DataFrame) -> DataFrame:
    """Alert totals per exact driver name, stacking namesakes, as a bar chart does.

    The alert counts are those of ``driver_performance``, dashboard inflation
    included. Names compare as exact code points; NULL names form one group.
    """
    perf = driver_performance(driver, trip, alert, fanout=True)
    totals = stacked_totals(perf, "name", "alert_count")
    return totals.select("name", F.col("value").cast("bigint").alias("value"))


ALERTS_BY_DRIVER_NAME_SQL = """
SELECT name, CAST(SUM(alert_count) AS BIGINT) AS value FROM (
  SELECT d.driver_id, d.name, COUNT(a.alert_id) AS alert_count
  FROM driver d
  LEFT JOIN trip t ON d.driver_id = t.driver_id
  LEFT JOIN alert a ON d.driver_id = a.driver_id
  GROUP BY d.driver_id, d.name
) GROUP BY name
"""


def braking_alert_correlation(behavior: DataFrame, alert: DataFrame) -> DataFrame:
    """Per driver and UTC hour: harsh-braking events and collision-warning alerts.

    One row per (driver_id, hour) with at least one of either; the other
    count is 0. Only the exact texts ``harsh_braking`` and
    ``collision_warning`` count; events count each document once; rows
    without a driver or a time are left out. Both sides are reduced to
    counts per (driver, hour) before a full outer join, so no event is ever
    paired with an alert.
    """
    events = unique_documents(
        behavior.where((F.col("event_type") == F.lit("harsh_braking"))
                       & F.col("meta.driver_id").isNotNull() & F.col("ts").isNotNull())
        .select("_id", F.col("meta.driver_id").alias("driver_id"), "ts")
    ).groupBy("driver_id", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("harsh_braking_events"))
    alerts = (
        alert.where((F.col("alert_type") == F.lit("collision_warning"))
                    & F.col("driver_id").isNotNull() & F.col("alert_timestamp").isNotNull())
        .groupBy("driver_id", utc_hour("alert_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("collision_alerts"))
    )
    return events.join(alerts, ["driver_id", "hour"], "full").select(
        "driver_id", "hour",
        F.coalesce("harsh_braking_events", F.lit(0)).cast("bigint").alias("harsh_braking_events"),
        F.coalesce("collision_alerts", F.lit(0)).cast("bigint").alias("collision_alerts"),
    )


BRAKING_ALERT_CORRELATION_SQL = f"""
WITH e AS (
  SELECT meta.driver_id AS driver_id, {sqltext.utc_hour('ts')} AS hour, COUNT(*) AS n
  FROM {sqltext.unique('behavior')}
  WHERE event_type = 'harsh_braking' AND meta.driver_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
), a AS (
  SELECT driver_id, {sqltext.utc_hour('alert_timestamp')} AS hour, COUNT(*) AS n
  FROM alert
  WHERE alert_type = 'collision_warning' AND driver_id IS NOT NULL AND alert_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT COALESCE(e.driver_id, a.driver_id) AS driver_id, COALESCE(e.hour, a.hour) AS hour,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS harsh_braking_events,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS collision_alerts
FROM e FULL OUTER JOIN a ON e.driver_id = a.driver_id AND e.hour = a.hour
"""
