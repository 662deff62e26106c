"""Refresh entry points: run and save whole groups of saved reports.

Saved fleet reports carry role tags, as on the fleet dashboard; a role sees
the reports tagged with it. The telemetry refresh runs every saved telemetry
aggregation plus the dataset overview. Each report is written to its own
folder, replacing the previous result; empty results are written with their
schema so readers always find a table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.time import InstantLike
from fleetscope.operators import fleet, maintenance, safety, telemetry
from fleetscope.plans.tables import FleetData
from fleetscope.session import work_dir
from fleetscope.sources import overview, tables

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"

# Saved fleet reports and the user roles they are tagged for.
ROLE_TAGS = {
    "vehicle_overview": ["fleet_manager"],
    "driver_performance": ["fleet_manager", "safety"],
    "recent_trips": ["fleet_manager"],
    "vehicle_utilization": ["fleet_manager"],
    "vehicles_due_for_service": ["maintenance"],
    "maintenance_records": ["maintenance"],
    "active_alerts": ["maintenance"],
    "sensor_overview": ["maintenance"],
    "alert_statistics": ["safety"],
    "high_risk_drivers": ["safety"],
    "trip_distance_summary": ["safety"],
    "speed_by_vehicle": ["safety"],
}


def _save(spark: SparkSession, df: DataFrame, path: str) -> int:
    # Parquet keeps the schema even when no row is written.
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def _save_all(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], out: str,
              parallelism: int) -> list[tuple[str, int]]:
    """Write every report to ``out/<name>``, ``parallelism`` Spark jobs at a time.

    Reports are independent jobs; submitting several at once lets the
    scheduler fill the cluster while small reports finish. A failing report
    fails the refresh.
    """
    def save(name: str) -> tuple[str, int]:
        return name, _save(spark, reports[name](), f"{out}/{name}")

    if parallelism <= 1 or len(reports) <= 1:
        return [save(name) for name in reports]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(save, list(reports)))


def _fleet_reports(d: FleetData, as_of: InstantLike,
                   risk_threshold: int) -> dict[str, Callable[[], DataFrame]]:
    return {
        "vehicle_overview": lambda: fleet.vehicle_overview(d.vehicle),
        "driver_performance": lambda: fleet.driver_performance(d.driver, d.trip, d.alert),
        "recent_trips": lambda: fleet.recent_trips(d.trip),
        "vehicle_utilization": lambda: fleet.vehicle_utilization(d.vehicle, d.trip),
        "vehicles_due_for_service": lambda: maintenance.vehicles_due_for_service(d.vehicle, as_of),
        "maintenance_records": lambda: maintenance.maintenance_records(d.maintenance, d.vehicle),
        "active_alerts": lambda: maintenance.active_alerts(d.alert, d.vehicle, as_of),
        "sensor_overview": lambda: maintenance.sensor_overview(d.vehicle, d.sensor),
        "alert_statistics": lambda: safety.alert_statistics(d.alert),
        "high_risk_drivers": lambda: safety.high_risk_drivers(d.driver, d.alert, risk_threshold),
        "trip_distance_summary": lambda: fleet.trip_distance_summary(d.trip),
        "speed_by_vehicle": lambda: safety.speed_by_vehicle(d.sensor, d.vehicle),
    }


def reports_for_role(role: str) -> list[str]:
    """Saved fleet reports tagged for ``role`` (case-insensitive).

    No report carries an ``all`` tag, so ``all`` (like an unknown role)
    selects nothing.
    """
    wanted = role.strip().lower()
    return [name for name, tags in ROLE_TAGS.items() if wanted in tags]


def refresh_role_views(spark: SparkSession, location: str, role: str = "all",
                       as_of: InstantLike = DEFAULT_AS_OF, risk_threshold: int = 5,
                       output: str | None = None, parallelism: int = 4) -> DataFrame:
    """Run and save every saved fleet report tagged for ``role``.

    Returns ``query_name, row_count`` with the rows written per report.
    """
    out = output or work_dir(spark, "role-views")
    saved = _fleet_reports(FleetData(spark, location), as_of, risk_threshold)
    chosen = {name: saved[name] for name in reports_for_role(role)}
    rows = _save_all(spark, chosen, out, parallelism)
    return spark.createDataFrame(rows, "query_name string, row_count bigint")


def refresh_all_role_views(spark: SparkSession, location: str,
                           as_of: InstantLike = DEFAULT_AS_OF, risk_threshold: int = 5,
                           output: str | None = None, parallelism: int = 4) -> DataFrame:
    """Run and save the saved fleet reports of every role.

    Returns ``role, query_name, row_count``. A report that several roles see is
    run and saved once and listed under each of them.
    """
    out = output or work_dir(spark, "role-views")
    counts = _save_all(spark, _fleet_reports(FleetData(spark, location), as_of, risk_threshold),
                       out, parallelism)
    rows = [(role, name, count) for name, count in counts for role in ROLE_TAGS[name]]
    return spark.createDataFrame(rows, "role string, query_name string, row_count bigint")


def refresh_telemetry_views(spark: SparkSession, location: str,
                            as_of: InstantLike = DEFAULT_AS_OF,
                            output: str | None = None, parallelism: int = 4) -> DataFrame:
    """Run and save all saved telemetry aggregations and the dataset overview.

    All reports share one ``as_of``. Returns ``query_name, row_count``.
    """
    out = output or work_dir(spark, "telemetry-views")
    d = FleetData(spark, location)
    collections = ["sensor_readings", "behavior", "env_readings"]
    reports: dict[str, Callable[[], DataFrame]] = {
        "hourly_average_speed": lambda: telemetry.hourly_average_speed(d.sensor_readings, as_of),
        "harsh_braking_by_driver": lambda: telemetry.harsh_braking_by_driver(d.behavior, as_of),
        "latest_reading_per_vehicle": lambda: telemetry.latest_reading_per_vehicle(
            d.sensor_readings),
        "battery_status_distribution": lambda: telemetry.battery_status_distribution(
            d.sensor_readings),
        "event_counts_by_driver": lambda: telemetry.event_counts_by_driver(d.behavior, as_of),
        "environmental_conditions": lambda: telemetry.environmental_conditions(
            d.env_readings, as_of),
        "dataset_overview": lambda: overview.dataset_overview(
            spark, {n: tables.table_path(location, n) for n in collections}),
    }
    rows = _save_all(spark, reports, out, parallelism)
    return spark.createDataFrame(rows, "query_name string, row_count bigint")


# The refresh for the default role 'all' runs no report.
ROLE_VIEWS_FOR_ALL_SQL = """
SELECT CAST(NULL AS VARCHAR) AS query_name, CAST(NULL AS BIGINT) AS row_count WHERE false
"""


def _telemetry_view_counts_sql() -> str:
    from fleetscope.operators import telemetry as t

    parts = {
        "hourly_average_speed": t.HOURLY_AVERAGE_SPEED_SQL,
        "harsh_braking_by_driver": t.HARSH_BRAKING_BY_DRIVER_SQL,
        "latest_reading_per_vehicle": t.LATEST_READING_PER_VEHICLE_SQL,
        "battery_status_distribution": t.BATTERY_STATUS_DISTRIBUTION_SQL,
        "event_counts_by_driver": t.EVENT_COUNTS_BY_DRIVER_SQL,
        "environmental_conditions": t.ENVIRONMENTAL_CONDITIONS_SQL,
    }
    selects = [f"SELECT '{name}' AS query_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
               for name, sql in parts.items()]
    selects.append("SELECT 'dataset_overview' AS query_name, CAST(1 AS BIGINT) AS row_count")
    return "\nUNION ALL\n".join(selects)


# Rows written per telemetry view by the refresh with its default instant.
TELEMETRY_VIEW_COUNTS_SQL = _telemetry_view_counts_sql()
