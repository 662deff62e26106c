"""One job per report: ``job(spark, location, **parameters) -> DataFrame``.

``DEFAULT_AS_OF`` is the reporting instant of the delivered extracts
(2024-04-01 00:00 UTC); pass ``as_of="now"`` to report against the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schemas
from fleetscope.functions.time import InstantLike
from fleetscope.operators import (
    approx,
    change_points,
    fleet,
    graph,
    maintenance,
    quality,
    resampling,
    reshape,
    safety,
    service_intervals,
    similar_names,
    stored,
    telemetry,
    timelines,
)
from fleetscope.plans.tables import FleetData

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"


# Fleet management -----------------------------------------------------------

def vehicle_overview(spark: SparkSession, location: str) -> DataFrame:
    """Every vehicle, longest since service first (NULL dates last, then id)."""
    return fleet.vehicle_overview(FleetData(spark, location).vehicle)


def driver_performance(spark: SparkSession, location: str) -> DataFrame:
    """Trip and alert counts for every driver, most alerts first."""
    d = FleetData(spark, location)
    return fleet.driver_performance(d.driver, d.trip, d.alert, fanout=True)


def driver_performance_exact(spark: SparkSession, location: str) -> DataFrame:
    """True trip and alert counts per driver, most alerts first."""
    d = FleetData(spark, location)
    return fleet.driver_performance_exact(d.driver, d.trip, d.alert)


def recent_trips(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """The ``n`` latest trips as a relational database orders them."""
    return fleet.recent_trips(FleetData(spark, location).trip, n)


def vehicle_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Trips and distance per vehicle, idle vehicles with zeros, busiest first."""
    d = FleetData(spark, location)
    return fleet.vehicle_utilization(d.vehicle, d.trip)


def daily_fleet_activity(spark: SparkSession, location: str) -> DataFrame:
    """Trips, active vehicles, active drivers and distance per UTC day."""
    return fleet.daily_fleet_activity(FleetData(spark, location).trip)


def trip_distance_by_manufacturer(spark: SparkSession, location: str) -> DataFrame:
    """Trip count, total, exact mean and longest distance per manufacturer."""
    d = FleetData(spark, location)
    return fleet.trip_distance_by_manufacturer(d.trip, d.vehicle)


def trip_distance_summary(spark: SparkSession, location: str) -> DataFrame:
    """One row: all trips, total, exact mean and longest distance."""
    return fleet.trip_distance_summary(FleetData(spark, location).trip)


def driver_vehicle_groups(spark: SparkSession, location: str) -> DataFrame:
    """One row per driver and vehicle: ``node_type, node_id, component``."""
    return graph.driver_vehicle_groups(FleetData(spark, location).trip)


# Maintenance ----------------------------------------------------------------

def vehicles_due_for_service(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                             months: int = 2) -> DataFrame:
    """Vehicles last serviced strictly before ``as_of`` minus ``months``."""
    return maintenance.vehicles_due_for_service(FleetData(spark, location).vehicle, as_of, months)


def maintenance_records(spark: SparkSession, location: str) -> DataFrame:
    """Whole service history of known vehicles, newest first."""
    d = FleetData(spark, location)
    return maintenance.maintenance_records(d.maintenance, d.vehicle)


def active_alerts(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                  hours: int = 48) -> DataFrame:
    """Alerts at or after ``as_of`` minus ``hours`` for known vehicles, newest first."""
    d = FleetData(spark, location)
    return maintenance.active_alerts(d.alert, d.vehicle, as_of, hours)


def sensor_overview(spark: SparkSession, location: str) -> DataFrame:
    """Installed sensors per known vehicle and exact sensor type."""
    d = FleetData(spark, location)
    return maintenance.sensor_overview(d.vehicle, d.sensor)


def vehicle_sensor_totals(spark: SparkSession, location: str) -> DataFrame:
    """Total sensors per known vehicle over all types, as stacked bars show."""
    d = FleetData(spark, location)
    return maintenance.vehicle_sensor_totals(d.vehicle, d.sensor)


def maintenance_cost_by_vehicle(spark: SparkSession, location: str) -> DataFrame:
    """Service count, total cost and latest service date per known vehicle."""
    d = FleetData(spark, location)
    return maintenance.maintenance_cost_by_vehicle(d.maintenance, d.vehicle)


def maintenance_cost_by_manufacturer_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly service spend and record count per manufacturer."""
    d = FleetData(spark, location)
    return maintenance.maintenance_cost_by_manufacturer_month(d.maintenance, d.vehicle)


def service_backlog_by_manufacturer(spark: SparkSession, location: str,
                                    as_of: InstantLike = DEFAULT_AS_OF,
                                    months: int = 2) -> DataFrame:
    """Per manufacturer: vehicles, vehicles overdue for service, vehicles undated."""
    return maintenance.service_backlog_by_manufacturer(FleetData(spark, location).vehicle,
                                                       as_of, months)


def vehicle_health_summary(spark: SparkSession, location: str,
                           as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """One health line per vehicle."""
    d = FleetData(spark, location)
    return maintenance.vehicle_health_summary(d.vehicle, d.sensor_readings, d.alert, as_of)


def maintenance_type_costs(spark: SparkSession, location: str) -> DataFrame:
    """Service count and cost statistics per maintenance type, spellings folded."""
    return maintenance.maintenance_type_costs(FleetData(spark, location).maintenance)


# Safety ---------------------------------------------------------------------

def alert_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Alerts per exact (type, severity) with their percentage of all alerts."""
    return safety.alert_statistics(FleetData(spark, location).alert)


def alert_type_shares(spark: SparkSession, location: str) -> DataFrame:
    """Share of alerts per alert type, severities merged, as a pie shows."""
    return safety.alert_type_shares(FleetData(spark, location).alert)


def alert_severity_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Alert counts with types as rows and High, Medium, Low as columns."""
    return safety.alert_severity_matrix(FleetData(spark, location).alert)


def alert_trend_daily(spark: SparkSession, location: str) -> DataFrame:
    """Alerts and distinct affected vehicles per UTC day and exact severity."""
    return safety.alert_trend_daily(FleetData(spark, location).alert)


def high_risk_drivers(spark: SparkSession, location: str, risk_threshold: int = 5) -> DataFrame:
    """Drivers with more than ``t`` High alerts or more than ``2t`` alerts in all."""
    d = FleetData(spark, location)
    return safety.high_risk_drivers(d.driver, d.alert, risk_threshold)


def speed_by_vehicle(spark: SparkSession, location: str) -> DataFrame:
    """Exact mean (two places) and maximum speed-transmitter value per vehicle."""
    d = FleetData(spark, location)
    return safety.speed_by_vehicle(d.sensor, d.vehicle)


def driver_alert_rate(spark: SparkSession, location: str) -> DataFrame:
    """Alerts per 100 km driven for every driver, from true counts."""
    d = FleetData(spark, location)
    return safety.driver_alert_rate(d.driver, d.trip, d.alert)


def driver_safety_profile(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                          days: int = 30) -> DataFrame:
    """Per driver: alert counts from fleet records, recent event counts from telemetry."""
    d = FleetData(spark, location)
    return safety.driver_safety_profile(d.driver, d.alert, d.behavior, as_of, days)


def alerts_by_driver_name(spark: SparkSession, location: str) -> DataFrame:
    """Alert totals per exact driver name, stacking namesakes, as a bar chart does."""
    d = FleetData(spark, location)
    return safety.alerts_by_driver_name(d.driver, d.trip, d.alert)


# Telemetry ------------------------------------------------------------------

def hourly_average_speed(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                         hours: int = 24) -> DataFrame:
    """Mean GPS speed per vehicle and UTC hour over the trailing ``hours``."""
    return telemetry.hourly_average_speed(FleetData(spark, location).sensor_readings, as_of, hours)


def harsh_braking_by_driver(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                            days: int = 30) -> DataFrame:
    """Count and latest time of harsh-braking events per driver over ``days``."""
    return telemetry.harsh_braking_by_driver(FleetData(spark, location).behavior, as_of, days)


def latest_reading_per_vehicle(spark: SparkSession, location: str) -> DataFrame:
    """The newest document of each vehicle, of any sensor type and age."""
    return telemetry.latest_reading_per_vehicle(FleetData(spark, location).sensor_readings)


def battery_status_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Battery documents per voltage band, most populated band first."""
    return telemetry.battery_status_distribution(FleetData(spark, location).sensor_readings)


def battery_band_shares(spark: SparkSession, location: str) -> DataFrame:
    """Share of battery documents per voltage band, as a pie shows."""
    return telemetry.battery_band_shares(FleetData(spark, location).sensor_readings)


def event_counts_by_driver(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                           days: int = 7) -> DataFrame:
    """Driving events per driver and exact event type over the trailing ``days``."""
    return telemetry.event_counts_by_driver(FleetData(spark, location).behavior, as_of, days)


def event_hierarchy_totals(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                           days: int = 7) -> DataFrame:
    """Tree-map totals of recent events: by event type, then by driver."""
    return telemetry.event_hierarchy_totals(FleetData(spark, location).behavior, as_of, days)


def environmental_conditions(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                             days: int = 1) -> DataFrame:
    """Mean temperature, mean humidity and observations per road condition."""
    return telemetry.environmental_conditions(FleetData(spark, location).env_readings, as_of, days)


def environmental_conditions_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily mean temperature, humidity and observations per road condition."""
    return telemetry.environmental_conditions_daily(FleetData(spark, location).env_readings)


def engine_readings_by_vehicle(spark: SparkSession, location: str,
                               as_of: InstantLike = DEFAULT_AS_OF,
                               hours: int = 24) -> DataFrame:
    """Engine temperature and fuel statistics per vehicle over the trailing ``hours``."""
    return telemetry.engine_readings_by_vehicle(FleetData(spark, location).sensor_readings,
                                                as_of, hours)


def fleet_speed_by_manufacturer_hour(spark: SparkSession, location: str,
                                     as_of: InstantLike = DEFAULT_AS_OF,
                                     hours: int = 24) -> DataFrame:
    """Mean GPS speed and reporting vehicles per manufacturer and UTC hour."""
    d = FleetData(spark, location)
    return telemetry.fleet_speed_by_manufacturer_hour(d.sensor_readings, d.vehicle, as_of, hours)


def latest_battery_by_vehicle(spark: SparkSession, location: str) -> DataFrame:
    """Each vehicle's newest battery voltage (greatest ``ts``, then ``_id``) and band."""
    return telemetry.latest_battery_by_vehicle(FleetData(spark, location).sensor_readings)


def top_vehicles_by_readings(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most documents, ranked 1 to ``k``."""
    return telemetry.top_vehicles_by_readings(FleetData(spark, location).sensor_readings, k)


def driver_event_matrix(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    """One row per driver, one count column per driving-event type."""
    return telemetry.driver_event_matrix(FleetData(spark, location).behavior, as_of, days)


def hourly_speed_heatmap(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                         hours: int = 24) -> DataFrame:
    """Heat-map matrix of hourly mean GPS speed over the trailing day."""
    return telemetry.hourly_speed_heatmap(FleetData(spark, location).sensor_readings, as_of, hours)


# Approximate ----------------------------------------------------------------

def approx_distinct_vehicles_per_hour(spark: SparkSession, location: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Exact GPS documents and approximate distinct vehicles per UTC hour."""
    return approx.approx_distinct_vehicles_per_hour(FleetData(spark, location).sensor_readings,
                                                    rsd)


def approx_speed_quantiles_by_vehicle(spark: SparkSession, location: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile GPS speed per vehicle."""
    return approx.approx_speed_quantiles_by_vehicle(FleetData(spark, location).sensor_readings,
                                                    accuracy)


def approx_trip_distance_quantiles(spark: SparkSession, location: str,
                                   accuracy: int = 100_000) -> DataFrame:
    """One row: trips with a distance, and approximate quartiles and 99th percentile."""
    return approx.approx_trip_distance_quantiles(FleetData(spark, location).trip, accuracy)


def approx_distinct_drivers_by_event_type(spark: SparkSession, location: str,
                                          rsd: float = 0.01) -> DataFrame:
    """Exact documents and approximate distinct drivers per exact event type."""
    return approx.approx_distinct_drivers_by_event_type(FleetData(spark, location).behavior, rsd)


# Data quality ---------------------------------------------------------------

def collapse_resent_readings(spark: SparkSession, location: str) -> DataFrame:
    """One document per distinct content, the one with the smallest ``_id``."""
    return quality.collapse_resent_readings(FleetData(spark, location).sensor_readings)


def resent_readings_report(spark: SparkSession, location: str) -> DataFrame:
    """Per vehicle: documents, distinct contents, and re-sends (their difference)."""
    return quality.resent_readings_report(FleetData(spark, location).sensor_readings)


def orphan_records_report(spark: SparkSession, location: str) -> DataFrame:
    """Fleet records pointing to a vehicle or driver that does not exist."""
    d = FleetData(spark, location)
    return quality.orphan_records_report(d.vehicle, d.driver, d.trip, d.alert, d.maintenance,
                                         d.sensor)


# Added reports ----------------------------------------------------------------

def driver_vehicle_assignment(spark: SparkSession, location: str) -> DataFrame:
    """Each known vehicle's main driver: the one with the most trips in it."""
    d = FleetData(spark, location)
    return fleet.driver_vehicle_assignment(d.trip, d.vehicle)


def idle_vehicles(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """Vehicles with no trip and no telemetry document in the trailing ``days``."""
    d = FleetData(spark, location)
    return maintenance.idle_vehicles(d.vehicle, d.trip, d.sensor_readings, as_of, days)


def vehicle_sessions(spark: SparkSession, location: str, gap_minutes: int = 30) -> DataFrame:
    """Driving sessions per vehicle from GPS readings."""
    return telemetry.vehicle_sessions(FleetData(spark, location).sensor_readings, gap_minutes)


def service_after_alert(spark: SparkSession, location: str) -> DataFrame:
    """For every alert, the vehicle's first service on or after the alert's UTC day."""
    d = FleetData(spark, location)
    return maintenance.service_after_alert(d.alert, d.maintenance)


def braking_alert_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Per driver and UTC hour: harsh-braking events and collision-warning alerts."""
    d = FleetData(spark, location)
    return safety.braking_alert_correlation(d.behavior, d.alert)


def sensor_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Installed sensors of known vehicles and whether their telemetry arrives."""
    d = FleetData(spark, location)
    return maintenance.sensor_coverage(d.vehicle, d.sensor, d.sensor_readings)


def trip_logbook(spark: SparkSession, location: str) -> DataFrame:
    """One line per trip: duration, speed, and the telemetry recorded on the way."""
    d = FleetData(spark, location)
    return timelines.trip_logbook(d.trip, d.trip_end, d.sensor_readings, d.behavior)


def alert_telemetry_context(spark: SparkSession, location: str) -> DataFrame:
    """Every alert with what its vehicle had last reported by then."""
    d = FleetData(spark, location)
    return timelines.alert_telemetry_context(d.alert, d.sensor_readings)


def flattened_readings(spark: SparkSession, location: str) -> DataFrame:
    """Every stored reading with its nested fields as columns such as ``meta.vehicle_id``."""
    return reshape.flatten_documents(FleetData(spark, location).sensor_readings)


def profile_stored_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows, NULLs and distinct values of every stored column, to confirm keys."""
    d = FleetData(spark, location)
    return stored.profile_tables({name: d.table(name) for name in schemas.STORED_TABLES})


def voltage_change_points(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                          drop: float = 0.5, min_readings: int = 3) -> DataFrame:
    """Batteries whose voltage dropped for good, and when, so that they can be replaced."""
    return change_points.voltage_change_points(
        FleetData(spark, location).sensor_readings, as_of, drop, min_readings)


def time_to_next_service(spark: SparkSession, location: str,
                         as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """Expected days until each vehicle's next service, from all service intervals."""
    d = FleetData(spark, location)
    return service_intervals.time_to_next_service(d.vehicle, d.maintenance, as_of)


def possible_duplicate_drivers(spark: SparkSession, location: str,
                               max_edits: int = 2) -> DataFrame:
    """Drivers who may be entered twice: pairs whose names differ by a few letters."""
    return similar_names.possible_duplicate_drivers(FleetData(spark, location).driver, max_edits)


def resampled_telemetry(spark: SparkSession, location: str, as_of: InstantLike = DEFAULT_AS_OF,
                        days: int = 7) -> DataFrame:
    """Every vehicle's speed, fuel level, engine temperature and voltage at each full hour."""
    d = FleetData(spark, location)
    return resampling.resampled_telemetry(d.vehicle, d.sensor_readings, as_of, days)
