"""Live-view jobs: run a streaming view over a location's files to the end.

Each job reads its collection as a file stream, runs the view with an
``availableNow`` trigger (every file present when it starts, in as many
micro-batches as ``max_files_per_trigger`` makes), and returns the view as it
stands afterwards. Pass ``root`` to keep the sink and checkpoint in a folder of
your own: running the job again then resumes from the checkpoint and only
reads files it has not seen. Views that count hold each document once, however
late a copy of it arrives (see ``streaming.arrivals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schemas
from fleetscope.functions.time import DEFAULT_AS_OF, InstantLike
from fleetscope.session import work_dir
from fleetscope.sources.tables import read_table, table_path
from fleetscope.streaming import arrivals, sessions, silences, sinks, views
from fleetscope.streaming.sources import file_stream


def _stream(spark: SparkSession, location: str, name: str,
            max_files_per_trigger: int | None) -> DataFrame:
    return file_stream(spark, table_path(location, name, None), schemas.ALL_DATASETS[name],
                       max_files_per_trigger=max_files_per_trigger)


def _run_changelog(spark: SparkSession, view: DataFrame, keys: list[str], root: str) -> DataFrame:
    query = sinks.changelog(view, f"{root}/view", f"{root}/checkpoint")
    query.awaitTermination()
    return sinks.read_changelog_view(spark, f"{root}/view", keys, schema_of=view)


def _run_merged(spark: SparkSession, view: arrivals.MergedView, docs: DataFrame,
                root: str) -> DataFrame:
    arrivals.maintain(view, docs, root).awaitTermination()
    return arrivals.read_view(spark, view, docs, root)


def _run_append(spark: SparkSession, view: DataFrame, root: str) -> DataFrame:
    query = sinks.append_files(view, f"{root}/view", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(view.schema).parquet(f"{root}/view")


def stream_hourly_speed(spark: SparkSession, location: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean GPS speed per vehicle and UTC hour over all time, updated per micro-batch."""
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    return _run_merged(spark, views.HOURLY_SPEED, readings,
                       root or work_dir(spark, "stream-hourly-speed"))


def stream_hourly_speed_watermarked(spark: SparkSession, location: str, root: str | None = None,
                                    lateness: str = "10 minutes",
                                    max_files_per_trigger: int | None = None,
                                    as_of: InstantLike = DEFAULT_AS_OF) -> DataFrame:
    """Hourly GPS speed per vehicle, emitted once per hour closed by the watermark.

    Readings dated after ``as_of`` are clock faults and go to ``rejects`` under ``root``.
    """
    root = root or work_dir(spark, "stream-hourly-speed-wm")
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    _run_append(spark, views.clock_faults(readings, as_of), f"{root}/rejects")
    return _run_append(spark, views.hourly_speed_watermarked(readings, lateness, as_of), root)


def stream_latest_reading(spark: SparkSession, location: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each vehicle's newest document, upserted by vehicle id."""
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    return _run_changelog(spark, views.latest_reading(readings), ["vehicle_id"],
                          root or work_dir(spark, "stream-latest-reading"))


def stream_battery_distribution(spark: SparkSession, location: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of battery documents per voltage band."""
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    return _run_merged(spark, views.BATTERY_DISTRIBUTION, readings,
                       root or work_dir(spark, "stream-battery"))


def stream_environmental_conditions(spark: SparkSession, location: str, root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hourly road-condition statistics."""
    env = _stream(spark, location, "env_readings", max_files_per_trigger)
    return _run_merged(spark, views.ENVIRONMENTAL_CONDITIONS, env,
                       root or work_dir(spark, "stream-environment"))


def stream_harsh_braking_counts(spark: SparkSession, location: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running harsh-braking count and latest time per driver."""
    behavior = _stream(spark, location, "behavior", max_files_per_trigger)
    return _run_merged(spark, views.HARSH_BRAKING, behavior,
                       root or work_dir(spark, "stream-harsh-braking"))


def stream_dedup_readings(spark: SparkSession, location: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every document once, on its first arrival, stored by month."""
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    root = root or work_dir(spark, "stream-dedup")
    arrivals.store_documents(readings, f"{root}/view", f"{root}/checkpoint").awaitTermination()
    return arrivals.read_documents(spark, f"{root}/view", readings)


def stream_alert_feed(spark: SparkSession, location: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts of known vehicles with make and model, appended as they arrive."""
    alerts = _stream(spark, location, "alert", max_files_per_trigger)
    vehicle = read_table(spark, location, "vehicle", None)
    return _run_append(spark, views.alert_feed(alerts, vehicle),
                       root or work_dir(spark, "stream-alert-feed"))


def stream_vehicle_sessions(spark: SparkSession, location: str, root: str | None = None,
                            gap_minutes: int = 30,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Driving sessions per vehicle, kept current as readings arrive (see ``streaming.sessions``)."""
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    return _run_merged(spark, sessions.vehicle_sessions(gap_minutes), readings,
                       root or work_dir(spark, "stream-sessions"))


def stream_silent_vehicles(spark: SparkSession, location: str, root: str | None = None,
                           as_of: InstantLike = DEFAULT_AS_OF, hours: int = 24,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Vehicles that sent nothing for over ``hours``: since when, and when they were heard again.

    A silence that still lasts at ``as_of`` has no ``resumed_at`` (see ``streaming.silences``).
    """
    readings = _stream(spark, location, "sensor_readings", max_files_per_trigger)
    return _run_merged(spark, silences.silent_vehicles(as_of, hours), readings,
                       root or work_dir(spark, "stream-silent-vehicles"))
