"""Hand-built edge cases: NULLs, boundaries, ties, empty input, odd spellings."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from fleetscope import schemas
from fleetscope.operators import  safety, telemetry

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 31, tzinfo=UTC)


def at(hours: float = 0, seconds: float = 0) -> dt.datetime:
    return AS_OF + dt.timedelta(hours=hours, seconds=seconds)


def vehicles(spark, rows):
    return spark.createDataFrame(rows, schemas.VEHICLE)


def _drivers_trips_alerts(spark):
    driver = spark.createDataFrame([(1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Ann")], schemas.DRIVER)
    trips = []
    for i, d in enumerate([1, 1, 1, 2, 2, 2, None, 99]):
        trips.append((i, "V1", d, at(-i), Decimal("1.00")))
    trip = spark.createDataFrame(trips, schemas.TRIP)
    alert = spark.createDataFrame(
        [(1, "V1", 1, "speeding", "High", at()), (2, "V1", 1, "speeding", "Low", at()),
         (3, "V1", 3, "speeding", "Low", at()), (4, "V1", 3, "speeding", "Low", at()),
         (5, "V1", None, "speeding", "Low", at())],
        schemas.ALERT,
    )
    return driver, trip, alert


def test_alert_percentages_are_exact(spark):
    rows = [(i, "V1", 1, "a", "Low", at()) for i in range(31)] + [(99, "V1", 1, "b", "Low", at())]
    out = {r.alert_type: (r["count"], r.percentage)
           for r in safety.alert_statistics(spark.createDataFrame(rows, schemas.ALERT)).collect()}
    assert out == {"a": (31, Decimal("96.88")), "b": (1, Decimal("3.13"))}
    empty = spark.createDataFrame([], schemas.ALERT)
    assert safety.alert_statistics(empty).count() == 0


def test_high_risk_rules(spark):
    driver = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], schemas.DRIVER)
    rows = []
    n = 0

    def add(d, sev, count):
        nonlocal n
        for _ in range(count):
            n += 1
            rows.append((n, "V1", d, "t", sev, at()))

    add(1, "High", 5)
    add(1, "Low", 5)
    add(2, "High", 6)
    add(3, "Low", 11)
    add(4, "high", 6)
    alert = spark.createDataFrame(rows, schemas.ALERT)
    got = [(r.driver_id, r.high_alert_count, r.total_alerts)
           for r in safety.high_risk_drivers(driver, alert, 5).collect()]
    assert got == [(2, 6, 6), (3, 0, 11)]
    with pytest.raises(ValueError):
        safety.high_risk_drivers(driver, alert, -1)


def test_speed_all_null_sorts_first(spark):
    v = vehicles(spark, [("V1", "M", "a", "x", None), ("V2", "M", "b", "x", None)])
    sensor = spark.createDataFrame(
        [(1, "V1", "speed transmitter", Decimal("10")), (2, "V2", "speed transmitter", None),
         (3, "V1", "Speed Transmitter", Decimal("99"))],
        schemas.SENSOR,
    )
    got = [(r.vehicle_id, r.avg_speed, r.max_speed)
           for r in safety.speed_by_vehicle(sensor, v).collect()]
    assert got == [("V2", None, None), ("V1", Decimal("10.00"), Decimal("10.00"))]


def readings(spark, rows):
    """Rows of (_id, ts, vehicle, type, speed, fuel, temp, voltage); a voltage of
    'nostruct' stands for a document without its readings struct."""
    out = []
    for _id, ts, veh, typ, speed, fuel, temp, volt in rows:
        meta = None if veh == "nometa" else (veh, typ)
        rd = None if volt == "nostruct" else (volt,)
        out.append((_id, ts, meta, speed, fuel, temp, rd))
    return spark.createDataFrame(out, schemas.SENSOR_READINGS)


def test_hourly_speed_buckets_by_utc_hour(spark):
    base = dt.datetime(2024, 1, 30, 10, tzinfo=UTC)
    df = readings(spark, [
        ("a", base, "V1", "gps", 10.0, None, None, None),
        ("b", base + dt.timedelta(minutes=30), "V1", "gps", None, None, None, None),
        ("c", base + dt.timedelta(minutes=59, seconds=59), "V1", "gps", 20.0, None, None, None),
        ("c", base + dt.timedelta(minutes=59, seconds=59), "V1", "gps", 20.0, None, None, None),
        ("d", base + dt.timedelta(hours=1), "V1", "gps", 40.0, None, None, None),
        ("e", base, "V1", "GPS", 99.0, None, None, None),
        ("f", base, "nometa", None, 7.0, None, None, None),
    ])
    got = [(r.vehicle_id, r.hour.replace(tzinfo=None) if r.hour else None, r.avg_speed)
           for r in telemetry.hourly_average_speed(df, AS_OF).collect()]
    assert got == [("V1", dt.datetime(2024, 1, 30, 10), 15.0),
                   ("V1", dt.datetime(2024, 1, 30, 11), 40.0)]


def test_latest_reading_takes_whole_newest_document(spark):
    t = dt.datetime(2024, 1, 30, 10, tzinfo=UTC)
    df = readings(spark, [
        ("a1", t, "V1", "gps", 50.0, None, None, None),
        ("a2", t + dt.timedelta(minutes=1), "V1", "battery", None, None, None, 12.0),
        ("b1", t, "V2", "gps", 10.0, None, None, None),
        ("b2", t, "V2", "engine", None, 50.0, 90.0, None),
        ("n1", t, "nometa", None, 1.0, None, None, None),
    ])
    got = {r.vehicle_id: (r.speed, r.fuel_level, r.engine_temp)
           for r in telemetry.latest_reading_per_vehicle(df).collect()}
    assert got == {"V1": (None, None, None), "V2": (None, 50.0, 90.0), None: (1.0, None, None)}


def test_battery_bands_including_nan_and_missing(spark):
    t = dt.datetime(2024, 1, 30, 10, tzinfo=UTC)
    volts = [13.0, 12.95, 12.5, 12.0, 11.5, 11.49, None, float("nan"), "nostruct"]
    df = readings(spark, [(f"d{i}", t, "V1", "battery", None, None, None, v)
                          for i, v in enumerate(volts)]
                  + [("d0", t, "V1", "battery", None, None, None, 13.0)])
    got = {r.bucket: r.cnt for r in telemetry.battery_status_distribution(df).collect()}
    assert got == {"Excellent (13.0+)": 1, "Good (12.5-12.9)": 2, "Fair (12.0-12.4)": 1,
                   "Low (11.5-11.9)": 1, "Critical (<11.5)": 4}
    shares = {r.bucket: r.share for r in telemetry.battery_band_shares(df).collect()}
    assert math.isclose(sum(shares.values()), 1.0)


def behavior(spark, rows):
    return spark.createDataFrame(
        [(i, ts, None if d == "nometa" else (d,), e) for i, ts, d, e in rows], schemas.BEHAVIOR)


def test_event_windows_include_cutoff_and_null_driver(spark):
    cut = AS_OF - dt.timedelta(days=7)
    df = behavior(spark, [
        ("a", cut, 1, "harsh_braking"), ("b", cut - dt.timedelta(seconds=1), 1, "harsh_braking"),
        ("c", AS_OF, "nometa", "harsh_braking"), ("c", AS_OF, "nometa", "harsh_braking"),
        ("d", AS_OF, 1, "Harsh_Braking"), ("e", AS_OF + dt.timedelta(days=400), 1, "speeding "),
    ])
    got = {(r.driver, r.event_type): r["count"]
           for r in telemetry.event_counts_by_driver(df, AS_OF, 7).collect()}
    assert got == {(1, "harsh_braking"): 1, (None, "harsh_braking"): 1, (1, "Harsh_Braking"): 1,
                   (1, "speeding "): 1}
    hb = {r.driver_id: r.total_events for r in telemetry.harsh_braking_by_driver(df, AS_OF, 7)
          .collect()}
    assert hb == {1: 1, None: 1}
    tree = {(r.level, r.event_type, r.driver): r.value
            for r in telemetry.event_hierarchy_totals(df, AS_OF, 7).collect()}
    assert tree[(1, "harsh_braking", None)] == 1
    assert tree[(2, "harsh_braking", 1)] == 1


def test_environment_counts_documents_without_measures(spark):
    df = spark.createDataFrame(
        [("a", AS_OF, ("wet", 10.0, None)), ("b", AS_OF, ("wet", None, 50.0)),
         ("c", AS_OF, None), ("a", AS_OF, ("wet", 10.0, None))],
        schemas.ENV_READINGS,
    )
    got = {r.road_condition: (r.avg_temperature, r.avg_humidity, r.reading_count)
           for r in telemetry.environmental_conditions(df, AS_OF).collect()}
    assert got == {"wet": (10.0, 50.0, 2), None: (None, None, 1)}
