"""Fleet reports on a small made-up fleet against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fleetscope.operators import  reshape, timelines


@pytest.fixture(scope="module")
def tables(spark):
    utc = dt.timezone.utc

    def make(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "vehicle": make([("V1", "Ax", "m1"), ("V2", None, "m2"), ("V3", "By", "m3")],
                        "vehicle_id string, manufacturer string, vehicle_model string"),
        "driver": make([(1, "Ann"), (2, "Bo"), (3, "Cy")], "driver_id long, name string"),
        "trip": make([(1, "V1", 1, D("1.50")), (2, "V1", 1, None), (3, "v1", 2, D("9.00")),
                      (4, "V3", None, D("2.25"))],
                     "trip_id long, vehicle_id string, driver_id long, total_distance decimal(10,2)"),
        "alert": make([(i, "V1" if i % 2 else "V9", d, "speeding", s, dt.datetime(2024, 3, day, tzinfo=utc))
                       for i, (d, s, day) in enumerate([(1, "High", 31), (1, "High", 30), (1, "Low", 1),
                                                        (2, "high", 31), (2, "Low", 31)])],
                      "alert_id long, vehicle_id string, driver_id long, alert_type string,"
                      "severity_level string, alert_timestamp timestamp"),
        "maintenance": make([(1, "V1", "oil", dt.date(2024, 1, 2), D("10.00")), (2, "V2", None, None, None),
                             (3, "V9", "oil", dt.date(2024, 1, 3), D("1.00"))],
                            "maintenance_id long, vehicle_id string, maintenance_type string,"
                            "maintenance_date date, maintenance_cost decimal(10,2)"),
        "sensor": make([(1, "V1", "speed transmitter", D("10.00")), (2, "V1", "speed transmitter", D("10.01")),
                        (3, "V1", "fuel gauge", D("1.00")), (4, "V9", "speed transmitter", D("5.00")),
                        (5, "V3", "speed transmitter", None)],
                       "sensor_id long, vehicle_id string, sensor_type string, sensor_value decimal(10,2)"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_text_times_in_an_hour_that_occurs_twice(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = spark.createDataFrame([("2024-11-03 05:30:00",), ("2024-11-03 06:30:00",), ("2024-11-04",)],
                                      "at string")
        got = [r[0] for r in reshape.coerce_timestamps(texts).selectExpr("unix_seconds(at)").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [int(dt.datetime(*m, tzinfo=dt.timezone.utc).timestamp())
                   for m in ((2024, 11, 3, 5, 30), (2024, 11, 3, 6, 30), (2024, 11, 4))]


def test_trip_logbook(spark):
    def at(hour, minute=0):
        return dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)

    inf, nan = float("inf"), float("nan")
    trips = spark.createDataFrame(
        [(1, "V1", 1, at(8), D("90.00")), (2, "V1", 1, at(10), D("5.00")), (3, "V1", 1, at(12), None),
         (4, "V1", None, at(14), D("1.00")), (5, "V1", 2, at(16), D("1.00")), (6, "V1", 2, at(18), D("1.00")),
         (7, None, 2, at(8), D("1.00"))],
        "trip_id long, vehicle_id string, driver_id long, start_time timestamp, total_distance decimal(10,2)")
    ends = spark.createDataFrame(
        [(1, at(9, 30)), (2, at(10)), (3, at(13)), (4, at(15)), (5, at(17)), (6, at(17)), (7, at(9))],
        "trip_id long, end_time timestamp")
    # Trip 1 has its limits, a copy and a missing speed; later trips odd speeds of their own.
    speeds = [("a", at(8), 50.0), ("b", at(9), 61.0), ("b", at(9), 61.0), ("c", at(9, 30), None),
              ("d", at(10), inf), ("e", at(12), 1e15), ("f", at(13), 3e15), ("g", at(14), inf),
              ("h", at(14), -inf), ("i", at(16), 7.0), ("j", at(15, 30), nan)]
    readings = spark.createDataFrame(
        [(i, t, ("V1", "gps"), v) for i, t, v in speeds] + [("x", at(9), ("V1", "engine"), 900.0)],
        "_id string, ts timestamp, meta struct<vehicle_id string, sensor_type string>, speed double")
    events = spark.createDataFrame(
        [("a", at(8, 5), (1,), "harsh_braking"), ("b", at(9), (1,), None), ("c", at(8, 30), (2,), "turn")],
        "_id string, ts timestamp, meta struct<driver_id long>, event_type string")
    got = {r["trip_id"]: (r["minutes"], r["avg_speed"], r["gps_readings"], str(r["gps_speed"]),
                          r["events"], r["harsh_braking"])
           for r in timelines.trip_logbook(trips, ends, readings, events, 3).collect()}
    assert got == {
        1: (90.0, 60.0, 3, "55.5", 2, 1), 2: (0.0, None, 1, "inf", 0, 0),
        3: (60.0, None, 2, "2000000000000000.0", 0, 0), 4: (60.0, 1.0, 2, "nan", 0, 0),
        5: (60.0, 1.0, 1, "7.0", 0, 0), 6: (None, None, 0, "None", 0, 0), 7: (60.0, 1.0, 0, "None", 1, 0)}
