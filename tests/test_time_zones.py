"""Reports bucketed by UTC hour or day give the same rows in any session zone."""

from __future__ import annotations

import pytest

from fleetscope.plans import reports
from tests.conftest import rows_of, same_rows

ZONED = ["hourly_average_speed", "daily_fleet_activity", "alert_trend_daily",
         "environmental_conditions_daily", "fleet_speed_by_manufacturer_hour",
         "hourly_speed_heatmap", "approx_distinct_vehicles_per_hour", "active_alerts"]


@pytest.mark.parametrize("name", ZONED)
def test_same_rows_in_another_session_zone(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    job = getattr(reports, name)
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(job(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = rows_of(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert same_rows(utc, shifted)


def test_coerced_dates_are_utc_midnight_in_any_zone(spark):
    import datetime as dt

    from fleetscope.operators.reshape import coerce_timestamps

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2024-01-02",), ("2024-01-03T05:00:00+02:00",)], "d string")
        got = [r.d for r in coerce_timestamps(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    utc = dt.timezone.utc
    assert [g.replace(tzinfo=utc) if g.tzinfo is None else g for g in got] == [
        dt.datetime(2024, 1, 2, tzinfo=utc), dt.datetime(2024, 1, 3, 3, tzinfo=utc)]
