"""The saved log of vehicle days over late, repeated and undated records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.sources import daily_log
from tests.conftest import rows_of, same_rows


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def _records(spark, trips=(), readings=(), services=()):
    return daily_log.dated_records(
        spark.createDataFrame(list(trips), "trip_id long, vehicle_id string, start_time timestamp,"
                                           "total_distance decimal(10,2)"),
        spark.createDataFrame([], schemas.ALERT),
        spark.createDataFrame(list(services), schemas.MAINTENANCE),
        spark.createDataFrame(list(readings), schemas.SENSOR_READINGS))


def test_late_records_correct_a_day_and_repeats_change_nothing(spark, scratch):
    reading = ("a", _at(1, 23), ("V1", "gps"), 50.0, None, float("nan"), None)
    first = _records(spark, trips=[(1, "V1", _at(1, 0), D("2.50")), (2, None, _at(1, 0), D("9.00"))],
                     readings=[reading, reading])
    late = _records(spark, trips=[(3, "V1", _at(1, 5), None), (4, "V1", None, D("1.00"))],
                    readings=[reading, ("b", _at(1, 1), ("V1", "battery"), 70.0, None, None, (12.5,))],
                    services=[(1, "V2", "oil", dt.date(2024, 2, 29), None)])
    daily_log.take_in(spark, first, scratch, 0)
    assert rows_of(daily_log.read_log(spark, scratch)) == [
        ("V1", dt.date(2024, 3, 1), 1, D("2.50"), 0, 0, 1, 50.0, None, None)]
    expected = [("V1", dt.date(2024, 3, 1), 2, D("2.50"), 0, 0, 2, 60.0, None, 12.5),
                ("V2", dt.date(2024, 2, 29), 0, D("0.00"), 0, 1, 0, None, None, None)]
    for extract_id, extract in [(1, late), (1, late), (0, first), (2, _records(spark))]:
        daily_log.take_in(spark, extract, scratch, extract_id)
        assert same_rows(rows_of(daily_log.read_log(spark, scratch)), expected)


def test_a_late_record_writes_one_line_and_a_compacted_log_is_the_same(spark, scratch):
    def readings(name, *days):
        return _records(spark, readings=[
            (f"{name}{d}{v}", _at(d, 5), (f"V{v}", "gps"), float(d + v), None, None, None)
            for d in days for v in range(40)])

    for extract_id, extract in enumerate([readings("a", 1, 2, 3), readings("b", 3, 4)]):
        daily_log.take_in(spark, extract, scratch, extract_id)
    late = _records(spark, readings=[("late", _at(1, 1), ("V1", "gps"), 99.0, None, None, None)])
    daily_log.take_in(spark, late, scratch, 2)
    assert spark.read.parquet(f"{scratch}/log/batch_id=2").count() == 1
    log = rows_of(daily_log.read_log(spark, scratch))
    assert len(log) == 160
    assert next(r for r in log if r[:2] == ("V1", dt.date(2024, 3, 1)))[6:8] == (2, 50.5)
    snapshot = daily_log.compact(spark, scratch)
    assert snapshot.endswith("through=1")
    assert same_rows(rows_of(daily_log.read_log(spark, scratch, snapshot)), log)


def test_taking_in_an_extract_moves_records_once_and_then_their_summary(
        spark, scratch, written_plans):
    records = _records(spark, readings=[("a", _at(1, 1), ("V1", "gps"), 1.0, None, None, None)])
    for extract_id in (0, 1):
        written_plans.clear()
        daily_log.take_in(spark, records.where(F.lit(extract_id == 0)).union(_records(
            spark, trips=[(extract_id, "V1", _at(1, 0), None)])), scratch, extract_id)
        assert [plan.count("partitioning(") for plan in written_plans] == [0, 1, 1]
