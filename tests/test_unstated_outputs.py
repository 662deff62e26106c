"""Jobs whose rows are not stated by SQL, checked by brute force or round trip."""

from __future__ import annotations

import datetime as dt
from fleetscope.operators import telemetry
from fleetscope.plans import live
from fleetscope.plans.tables import FleetData
from fleetscope.sources import extracts
from tests.conftest import duck_for, rows_of, same_rows
from tests.streaming_input import write_chunks


def test_heatmap_cells_are_hourly_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    as_of = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    matrix = telemetry.hourly_speed_heatmap(FleetData(spark, folder).sensor_readings, as_of)
    labels = [c for c in matrix.columns if c != "vehicle_id"]
    assert len(labels) == 24 and labels[0] == "2024-03-31 00:00" and labels[-1] == "2024-03-31 23:00"
    cells = {}
    for row in matrix.collect():
        for label in labels:
            if row[label] is not None:
                cells[(row.vehicle_id, label)] = round(row[label], 9)
    want = duck_for(folder).execute("""
        SELECT meta.vehicle_id, strftime(date_trunc('hour', ts AT TIME ZONE 'UTC'), '%Y-%m-%d %H:00'),
               AVG(speed)
        FROM (SELECT DISTINCT ON (_id) * FROM sensor_readings)
        WHERE meta.sensor_type = 'gps' AND meta.vehicle_id IS NOT NULL AND speed IS NOT NULL
          AND ts >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
        GROUP BY 1, 2""").fetchall()
    assert cells == {(v, h): round(a, 9) for v, h, a in want}


def test_merged_extracts_hold_each_document_unchanged(spark, data_root, scratch):
    readings = FleetData(spark, f"{data_root}/odd").sensor_readings
    target = f"{scratch}/merged"
    halves = readings.randomSplit([0.5, 0.5], seed=3)
    extracts.merge_extract(spark, halves[0].union(halves[1].limit(500)), target, 0)
    extracts.merge_extract(spark, halves[1], target, 1)
    merged = extracts.read_merged(spark, target, readings.columns)
    assert same_rows(rows_of(merged), rows_of(readings.distinct()))


def test_dedup_stream_rows_equal_distinct_documents(spark, data_root, scratch):
    src = f"{data_root}/odd"
    loc = f"{scratch}/in"
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", 3)
    out = live.stream_dedup_readings(spark, loc, max_files_per_trigger=1)
    assert same_rows(rows_of(out), rows_of(FleetData(spark, src).sensor_readings.distinct()))
