"""Streaming views equal their batch forms, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq

from fleetscope.operators import telemetry
from fleetscope.plans import live
from fleetscope.streaming import arrivals, sessions, silences, sinks, views
from fleetscope.plans.tables import FleetData
from tests.conftest import duck_for, normalise, rows_of, same_rows
from tests.streaming_input import write_chunks, write_readings

CHUNKS = 4


def _sql_rows(folder, sql):
    return [tuple(normalise(v) for v in r) for r in duck_for(folder).execute(sql).fetchall()]


def test_hourly_speed_stream_equals_batch_across_restart(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc, root = f"{scratch}/in", f"{scratch}/run"
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS, 0, 2)
    live.stream_hourly_speed(spark, loc, root=root, max_files_per_trigger=1).count()
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS, 2, CHUNKS)
    got = rows_of(live.stream_hourly_speed(spark, loc, root=root, max_files_per_trigger=1))
    want = _sql_rows(src, """
        SELECT meta.vehicle_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC',
               AVG(speed)
        FROM (SELECT DISTINCT ON (_id) * FROM sensor_readings)
        WHERE meta.sensor_type = 'gps' GROUP BY 1, 2""")
    assert same_rows(got, want)
    batches = [d for d in os.listdir(f"{root}/view") if d.startswith("batch_id=")]
    assert len(batches) >= CHUNKS


def test_latest_reading_stream_equals_batch(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc = f"{scratch}/in"
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS)
    got = rows_of(live.stream_latest_reading(spark, loc, max_files_per_trigger=1))
    want = rows_of(telemetry.latest_reading_per_vehicle(FleetData(spark, src).sensor_readings))
    assert same_rows(got, want)


def test_older_reading_after_restart_does_not_replace_newer(spark, scratch):
    loc, root = f"{scratch}/in", f"{scratch}/run"
    newer = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    older = newer - dt.timedelta(days=1)
    write_readings(loc, "a", [("b" * 24, newer, "V1", "gps", 50.0)], 1_700_000_000)
    live.stream_latest_reading(spark, loc, root=root).count()
    write_readings(loc, "b", [("a" * 24, older, "V1", "gps", 10.0)], 1_700_000_100)
    got = rows_of(live.stream_latest_reading(spark, loc, root=root))
    assert len(got) == 1 and got[0][0] == "V1" and got[0][2] == 50.0


def test_dedup_stream_emits_each_document_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc, root = f"{scratch}/in", f"{scratch}/run"
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS)
    first = live.stream_dedup_readings(spark, loc, root=root, max_files_per_trigger=1).count()
    # Re-export the first chunk later: every document in it is a copy by now.
    write_chunks(f"{src}/sensor_readings.parquet", f"{scratch}/again", "sensor_readings",
                 CHUNKS, 0, 1)
    os.rename(f"{scratch}/again/sensor_readings.parquet/part-0000.parquet",
              f"{loc}/sensor_readings.parquet/part-9999.parquet")
    out = live.stream_dedup_readings(spark, loc, root=root, max_files_per_trigger=1)
    distinct = FleetData(spark, src).sensor_readings.select("_id").distinct().count()
    assert first == distinct
    assert out.count() == distinct
    assert out.select("_id").distinct().count() == distinct


def test_counting_streams_equal_batch(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc = f"{scratch}/in"
    for name in ["sensor_readings", "behavior", "env_readings", "alert"]:
        write_chunks(f"{src}/{name}.parquet", loc, name, CHUNKS)
    os.symlink(f"{src}/vehicle.parquet", f"{loc}/vehicle.parquet")
    battery = rows_of(live.stream_battery_distribution(spark, loc, max_files_per_trigger=1))
    assert same_rows(battery, rows_of(
        telemetry.battery_status_distribution(FleetData(spark, src).sensor_readings)))
    braking = rows_of(live.stream_harsh_braking_counts(spark, loc, max_files_per_trigger=1))
    assert same_rows(braking, _sql_rows(src, """
        SELECT meta.driver_id, COUNT(*), MAX(ts) FROM (SELECT DISTINCT ON (_id) * FROM behavior)
        WHERE event_type = 'harsh_braking' GROUP BY 1"""))
    env = rows_of(live.stream_environmental_conditions(spark, loc, max_files_per_trigger=1))
    assert same_rows(env, _sql_rows(src, """
        SELECT readings.road_condition, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC',
               AVG(readings.temperature), AVG(readings.humidity), COUNT(*)
        FROM (SELECT DISTINCT ON (_id) * FROM env_readings) GROUP BY 1, 2"""))
    feed = rows_of(live.stream_alert_feed(spark, loc, max_files_per_trigger=1))
    assert same_rows(feed, _known_alerts(src))


def _known_alerts(src: str) -> list[tuple]:
    """Every alert with its vehicle's make and model, looked up one by one."""
    fleet = {v["vehicle_id"]: v for v in pq.read_table(f"{src}/vehicle.parquet").to_pylist()}
    return [(a["alert_id"], a["vehicle_id"], fleet[a["vehicle_id"]]["manufacturer"],
             fleet[a["vehicle_id"]]["vehicle_model"], a["alert_type"], a["severity_level"],
             normalise(a["alert_timestamp"]))
            for a in pq.read_table(f"{src}/alert.parquet").to_pylist() if a["vehicle_id"] in fleet]


def _sessions_by_hand(src: str) -> list[tuple]:
    df = pd.read_parquet(f"{src}/sensor_readings.parquet")
    df = df.drop_duplicates("_id")
    meta = pd.json_normalize(df["meta"].tolist())
    df = df.assign(vehicle_id=meta["vehicle_id"].values, sensor_type=meta["sensor_type"].values)
    df = df[(df.sensor_type == "gps") & df.vehicle_id.notna()].sort_values(["vehicle_id", "ts"])
    gap = df.groupby("vehicle_id")["ts"].diff() > pd.Timedelta(minutes=30)
    df = df.assign(session=gap.astype(int).groupby(df.vehicle_id).cumsum())
    out = df.groupby(["vehicle_id", "session"]).agg(
        start=("ts", "min"), end=("ts", "max"), n=("ts", "size"), speed=("speed", "mean"))
    return [(v, normalise(s.to_pydatetime()), normalise(e.to_pydatetime()), int(n),
             None if pd.isna(sp) else normalise(float(sp)))
            for (v, _), s, e, n, sp in zip(out.index, out.start, out.end, out.n, out.speed,
                                           strict=True)]


def test_vehicle_sessions_stream_equals_sessions_by_hand(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc = f"{scratch}/in"
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS)
    got = rows_of(live.stream_vehicle_sessions(spark, loc, max_files_per_trigger=1))
    assert same_rows(got, _sessions_by_hand(src))


def test_watermarked_hours_drop_late_readings(spark, scratch):
    loc = f"{scratch}/in"
    t = dt.datetime(2024, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    write_readings(loc, "a", [("1", t, "V1", "gps", 10.0)], 1_700_000_000)
    write_readings(loc, "b", [("2", t + dt.timedelta(hours=2), "V1", "gps", 30.0)], 1_700_000_010)
    write_readings(loc, "b2", [("5", t + dt.timedelta(hours=2), "V1", "gps", 30.0)], 1_700_000_015)
    # Arrives after the watermark has passed the 10:00 hour (Spark applies a
    # watermark from the batch after it is computed): dropped.
    write_readings(loc, "c", [("3", t + dt.timedelta(minutes=1), "V1", "gps", 99.0)],
                   1_700_000_020)
    write_readings(loc, "d", [("4", t + dt.timedelta(hours=5), "V1", "gps", 0.0)], 1_700_000_030)
    got = {r.hour.replace(tzinfo=None): r.avg_speed for r in
           live.stream_hourly_speed_watermarked(spark, loc, max_files_per_trigger=1).collect()}
    assert got[dt.datetime(2024, 3, 1, 10)] == 10.0
    assert got[dt.datetime(2024, 3, 1, 12)] == 30.0


def test_batch_that_runs_again_changes_nothing(spark, data_root, scratch):
    readings = FleetData(spark, f"{data_root}/odd").sensor_readings
    half = readings.where("pmod(xxhash64(_id, speed), 2) = 0")
    path = f"{scratch}/documents"
    first = rows_of(arrivals.new_documents(half, 0, path))
    second = rows_of(arrivals.new_documents(readings, 1, path))
    assert len(first) + len(second) == readings.select("_id").distinct().count()
    # As after a stop between writing a batch and recording its progress.
    assert same_rows(rows_of(arrivals.new_documents(readings, 1, path)), second)
    assert same_rows(rows_of(arrivals.read_documents(spark, path, readings)), first + second)
    assert arrivals.new_documents(half, 2, path).isEmpty()


def test_spans_of_a_dominant_vehicle_merge_across_buckets(spark):
    minute = 60_000_000
    # One long span covers many short ones, then readings 30 and 31 minutes apart.
    spans = [("hot", 0, 500 * minute, 1, 1.0, 1)]
    spans += [("hot", m * minute, m * minute, 1, 1.0, 1) for m in range(1, 400)]
    spans += [("hot", m * minute, m * minute, 1, None, 0) for m in (530, 561, 591)]
    spans += [("other", 0, 0, 1, None, 0)]
    merged = sessions.merge_spans(spark.createDataFrame(
        spans, "vehicle_id string, first_us long, last_us long, readings long, speed_sum double, "
               "speeds long"), 30)
    assert sorted(map(tuple, merged.collect())) == [
        ("hot", 0, 530 * minute, 401, 400.0, 400),
        ("hot", 561 * minute, 591 * minute, 2, None, 0), ("other", 0, 0, 1, None, 0)]


def test_late_reading_bridges_sessions_across_restart(spark, scratch):
    loc, root = f"{scratch}/in", f"{scratch}/run"
    t = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    write_readings(loc, "a", [("a1", t, "V1", "gps", 10.0),
                              ("a2", t + dt.timedelta(minutes=50), "V1", "gps", 30.0)], 1_700_000_000)
    first = rows_of(live.stream_vehicle_sessions(spark, loc, root=root))
    assert len(first) == 2
    # Arrives later, 25 minutes after the first reading: both sessions become one.
    write_readings(loc, "b", [("b1", t + dt.timedelta(minutes=25), "V1", "gps", None)],
                   1_700_000_100)
    final = live.stream_vehicle_sessions(spark, loc, root=root).collect()
    assert len(final) == 1
    row = final[0]
    assert row.reading_count == 3 and row.avg_speed == 20.0
    assert row.session_start.replace(tzinfo=None) == t.replace(tzinfo=None)


def test_view_without_any_rows_keeps_its_columns(spark, scratch):
    loc = f"{scratch}/in"
    t = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    write_readings(loc, "a", [("a1", t, "V1", "gps", 10.0)], 1_700_000_000)
    out = live.stream_battery_distribution(spark, loc)
    assert out.count() == 0 and out.columns == ["bucket", "cnt"]


def test_alert_feed_and_battery_view_resume_without_loss_or_duplicates(spark, data_root, scratch):
    src = f"{data_root}/odd"
    loc = f"{scratch}/in"
    os.makedirs(loc)
    os.symlink(f"{src}/vehicle.parquet", f"{loc}/vehicle.parquet")
    for name in ["alert", "sensor_readings"]:
        write_chunks(f"{src}/{name}.parquet", loc, name, CHUNKS, 0, 2)
    live.stream_alert_feed(spark, loc, root=f"{scratch}/feed", max_files_per_trigger=1).count()
    live.stream_battery_distribution(spark, loc, root=f"{scratch}/bat", max_files_per_trigger=1)
    for name in ["alert", "sensor_readings"]:
        write_chunks(f"{src}/{name}.parquet", loc, name, CHUNKS, 2, CHUNKS)
    feed = live.stream_alert_feed(spark, loc, root=f"{scratch}/feed", max_files_per_trigger=1)
    assert same_rows(rows_of(feed), _known_alerts(src))
    assert feed.count() == feed.select("alert_id").distinct().count()
    bands = live.stream_battery_distribution(spark, loc, root=f"{scratch}/bat",
                                             max_files_per_trigger=1)
    assert same_rows(rows_of(bands), rows_of(
        telemetry.battery_status_distribution(FleetData(spark, src).sensor_readings)))


def test_compacted_changelog_reads_the_same_view(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc, root = f"{scratch}/in", f"{scratch}/run"
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS, 0, 3)
    live.stream_latest_reading(spark, loc, root=root, max_files_per_trigger=1).count()
    keys = ["vehicle_id"]
    snapshot = sinks.compact_changelog(spark, f"{root}/view", keys, f"{scratch}/snapshots")
    assert snapshot is not None and snapshot.endswith("through=1")
    # A second compaction with nothing new committed writes nothing.
    assert sinks.compact_changelog(spark, f"{root}/view", keys, f"{scratch}/snapshots",
                                   previous=snapshot) is None
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS, 3, CHUNKS)
    full = live.stream_latest_reading(spark, loc, root=root, max_files_per_trigger=1)
    from_snapshot = sinks.read_changelog_view(spark, f"{root}/view", keys, snapshot=snapshot)
    assert same_rows(rows_of(from_snapshot), rows_of(full))
    later = sinks.compact_changelog(spark, f"{root}/view", keys, f"{scratch}/snapshots",
                                    previous=snapshot)
    assert later is not None and later.endswith("through=2")
    assert same_rows(rows_of(sinks.read_changelog_view(spark, f"{root}/view", keys,
                                                       snapshot=later)), rows_of(full))


def test_compacted_summaries_read_the_same_view(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    loc, root = f"{scratch}/in", f"{scratch}/run"
    view = views.HOURLY_SPEED
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS)
    full = rows_of(live.stream_hourly_speed(spark, loc, root=root, max_files_per_trigger=1))
    snapshot = sinks.compact_log(spark, f"{root}/view", view.merge, f"{scratch}/snapshots")
    assert snapshot is not None and snapshot.endswith("through=2")
    assert sinks.compact_log(spark, f"{root}/view", view.merge, f"{scratch}/snapshots",
                             previous=snapshot) is None
    readings = FleetData(spark, src).sensor_readings
    assert same_rows(rows_of(arrivals.read_view(spark, view, readings, root, snapshot)), full)


def test_future_clock_fault_does_not_close_the_stream(spark, scratch):
    loc = f"{scratch}/in"
    t = dt.datetime(2024, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    # Made-up readings: the second comes from a device clock years ahead.
    write_readings(loc, "a", [("1", t, "V1", "gps", 10.0)], 1_700_000_000)
    write_readings(loc, "b", [("2", dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc), "V1", "gps",
                               50.0)], 1_700_000_010)
    write_readings(loc, "c", [("3", t + dt.timedelta(hours=1), "V1", "gps", 20.0)], 1_700_000_020)
    write_readings(loc, "d", [("4", t + dt.timedelta(hours=3), "V1", "gps", 30.0)], 1_700_000_030)
    write_readings(loc, "e", [("5", t + dt.timedelta(hours=6), "V1", "gps", 0.0)], 1_700_000_040)
    write_readings(loc, "f", [("6", t + dt.timedelta(hours=7), "V1", "gps", 0.0)], 1_700_000_050)
    got = {r.hour.replace(tzinfo=None): r.avg_speed for r in
           live.stream_hourly_speed_watermarked(spark, loc, max_files_per_trigger=1).collect()}
    assert got[dt.datetime(2024, 3, 1, 10)] == 10.0
    assert got[dt.datetime(2024, 3, 1, 13)] == 30.0
    assert all(h.year == 2024 for h in got)


def test_clock_fault_between_the_data_and_today_is_set_aside(spark, scratch):
    loc, root = f"{scratch}/in", f"{scratch}/run"
    t = dt.datetime(2024, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    # Made-up readings: the second is dated after the reporting time, yet before today.
    for n, moment in enumerate([t, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc),
                                *[t + dt.timedelta(hours=h) for h in (1, 3, 6, 7)]]):
        write_readings(loc, f"f{n}", [(str(n), moment, "V1", "gps", 10.0 * n)],
                       1_700_000_000 + 10 * n)
    rows = live.stream_hourly_speed_watermarked(spark, loc, root=root,
                                                max_files_per_trigger=1).collect()
    got = {r.hour.replace(tzinfo=None).hour: (r.avg_speed, r.reading_count) for r in rows}
    assert got[10] == (0.0, 1) and got[11] == (20.0, 1) and got[13] == (30.0, 1)
    again = live._run_append(spark, views.clock_faults(live._stream(
        spark, loc, "sensor_readings", None)), f"{root}/rejects")
    assert [r["_id"] for r in again.collect()] == ["1"]


def test_session_without_speeds_has_null_mean(spark, scratch):
    loc = f"{scratch}/in"
    t = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    write_readings(loc, "a", [("a1", t, "V1", "gps", None),
                              ("a2", t + dt.timedelta(minutes=5), "V1", "gps", None)], 1_700_000_000)
    rows = live.stream_vehicle_sessions(spark, loc).collect()
    assert len(rows) == 1 and rows[0].reading_count == 2 and rows[0].avg_speed is None


def test_compacted_sessions_still_merge_with_later_readings(spark, data_root, scratch):
    src = f"{data_root}/odd"
    loc, root = f"{scratch}/in", f"{scratch}/run"
    view = sessions.vehicle_sessions()
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS, 0, 3)
    live.stream_vehicle_sessions(spark, loc, root=root, max_files_per_trigger=1).count()
    snapshot = sinks.compact_log(spark, f"{root}/view", view.merge, f"{scratch}/snapshots")
    assert snapshot is not None
    write_chunks(f"{src}/sensor_readings.parquet", loc, "sensor_readings", CHUNKS, 3, CHUNKS)
    full = live.stream_vehicle_sessions(spark, loc, root=root, max_files_per_trigger=1)
    readings = FleetData(spark, src).sensor_readings
    compacted = arrivals.read_view(spark, view, readings, root, snapshot)
    assert same_rows(rows_of(compacted), rows_of(full))
    assert same_rows(rows_of(full), _sessions_by_hand(src))


def test_copy_near_a_month_edge_counts_once_after_a_restart_in_another_zone(spark, scratch):
    loc, root = f"{scratch}/in", f"{scratch}/run"
    edge = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    copy = ("a1", edge, "V1", "gps", 10.0)
    write_readings(loc, "a", [copy], 1_700_000_000)
    zone = spark.conf.get("spark.sql.session.timeZone")
    live.stream_hourly_speed(spark, loc, root=root)
    write_readings(loc, "b", [copy, ("b1", edge, "V1", "gps", 40.0)], 1_700_000_100)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = live.stream_hourly_speed(spark, loc, root=root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.avg_speed for r in rows] == [25.0]
    assert os.listdir(f"{root}/documents").count("month=202403") == 1
    assert "month=202404" not in os.listdir(f"{root}/documents")


def _files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_files_follow_the_size_of_a_batch(spark, data_root, scratch, monkeypatch):
    readings = FleetData(spark, f"{data_root}/sf0.01").sensor_readings
    months = readings.select(arrivals._month("ts")).distinct().count()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        arrivals.new_documents(readings, 0, f"{scratch}/few")
        assert len(_files(f"{scratch}/few")) == months
        monkeypatch.setattr(arrivals, "FILE_ROWS", 5_000)
        stored = arrivals.new_documents(readings, 0, f"{scratch}/more").count()
        assert stored / 5_000 < len(_files(f"{scratch}/more")) <= stored / 5_000 * 1.2 + months
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def _silences(rows):
    return sorted((r.vehicle_id, *(t and t.replace(tzinfo=None).isoformat() for t in (
        r.silent_since, r.resumed_at))) for r in rows)


def test_silence_is_reported_while_it_lasts_and_late_documents_correct_it(spark, scratch):
    loc, root = f"{scratch}/in", f"{scratch}/run"
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def sent(name, *hours, vehicle="V1"):
        write_readings(loc, name, [(f"{name}{h}", start + dt.timedelta(hours=h), vehicle, "engine",
                                    None) for h in hours], 1_700_000_000 + len(os.listdir(
                                        f"{loc}/sensor_readings.parquet")) if os.path.exists(
                                            f"{loc}/sensor_readings.parquet") else 1_700_000_000)

    def report(hour):
        return _silences(live.stream_silent_vehicles(
            spark, loc, root=root, as_of=start + dt.timedelta(hours=hour)).collect())

    sent("a", 0, 1, 10_000)
    assert report(25) == []
    assert report(25.1) == [("V1", "2024-03-01T01:00:00", None)]
    sent("b", 100)
    assert report(101) == [("V1", "2024-03-01T01:00:00", "2024-03-05T04:00:00")]
    # Late documents: one splits the silence, two more undo its second half.
    sent("c", 40)
    assert report(101) == [("V1", "2024-03-01T01:00:00", "2024-03-02T16:00:00"),
                           ("V1", "2024-03-02T16:00:00", "2024-03-05T04:00:00")]
    sent("d", 64, 88)
    assert report(101) == [("V1", "2024-03-01T01:00:00", "2024-03-02T16:00:00")]


def test_silences_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    write_chunks(f"{src}/sensor_readings.parquet", f"{scratch}/in", "sensor_readings", CHUNKS)
    got = rows_of(live.stream_silent_vehicles(spark, f"{scratch}/in", max_files_per_trigger=1))
    assert len(got) > 10 and same_rows(got, _sql_rows(src, silences.SILENT_VEHICLES_SQL))
