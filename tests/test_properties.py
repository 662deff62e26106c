"""Reports against brute-force Python versions on generated inputs, and laws."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetscope import schemas
from fleetscope.functions.bands import BATTERY_BANDS, CRITICAL_BAND
from fleetscope.operators import reshape, safety, telemetry

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

types = st.sampled_from(["speeding", "low_fuel", "Speeding", None])
severities = st.sampled_from(["High", "Medium", "Low", "high", "HIGH ", None])


@SETTINGS
@given(st.lists(st.tuples(types, severities), max_size=40))
def test_alert_statistics_by_brute_force(spark, pairs):
    rows = [(i, "V1", 1, t, s, T0) for i, (t, s) in enumerate(pairs)]
    out = safety.alert_statistics(spark.createDataFrame(rows, schemas.ALERT)).collect()
    counts = Counter(pairs)
    total = len(pairs)
    want = {k: (n, (Decimal(n * 100) / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for k, n in counts.items()}
    assert {(r.alert_type, r.severity_level): (r["count"], r.percentage) for r in out} == want
    assert sum(r["count"] for r in out) == total
    assert [r["count"] for r in out] == sorted((r["count"] for r in out), reverse=True)


def _band(v):
    if v is None or math.isnan(v):
        return CRITICAL_BAND
    for label, lower in BATTERY_BANDS:
        if v >= lower:
            return label
    return CRITICAL_BAND


volts = st.one_of(st.none(), st.just(float("nan")),
                  st.sampled_from([11.49, 11.5, 11.99, 12.0, 12.5, 12.95, 13.0]),
                  st.floats(min_value=9.0, max_value=15.0))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), volts), max_size=40))
def test_battery_bands_by_brute_force(spark, docs):
    # Same id means same document: keep the first value for an id.
    by_id = {}
    for i, v in docs:
        by_id.setdefault(i, v)
    rows = [(f"{i:024d}", T0, ("V1", "battery"), None, None, None, (by_id[i],)) for i, _ in docs]
    df = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    got = {r.bucket: r.cnt for r in telemetry.battery_status_distribution(df).collect()}
    assert got == dict(Counter(_band(v) for v in by_id.values()))
    assert sum(got.values()) == len(by_id)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["V1", "V2", None]), st.integers(0, 5),
                          st.integers(0, 3), st.one_of(st.none(), st.floats(0, 200))),
                max_size=30))
def test_latest_reading_by_brute_force(spark, docs):
    rows, seen = [], {}
    for n, (veh, minute, idn, speed) in enumerate(docs):
        _id = f"{idn:02d}{n:022d}"
        rows.append((_id, T0 + dt.timedelta(minutes=minute), (veh, "gps"), speed, None, None, None))
        seen[veh] = max(seen.get(veh, (dt.datetime.min.replace(tzinfo=dt.timezone.utc), "")),
                        (T0 + dt.timedelta(minutes=minute), _id))
    df = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    got = {r.vehicle_id: (r.ts, r.speed) for r in telemetry.latest_reading_per_vehicle(df).collect()}
    by_id = {r[0]: r for r in rows}
    want = {veh: (ts, by_id[_id][3]) for veh, (ts, _id) in seen.items()}
    assert set(got) == set(want)
    for veh, (ts, speed) in want.items():
        assert got[veh][0].replace(tzinfo=dt.timezone.utc) == ts
        assert got[veh][1] == speed or (got[veh][1] is None and speed is None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3),
                          st.integers(0, 9)), max_size=30))
def test_hierarchy_level_one_is_sum_of_level_two(spark, rows):
    df = spark.createDataFrame(rows, "t string, d int, n int")
    out = reshape.hierarchy_totals(df, ["t", "d"], "n").collect()
    parents = {r.t: r.value for r in out if r.level == 1}
    children = defaultdict(int)
    for r in out:
        if r.level == 2:
            children[r.t] += r.value
    assert parents == dict(children)
    assert set(parents) == {t for t, _, _ in rows if t is not None}


@SETTINGS
@given(st.integers(1, 13))
def test_results_survive_repartitioning(spark, parts):
    base = spark.range(200).selectExpr(
        "id AS alert_id", "concat('V', id % 7) AS vehicle_id", "id % 5 AS driver_id",
        "IF(id % 3 = 0, 'speeding', 'low_fuel') AS alert_type",
        "element_at(array('High', 'Low', 'Medium'), CAST(id % 3 + 1 AS INT)) AS severity_level",
        "CAST(NULL AS TIMESTAMP) AS alert_timestamp")
    one = sorted(tuple(r) for r in safety.alert_statistics(base.coalesce(1)).collect())
    many = sorted(tuple(r) for r in safety.alert_statistics(base.repartition(parts)).collect())
    assert one == many


def test_sessions_do_not_depend_on_bucket_count(spark, data_root):
    from fleetscope.plans.tables import FleetData
    from tests.conftest import duck_for, normalise, rows_of, same_rows

    folder = f"{data_root}/odd"
    readings = FleetData(spark, folder).sensor_readings
    want = [tuple(normalise(v) for v in r)
            for r in duck_for(folder).execute(telemetry.VEHICLE_SESSIONS_SQL).fetchall()]
    for buckets in [1, 3, 8, 200]:
        got = rows_of(telemetry.vehicle_sessions(readings, num_buckets=buckets))
        assert same_rows(got, want), buckets


def test_sessions_split_strictly_after_the_gap(spark):
    t = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    offsets = [0, 30, 60, 91, 92]  # minutes: 30 apart stays, 31 apart splits
    rows = [(f"{i:024d}", t + dt.timedelta(minutes=m), ("V1", "gps"), float(i), None, None, None)
            for i, m in enumerate(offsets)]
    df = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    got = sorted((r.reading_count, r.avg_speed)
                 for r in telemetry.vehicle_sessions(df, num_buckets=3).collect())
    assert got == [(2, 3.5), (3, 1.0)]
