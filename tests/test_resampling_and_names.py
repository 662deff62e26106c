"""Resampled telemetry and similar names over rows built for the test."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from fleetscope import schemas
from fleetscope.operators.resampling import resampled_telemetry
from fleetscope.operators.similar_names import possible_duplicate_drivers
from fleetscope.plans.tables import FleetData
from tests.conftest import same_rows

END = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)


def test_neighbours_on_both_sides_of_the_grid(spark):
    def reading(name, hours, speed=None, voltage=None, vehicle="V1"):
        return (name, END - dt.timedelta(hours=hours), (vehicle, None), speed, None, None, (voltage,))

    rows = [reading("a", 100, 10.0), reading("a", 100, 10.0), reading("b", 20, 90.0),
            reading("c", 20, 110.0), reading("d", 10.5, 0.0), reading("e", 0, 21.0),
            reading("nan", 15, float("nan")), reading("inf", 15, float("inf")),
            reading("late", -1, 500.0), reading("v", 5.25, voltage=12.0), reading("w", 4.75, voltage=13.0)]
    vehicle = spark.createDataFrame([("V1",), ("idle",)], "vehicle_id string")
    found = resampled_telemetry(vehicle, spark.createDataFrame(rows, schemas.SENSOR_READINGS), END, 1)
    by_hour = {(r.vehicle_id, int((END - r.hour.replace(tzinfo=dt.timezone.utc)).total_seconds()
                                  // 3600)): r for r in found.collect()}
    assert len(by_hour) == 48 and {h for _, h in by_hour} == set(range(1, 25))
    speeds = {h: by_hour["V1", h].speed for h in (24, 20, 11, 10, 1)}
    assert {h: round(v, 6) for h, v in speeds.items()} == {
        24: 95.5, 20: 100.0, 11: round(100 * 0.5 / 9.5, 6), 10: 1.0, 1: 19.0}
    voltages = {h: by_hour["V1", h].voltage for h in range(1, 25)}
    assert voltages.pop(5) == 12.5 and set(voltages.values()) == {None}
    assert by_hour["idle", 3][2:] == (None, None, None, None)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plainly_compared(drivers, most):
    plain = {i: unicodedata.normalize("NFC", unicodedata.normalize("NFC", n).lower()).strip()
             for i, n in drivers if n}
    names = dict(drivers)
    return [(a, names[a], b, names[b], d) for a in plain for b in plain
            if a < b and plain[a] and plain[b] and (d := edits(plain[a], plain[b])) <= most]


def test_equal_to_comparing_all_names(spark, data_root):
    rng = random.Random(9)
    # Made-up names: short ones, copies with typing errors, accents in both forms.
    names = ["José Núñez", unicodedata.normalize("NFD", "José Núñez"), " JOSE NUNEZ ", "Al", "A", "",
             "  ", None, "İnci", "anna-lena", "anna lena", "bo", "xy", "abc", "cab", "😀 Kim", "Kim"]
    for _ in range(60):
        name = "".join(rng.choices("abné ", k=rng.randint(1, 9)))
        names += [name, name[:3] + rng.choice("abx") + name[3:]]
    drivers = [(i * 3, n) for i, n in enumerate(names)]
    table = spark.createDataFrame(drivers, "driver_id long, name string")
    for most in (1, 2):
        found = list(map(tuple, possible_duplicate_drivers(table, most).collect()))
        assert same_rows(found, plainly_compared(drivers, most))
    stored = FleetData(spark, f"{data_root}/sf0.01").driver.select("driver_id", "name")
    assert same_rows(list(map(tuple, possible_duplicate_drivers(stored).collect())),
                     plainly_compared([tuple(r) for r in stored.collect()], 2))


def test_shortened_names_are_never_sent_whole_to_every_executor(spark):
    # The list is a hundred times as large as the names, whose size the planner goes by.
    table = spark.createDataFrame([(1, "Made Up"), (2, "Made Upp")], "driver_id long, name string")
    plan = spark._jvm.PythonSQLUtils.explainString(
        possible_duplicate_drivers(table)._jdf.queryExecution(), "simple")
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan
