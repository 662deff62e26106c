"""Column profiles, repaired vehicle ids and folded maintenance types on made-up rows."""

from __future__ import annotations

from fleetscope.operators import stored
from tests.conftest import rows_of, same_rows


def test_profile_counts_nested_fields_and_odd_values(spark):
    nan = float("nan")
    rows = [(1, "a", ("x",), 0.0), (2, "A", (None,), -0.0), (3, "a ", None, nan), (4, None, ("x",), nan)]
    table = spark.createDataFrame(rows, "id long, name string, meta struct<tag: string>, v double")
    got = rows_of(stored.profile_tables({"t": table, "empty": table.limit(0).select("id")}))
    assert same_rows(got, [
        ("t", "id", 4, 0, 4, True), ("t", "name", 4, 1, 3, False), ("t", "meta.tag", 4, 2, 1, False),
        ("t", "v", 4, 0, 2, False), ("empty", "id", 0, 0, 0, False)])


def test_repair_changes_only_unmistakable_ids(spark):
    vehicle = spark.createDataFrame([("V1",), ("V2",), ("v2",), (None,)], "vehicle_id string")
    ids = ["V1", " v1 ", "v1\n", "V2", "V2 ", "V3", None, ""]
    records = spark.createDataFrame(list(enumerate(ids)), "trip_id long, vehicle_id string")
    repaired = stored.repair_vehicle_ids(records, vehicle)
    after = {r.trip_id: r.vehicle_id for r in repaired.collect()}
    assert after == dict(enumerate(["V1", "V1", "V1", "V2", "V2 ", "V3", None, ""]))
    changes = rows_of(stored.vehicle_id_changes(repaired, "trip", "trip_id"))
    assert same_rows(changes, [("trip", 1, ids[1], "V1"), ("trip", 2, ids[2], "V1")])
