"""Comparing two exports of a table."""

from __future__ import annotations

import random

import pytest

from fleetscope.sources.exports import changed_records, differing_ranges, save_export

SCHEMA = "id long, name string, km double, tags array<string>"


def plainly_compared(earlier, later):
    names = ["name", "km", "tags"]
    before, after = ({r[0]: r[1:] for r in rows} for rows in (earlier, later))
    out = [(k, "added", []) for k in after.keys() - before]
    out += [(k, "removed", []) for k in before.keys() - after]
    for k in before.keys() & after:
        differing = sorted(n for n, x, y in zip(names, before[k], after[k]) if x != y)
        out += [(k, "changed", differing)] if differing else []
    return sorted(out)


@pytest.fixture
def exports(spark, scratch):
    rng = random.Random(4)
    earlier = [(i, rng.choice(["a", "A", None]), rng.choice([None, 0.0, 1.5]),
                rng.choice([None, [], ["x"]])) for i in range(-50, 1000)]
    later = [r for r in earlier if r[0] % 97] + [(i, "new", None, None) for i in range(2000, 2005)]
    # A null that moves to the next column, and text that differs by white space only.
    later[300:303] = [(later[300][0], None, 1.5, None), (later[301][0], "a ", None, ["x"]),
                      (later[302][0], later[302][1], None, [])]
    for name, rows in (("earlier", earlier), ("later", later)):
        shuffled = rng.sample(rows, len(rows))
        save_export(spark.createDataFrame(shuffled, SCHEMA), "id", f"{scratch}/{name}", 100)
    return f"{scratch}/earlier", f"{scratch}/later", earlier, later


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_equal_to_comparing_every_record(spark, exports):
    a, b, earlier, later = exports
    assert rows(changed_records(spark, a, b, "id")) == plainly_compared(earlier, later)
    assert changed_records(spark, a, a, "id").count() == 0
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(changed_records(spark, b, a, "id")) == sorted(
        (k, swapped[c], columns) for k, c, columns in plainly_compared(earlier, later))


def test_only_differing_ranges_are_read(spark, scratch):
    table = spark.range(100_000).selectExpr("id", "id % 7 AS km", "CAST(NULL AS STRING) AS note")
    save_export(table, "id", f"{scratch}/a", 10_000)
    save_export(table.withColumn("note", table.id.isin(31_000, 99_999).cast("string")).withColumn(
        "note", table.id.isin(31_000, 99_999).cast("int").cast("string")).replace(
            "0", None, "note"), "id", f"{scratch}/b", 10_000)
    assert sorted(differing_ranges(spark, f"{scratch}/a", f"{scratch}/b")) == [3, 9]
    found = changed_records(spark, f"{scratch}/a", f"{scratch}/b", "id")
    assert rows(found) == [(31_000, "changed", ["note"]), (99_999, "changed", ["note"])]
    filters = found._jdf.queryExecution().optimizedPlan().toString()
    assert filters.count("key_range") >= 2


def test_moved_nulls_empty_exports_and_unlike_ranges(spark, scratch):
    schema = "id long, a string, b string"
    for name, data, size in (("x", [(1, "v", None), (None, "n", "n")], 10), ("y", [(1, None, "v")], 10),
                             ("none", [], 10), ("wide", [(1, "v", None)], 20)):
        save_export(spark.createDataFrame(data, schema), "id", f"{scratch}/{name}", size)
    compared = [rows(changed_records(spark, f"{scratch}/{a}", f"{scratch}/{b}", "id"))
                for a, b in (("x", "y"), ("none", "x"), ("x", "none"))]
    assert compared == [[(1, "changed", ["a", "b"])], [(1, "added", [])], [(1, "removed", [])]]
    with pytest.raises(ValueError):
        changed_records(spark, f"{scratch}/x", f"{scratch}/wide", "id")
