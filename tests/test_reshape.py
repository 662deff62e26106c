"""Reshaping for tables and charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from fleetscope.operators import reshape


def test_flatten_keeps_lists_whole(spark):
    df = spark.createDataFrame([Row(a=Row(b=1), l=[1, 2])])
    out = reshape.flatten_documents(df)
    assert out.columns == ["a.b", "l"]
    assert out.count() == 1
    assert out.first()["l"] == [1, 2]


def test_coerce_only_all_iso_columns(spark):
    df = spark.createDataFrame([("2024-01-02", "2024-01-02", "2008"), (None, "VH001", "2009")],
                               "a string, b string, c string")
    out = reshape.coerce_timestamps(df)
    types = dict(out.dtypes)
    assert types == {"a": "timestamp", "b": "string", "c": "string"}
    first = out.orderBy("b").collect()[0]
    assert first.a.replace(tzinfo=None) == dt.datetime(2024, 1, 2)
    all_null = spark.createDataFrame([(None,)], "a string")
    assert dict(reshape.coerce_timestamps(all_null).dtypes) == {"a": "string"}


def test_pivot_mean_drops_null_keys_and_empty_rows(spark):
    df = spark.createDataFrame(
        [("a", "x", 1.0), ("a", "y", None), ("b", "x", None), (None, "x", 2.0), ("a", None, 3.0)],
        "r string, c string, v double")
    out = reshape.pivot_mean(df, "r", "c", "v")
    assert out.columns == ["r", "x"]
    assert [tuple(r) for r in out.collect()] == [("a", 1.0)]


def test_hierarchy_totals_levels(spark):
    df = spark.createDataFrame([("brake", 1, 2), ("brake", 2, 3), ("speed", 1, 5)],
                               "t string, d int, n int")
    got = {(r.level, r.t, r.d): r.value for r in reshape.hierarchy_totals(df, ["t", "d"], "n")
           .collect()}
    assert got == {(1, "brake", None): 5, (1, "speed", None): 5, (2, "brake", 1): 2,
                   (2, "brake", 2): 3, (2, "speed", 1): 5}


def test_category_shares_merge_labels(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 9)], "k string, v int")
    got = {r.k: (r.value, r.share) for r in reshape.category_shares(df, "k", "v").collect()}
    assert got == {"a": (3, 0.75), "b": (1, 0.25)}


def test_stacked_totals(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    assert {r.k: r.value for r in reshape.stacked_totals(df, "k", "v").collect()} == {"a": 3, "b": 1}
