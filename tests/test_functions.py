"""Column helpers and readers against Spark's own semantics and the stored tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import months_before, parse_instant
from fleetscope.operators.reshape import flatten_documents
from fleetscope.sources import tables


@settings(max_examples=20, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dates(min_value=dt.date(1901, 1, 1), max_value=dt.date(2099, 12, 31)),
                min_size=1, max_size=20),
       st.integers(0, 30))
def test_months_before_equals_add_months(spark, days, months):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    spark_says = [r[0] for r in df.select(F.add_months("d", -months)).collect()]
    assert [months_before(d, months) for d in days] == spark_says


def test_parse_instant_reads_zone_less_text_as_utc():
    assert parse_instant("2024-04-01T00:00:00") == dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    assert parse_instant("2024-04-01T02:00:00+02:00") == dt.datetime(2024, 4, 1,
                                                                     tzinfo=dt.timezone.utc)
    assert parse_instant(dt.date(2024, 4, 1)).hour == 0


def test_stored_tables_have_the_declared_schemas(spark, data_root):
    for folder in ["sf0.001", "odd"]:
        for name in schemas.ALL_DATASETS:
            df = tables.read_table(spark, f"{data_root}/{folder}", name, None, strict=True)
            assert df.schema.fieldNames() == schemas.ALL_DATASETS[name].fieldNames()


def test_flattened_readings_keep_every_row(spark, data_root):
    readings = tables.read_documents(spark, f"{data_root}/odd", "sensor_readings")
    flat = flatten_documents(readings)
    assert flat.columns == ["_id", "ts", "meta.vehicle_id", "meta.sensor_type", "speed",
                            "fuel_level", "engine_temp", "readings.voltage"]
    assert flat.count() == readings.count()
    nested_nulls = readings.where("meta IS NULL").count()
    assert flat.where("`meta.vehicle_id` IS NULL").count() >= nested_nulls
