"""Driving sessions of a stream of readings.

A session is a span of time with what was measured in it, and a single reading
is the shortest span. Spans that lie within the gap of each other merge, in
any order: so each micro-batch stores the spans of its own new readings, and the
sessions are those spans merged, with late readings in their place.

Spans are put in order in balanced buckets, so that no task needs all readings
or all sessions of a vehicle, however much of the data it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.buckets import BUCKET, balanced_buckets
from fleetscope.streaming.arrivals import MergedView


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Spans of a vehicle merged where one starts at most ``gap_minutes`` after those before end.

    Columns: ``vehicle_id``, ``first_us`` and ``last_us`` (microseconds),
    ``readings``, ``speed_sum`` and ``speeds`` (how many speeds were summed).
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = balanced_buckets(spans, "vehicle_id", ["first_us", "last_us"])
    buckets_before = Window.partitionBy("vehicle_id").orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("vehicle_id", BUCKET).orderBy("first_us", "last_us")
    rows_before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A range, not rows: equal spans belong together, in whatever order they come.
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def carried(table: DataFrame, column: str, name: str) -> DataFrame:
        """The greatest ``column`` of the vehicle's earlier buckets, for every bucket."""
        return (table.groupBy("vehicle_id", BUCKET).agg(F.max(column).alias(name))
                .withColumn(name, F.max(name).over(buckets_before)))

    reach = F.greatest("reached", F.max("last_us").over(rows_before))
    opened = rows.join(carried(rows, "last_us", "reached"), ["vehicle_id", BUCKET]).withColumn(
        "opens", F.when(reach.isNull() | (F.col("first_us") - reach > gap), F.col("first_us")))
    named = opened.join(carried(opened, "opens", "open_before"), ["vehicle_id", BUCKET]).withColumn(
        "session", F.greatest("open_before", F.max("opens").over(so_far)))
    return named.groupBy("vehicle_id", "session").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.sum("readings").alias("readings"), F.sum("speed_sum").alias("speed_sum"),
        F.sum("speeds").alias("speeds"),
    ).drop("session")


def vehicle_sessions(gap_minutes: int = 30) -> MergedView:
    """Sessions per vehicle, split where its GPS readings pause for over ``gap_minutes``."""
    def single_readings(docs: DataFrame) -> DataFrame:
        time = F.unix_micros("ts")
        return docs.select(
            "vehicle_id", time.alias("first_us"), time.alias("last_us"),
            F.lit(1).cast("bigint").alias("readings"), F.col("speed").alias("speed_sum"),
            F.col("speed").isNotNull().cast("bigint").alias("speeds"))

    return MergedView(
        choose=lambda readings: readings.where(
            (F.col("meta.sensor_type") == "gps") & F.col("meta.vehicle_id").isNotNull()
        ).select("_id", "ts", F.col("meta.vehicle_id").alias("vehicle_id"), "speed"),
        summarise=lambda docs: merge_spans(single_readings(docs), gap_minutes),
        merge=lambda spans: merge_spans(spans, gap_minutes),
        finish=lambda merged: merged.select(
            "vehicle_id", F.timestamp_micros("first_us").alias("session_start"),
            F.timestamp_micros("last_us").alias("session_end"),
            F.col("readings").alias("reading_count"),
            F.try_divide("speed_sum", "speeds").alias("avg_speed")),
    )
