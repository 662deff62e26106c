"""Connected pools of drivers and vehicles.

Trips link a driver to a vehicle. Drivers and vehicles joined by a chain of
trips form one pool, labelled by the smallest driver id in it. Every pool has
a driver, since a node only exists through a trip that has both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.components import connected_components
from fleetscope.session import saved


def driver_vehicle_groups(trip: DataFrame) -> DataFrame:
    """One row per driver and vehicle: ``node_type, node_id, component``.

    ``component`` is the smallest driver id reachable through shared trips.
    Trips lacking either end are ignored; unknown ids are nodes like any other.
    Each vehicle ties its drivers to the smallest of them, so the graph that is
    searched holds drivers only and no more edges than distinct pairs.
    """
    pairs = saved(
        trip.where(F.col("driver_id").isNotNull() & F.col("vehicle_id").isNotNull())
        .select(F.col("driver_id").cast("long"), "vehicle_id").distinct(),
        "driver-vehicle-pairs")
    first = saved(pairs.groupBy("vehicle_id").agg(F.min("driver_id").alias("first_driver")),
                  "first-drivers")
    pools = saved(
        connected_components(pairs.join(first, "vehicle_id")
                             .select(F.col("driver_id").alias("a"),
                                     F.col("first_driver").alias("b"))),
        "driver-pools")
    drivers = pools.select(F.lit("driver").alias("node_type"),
                           F.col("id").cast("string").alias("node_id"), "component")
    vehicles = first.join(pools, first["first_driver"] == pools["id"]).select(
        F.lit("vehicle").alias("node_type"), F.col("vehicle_id").alias("node_id"), "component")
    return drivers.unionByName(vehicles)
