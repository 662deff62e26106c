"""Lazy access to the nine datasets of one location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schemas
from fleetscope.sources.tables import Database, DocumentStore, read_documents, read_table


@dataclass(frozen=True)
class LiveFleet:
    """A location whose fleet tables and telemetry are kept in different places.

    Every report job takes one in place of a folder. Jobs that list files (the
    live views and the dataset overview) need a folder.
    """

    tables: Database | str
    documents: DocumentStore | str


class FleetData:
    """The datasets stored under one location, read on first use."""

    def __init__(self, spark: SparkSession, location: str | Database | LiveFleet,
                 namespace: str | None = None) -> None:
        self.spark = spark
        self.location = location if isinstance(location, LiveFleet) else LiveFleet(location, location)
        self.namespace = namespace

    def table(self, name: str) -> DataFrame:
        if name in schemas.TELEMETRY_COLLECTIONS:
            return self.documents(name)
        return read_table(self.spark, self.location.tables, name, self.namespace)

    def documents(self, name: str) -> DataFrame:
        return read_documents(self.spark, self.location.documents, name)

    @property
    def vehicle(self) -> DataFrame:
        return self.table("vehicle")

    @property
    def driver(self) -> DataFrame:
        return self.table("driver")

    @property
    def trip(self) -> DataFrame:
        return self.table("trip")

    @property
    def trip_end(self) -> DataFrame:
        return self.table("trip_end")

    @property
    def alert(self) -> DataFrame:
        return self.table("alert")

    @property
    def maintenance(self) -> DataFrame:
        return self.table("maintenance")

    @property
    def sensor(self) -> DataFrame:
        return self.table("sensor")

    @property
    def sensor_readings(self) -> DataFrame:
        return self.documents("sensor_readings")

    @property
    def behavior(self) -> DataFrame:
        return self.documents("behavior")

    @property
    def env_readings(self) -> DataFrame:
        return self.documents("env_readings")


def register_views(spark: SparkSession, location: str, namespace: str | None = None,
                   prefix: str = "") -> list[str]:
    """Register the nine datasets of ``location`` as Spark SQL temporary views.

    Each view reads its dataset with the declared schema (telemetry stays
    nested, so SQL reaches ``meta.vehicle_id`` and the like), under its
    dataset name with an optional ``prefix``. Returns the view names.
    """
    data = FleetData(spark, location, namespace)
    names = []
    for name in schemas.FLEET_TABLES:
        data.table(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name in schemas.TELEMETRY_COLLECTIONS:
        data.documents(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
