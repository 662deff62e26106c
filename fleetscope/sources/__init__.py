"""Readers and writers for fleet tables and telemetry documents."""

from fleetscope.sources.extracts import merge_extract, read_merged
from fleetscope.sources.overview import dataset_overview
from fleetscope.sources.tables import (
    check_schema,
    ingest_telemetry_documents,
    load_fleet_tables,
    read_documents,
    read_table,
    table_path,
)
from fleetscope.sources.timeseries import partition_readings_by_date, read_since

__all__ = [
    "check_schema",
    "merge_extract",
    "read_documents",
    "read_merged",
    "read_since",
    "read_table",
    "table_path",
]
