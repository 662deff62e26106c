"""Streaming reads of exported files."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, *, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or a single exported file) of ``fmt`` files as a stream.

    New files are picked up in modification order. A single file is read
    through a one-file pattern of its folder, since the file source watches
    folders.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(f".{fmt}") and not _glob.has_magic(path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.load(path)
