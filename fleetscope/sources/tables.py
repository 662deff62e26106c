"""Declared-schema reads of fleet tables and telemetry collections.

A *location* is a folder of exported files, a JDBC URL, a ``Database`` or a
``DocumentStore``. In a folder,
each dataset is one file or folder named by ``pattern`` (default
``{name}.parquet``); a namespace other than ``public`` (the default schema of a
relational database) is a sub-folder. Over JDBC, the namespace is the database
schema and the read is split into parallel range queries on the row id.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructType,
)

from fleetscope import schemas

DEFAULT_NAMESPACE = "public"
DEFAULT_PATTERN = "{name}.parquet"


# Deals rows out by a text id in PostgreSQL.
POSTGRES_TEXT_PART = "MOD(ABS(CAST(HASHTEXT({column}) AS BIGINT)), {parts}) = {part}"


@dataclass(frozen=True)
class Database:
    """Fleet tables in a relational database, for use wherever a location is asked for.

    ``properties`` go to the JDBC driver (user, password, ...). Tables are read in
    ``num_partitions`` parallel queries: ranges of a numeric id, or for a text id
    the rows that meet ``text_part``, a condition in the database's own SQL such as
    ``POSTGRES_TEXT_PART``; without one such a table is read by a single query.
    """

    url: str
    schema: str = DEFAULT_NAMESPACE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    num_partitions: int = 8
    text_part: str | None = None


@dataclass(frozen=True)
class DocumentStore:
    """Telemetry collections behind an installed Spark connector.

    ``fmt`` is the connector's name, ``options`` its settings, and
    ``collection_option`` the setting that names the collection to read.
    """

    fmt: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    collection_option: str = "collection"


def table_path(location: str, name: str, namespace: str | None = DEFAULT_NAMESPACE,
               pattern: str = DEFAULT_PATTERN) -> str:
    """The file path of dataset ``name`` under a folder location."""
    base = location.rstrip("/")
    if namespace and namespace != DEFAULT_NAMESPACE:
        base = f"{base}/{namespace}"
    return f"{base}/{pattern.format(name=name)}"


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Select the declared columns in order; fail if one is missing or differs.

    Nullability is not compared. Extra columns are dropped.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def _fits(found: DataType, declared: DataType) -> bool:
    """Whether every value of type ``found`` has its equal in ``declared``."""
    if isinstance(found, DecimalType) and isinstance(declared, DecimalType):
        return (found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    if isinstance(found, DecimalType) and isinstance(declared, LongType):
        return found.scale == 0 and found.precision <= 18
    return (found == declared
            or isinstance(found, IntegralType) and isinstance(declared, LongType)
            or isinstance(found, FloatType) and isinstance(declared, DoubleType))


def _read_database(spark: SparkSession, source: Database, name: str,
                   declared: StructType) -> DataFrame:
    table = f"{source.schema}.{name}" if source.schema else name
    props = dict(source.properties)
    id_col, parts = declared.fields[0].name, source.num_partitions
    split = {}
    if parts > 1 and isinstance(declared.fields[0].dataType, LongType):
        bounds = (
            spark.read.jdbc(source.url,
                            f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b",
                            properties=props)
            .first()
        )
        # Read by position: some databases upper-case unquoted aliases.
        if bounds is not None and bounds[0] is not None:
            split = {"column": id_col, "lowerBound": int(bounds[0]),
                     "upperBound": int(bounds[1]) + 1, "numPartitions": parts}
    elif parts > 1 and source.text_part:
        conditions = [source.text_part.format(column=id_col, parts=parts, part=i)
                      for i in range(parts)]
        split = {"predicates": [f"({conditions[0]}) OR {id_col} IS NULL", *conditions[1:]]}
    df = spark.read.jdbc(source.url, table, properties=props, **split)
    found = {f.name.lower(): f for f in df.schema.fields}
    problems = [f"missing column {f.name}" if f.name not in found else
                f"column {f.name} is {found[f.name].dataType.simpleString()}, "
                f"which does not fit {f.dataType.simpleString()}"
                for f in declared.fields
                if f.name not in found or not _fits(found[f.name].dataType, f.dataType)]
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(found[f.name].name).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


def read_table(spark: SparkSession, location: str | Database | DocumentStore, name: str,
               namespace: str | None = DEFAULT_NAMESPACE, *, fmt: str = "parquet",
               pattern: str = DEFAULT_PATTERN, strict: bool = False,
               jdbc_properties: Mapping[str, str] | None = None,
               num_partitions: int | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one fleet table or telemetry collection with its declared schema.

    With ``strict`` the stored schema is checked first (a footer read), and a
    missing column or a different type raises instead of failing mid-job. A
    database's columns are always checked: a type whose values might not all fit raises.
    ``options`` go to the reader as they are (for example a connector's
    settings, or ``recursiveFileLookup``).
    """
    declared = schemas.STORED_TABLES[name]
    if isinstance(location, DocumentStore):
        return spark.read.format(location.fmt).schema(declared).options(
            **{**location.options, location.collection_option: name}).load()
    if isinstance(location, str) and location.startswith("jdbc:"):
        location = Database(location, namespace or "", jdbc_properties or {}, num_partitions or 1)
    if isinstance(location, Database):
        return _read_database(spark, location, name, declared)
    path = table_path(location, name, namespace, pattern)
    if strict:
        return check_schema(spark.read.format(fmt).options(**dict(options or {})).load(path),
                            declared, name)
    reader = spark.read.schema(declared).options(**dict(options or {}))
    if fmt == "json":
        # A measure that is not a number reads as NULL; the rest of the
        # document is kept.
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def read_documents(spark: SparkSession, location: str | DocumentStore, name: str, *, fmt: str = "parquet",
                   pattern: str = DEFAULT_PATTERN,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a telemetry collection with its declared nested schema.

    Fields a document lacks read as NULL. Structs stay nested; column pruning
    still reaches inside them, so a report that needs ``meta.vehicle_id``
    reads only that leaf from Parquet.
    """
    if name not in schemas.TELEMETRY_COLLECTIONS:
        raise KeyError(f"{name} is not a telemetry collection")
    return read_table(spark, location, name, None, fmt=fmt, pattern=pattern, options=options)


def _write_and_count(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> int:
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path).count()


def load_fleet_tables(spark: SparkSession, location: str | Database, output: str,
                      namespace: str | None = DEFAULT_NAMESPACE, *, fmt: str = "parquet",
                      pattern: str = DEFAULT_PATTERN, out_fmt: str = "parquet",
                      jdbc_properties: Mapping[str, str] | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Copy the six fleet tables into ``output/<name>``, replacing earlier copies.

    Each table is read with its declared schema (a missing column or another
    type fails the job) and written unchanged: no row is dropped or added and
    text is kept byte for byte. Returns ``table_name, row_count`` with the
    number of rows written, counted from the written files.
    """
    rows = []
    for name in schemas.FLEET_TABLES:
        df = read_table(spark, location, name, namespace, fmt=fmt, pattern=pattern,
                        strict=True,
                        jdbc_properties=jdbc_properties, num_partitions=num_partitions)
        rows.append((name, _write_and_count(spark, df, f"{output.rstrip('/')}/{name}", out_fmt)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def ingest_telemetry_documents(spark: SparkSession, location: str, output: str, *,
                               fmt: str = "parquet", pattern: str = DEFAULT_PATTERN,
                               out_fmt: str = "parquet") -> DataFrame:
    """Write each telemetry collection once per document to ``output/<name>``.

    Collections are read with their declared nested schemas. Same-``_id``
    copies from overlapping extracts are identical, so one is kept; documents
    a device re-sent under a new ``_id`` are kept. Earlier copies of the
    output are replaced. Returns ``collection, rows_read, documents_written``.
    """
    results = []
    for name in schemas.TELEMETRY_COLLECTIONS:
        df = read_documents(spark, location, name, fmt=fmt, pattern=pattern)
        rows_read = df.count()
        written = _write_and_count(spark, df.dropDuplicates(["_id"]),
                                   f"{output.rstrip('/')}/{name}", out_fmt)
        results.append((name, rows_read, written))
    return spark.createDataFrame(
        results, "collection string, rows_read bigint, documents_written bigint"
    )


# Rows copied per fleet table: every row read is written.
FLEET_TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in schemas.FLEET_TABLES
)

# Rows read and distinct documents written per telemetry collection.
TELEMETRY_DOCUMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS collection, CAST(COUNT(*) AS BIGINT) AS rows_read,"
    f" CAST(COUNT(DISTINCT _id) AS BIGINT) AS documents_written FROM {name}"
    for name in schemas.TELEMETRY_COLLECTIONS
)
