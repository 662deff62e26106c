"""Reshaping of report results for tables and charts.

A dashboard flattens nested results into dotted columns, guesses which text
columns hold times, and lets its charts aggregate: a heat map averages into a
matrix, a tree map sums up a hierarchy, a pie divides by the total, stacked
bars add up bars that share an x. These functions do that arithmetic as Spark
jobs, so a result never has to be collected first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _leaves(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType) and field.dataType.fields:
            out.extend(_leaves(field.dataType, path))
        else:
            out.append(path)
    return out


def flatten_documents(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into columns named by their path (``a.b``).

    Arrays and maps are kept as single columns, not exploded, so the row
    count never changes. One ``select``; no data is moved.
    """
    cols: list[Column] = []
    for path in _leaves(df.schema):
        col = F.col(f"`{path[0]}`")
        for part in path[1:]:
            col = col.getField(part)
        cols.append(col.alias(sep.join(path)))
    return df.select(*cols)


# A value counts as a time only if it starts with an ISO calendar date.
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"
_HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def _parse_utc(text: Column) -> Column:
    """Parse ISO text to a timestamp; text without a zone offset is UTC."""
    with_offset = F.try_to_timestamp(text)
    wall_clock = text.try_cast("timestamp_ntz")
    # With the zone written out, an hour that the session's zone skips or repeats stays right.
    as_utc = F.concat(wall_clock.cast("string"), F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_HAS_OFFSET), with_offset).otherwise(as_utc)


def coerce_timestamps(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert text columns whose every value is an ISO date or time.

    A candidate column converts only if it has at least one non-NULL value and
    every non-NULL value starts with ``yyyy-MM-dd`` and parses; otherwise it
    is left as it is. Bare numbers such as ``2008`` are not dates. Deciding
    needs one aggregation job over all candidates at once; the conversion is a
    single ``select``.
    """
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, StringType) and (columns is None or f.name in columns)]
    if not names:
        return df
    checks = []
    for i, name in enumerate(names):
        value = F.col(f"`{name}`")
        ok = value.rlike(ISO_DATE_PREFIX) & _parse_utc(value).isNotNull()
        checks.append(F.count(value).alias(f"n{i}"))
        checks.append(F.count_if(value.isNotNull() & ~ok).alias(f"bad{i}"))
    stats = df.agg(*checks).first()
    convert = {name for i, name in enumerate(names) if stats[f"n{i}"] > 0 and stats[f"bad{i}"] == 0}
    return df.select(*[
        _parse_utc(F.col(f"`{f.name}`")).alias(f.name) if f.name in convert else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def pivot_mean(df: DataFrame, rows: str, cols: str, values: str,
               col_values: Sequence[object] | None = None) -> DataFrame:
    """Matrix of means, one row per ``rows`` value and one column per ``cols``.

    Like a heat map built from a data frame: rows with a NULL key or value are
    dropped, and a row or column left entirely empty does not appear. Passing
    ``col_values`` fixes the columns (and saves the job that finds them).
    """
    clean = df.dropna(subset=[rows, cols, values])
    grouped = clean.groupBy(rows)
    matrix = grouped.pivot(cols, list(col_values)) if col_values is not None else grouped.pivot(cols)
    out = matrix.agg(F.avg(values))
    value_cols = [c for c in out.columns if c != rows]
    if not value_cols:
        return out
    return out.where(F.coalesce(*[F.col(f"`{c}`") for c in value_cols]).isNotNull())


def hierarchy_totals(df: DataFrame, path: Sequence[str], values: str) -> DataFrame:
    """Sums at every level of a hierarchy, as a tree map draws them.

    Returns the path columns, ``level`` (1 for the first path column alone, 2
    for the first two, ...) and ``value``. Levels below a row are NULL. There
    is no grand total. Rows with a NULL path member are left out, since a tree
    map cannot place them.
    """
    clean = df.dropna(subset=list(path))
    out = clean.rollup(*path).agg(
        F.sum(values).alias("value"), F.grouping_id().alias("_gid")
    )
    depth = len(path)
    # grouping_id has one bit per path column, set when the column is rolled up.
    level = F.lit(depth)
    for i in range(depth):
        level = level - F.col("_gid").bitwiseAND(F.lit(1 << (depth - 1 - i))).cast("boolean").cast("int")
    return out.where(F.col("_gid") != F.lit((1 << depth) - 1)).select(
        level.cast("int").alias("level"), *path, "value"
    )


def category_shares(df: DataFrame, names: str, values: str) -> DataFrame:
    """Merge repeated labels and give each its fraction of the total, as a pie.

    Rows with a NULL label are left out. The total is a window over the
    merged labels, which number as many as the categories, not the data.
    """
    merged = df.where(F.col(names).isNotNull()).groupBy(names).agg(F.sum(values).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    return merged.select(
        names, "value", F.try_divide(F.col("value").cast("double"), total.cast("double")).alias("share")
    )


def stacked_totals(df: DataFrame, x: str, y: str) -> DataFrame:
    """Total height of the bars that share an ``x``, as stacked bars show."""
    return df.groupBy(x).agg(F.sum(y).alias("value"))
