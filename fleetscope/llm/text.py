"""Column expressions and table helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(column: str) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is.

    ``lower`` is much faster than ``translate`` and agrees with it on texts
    without any character outside ASCII.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def unit_value(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(2 ** 53))


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values only."""
    return unit_value(F.xxhash64(*columns))


def free_prefix(*tables: DataFrame) -> str:
    """Underscores that no column of the tables starts with, for names of our own."""
    prefix = "_"
    while any(c.startswith(prefix) for t in tables for c in t.columns):
        prefix += "_"
    return prefix


def keep_listed(docs: DataFrame, keep: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``keep``, each id once.

    Rows without an id cannot be listed and all stay. Of rows that share an id
    the one with the smallest text stays; only such rows are compared.
    """
    ids = keep.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct()
    nameless = docs.where(F.col(id_col).isNull())
    pick = f"{free_prefix(docs)}pick"
    repeated = docs.select(id_col).groupBy(id_col).count().where("count > 1").select(id_col).dropna()
    kept = docs.join(ids, id_col, "left_semi")
    if not repeated.isEmpty():
        # dropDuplicates on sorted values would need every column to be orderable.
        copies = kept.join(repeated, id_col, "left_semi")
        smallest = copies.groupBy(id_col).agg(F.min(F.xxhash64(*docs.columns)).alias(pick))
        one_each = (copies.join(smallest, id_col)
                    .where(F.xxhash64(*[copies[c] for c in docs.columns]) == F.col(pick))
                    .dropDuplicates([id_col]).select(docs.columns))
        kept = kept.join(repeated, id_col, "left_anti").unionByName(one_each)
    return kept.select(docs.columns).unionByName(nameless)
