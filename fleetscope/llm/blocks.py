"""Comparing the members of a bucket in pieces of bounded size.

A bucket with many members is cut into blocks. Every pair of blocks becomes a
unit of work of its own, so however large a bucket is, no task holds more than
two blocks of it at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket in one block, on average.
BLOCK_ROWS = 256


def in_blocks(rows: DataFrame, bucket: str, member: str, size: str) -> DataFrame:
    """``rows`` sorted into units of work, given each bucket's number of rows in ``size``.

    Adds ``block`` and the unit's blocks ``first`` and ``second``. A unit with two
    different blocks is there to compare one with the other, and a unit with the
    same block twice to compare it with itself. Rows of a unit are consecutive.
    """
    n_blocks = F.ceil(F.col(size) / BLOCK_ROWS).cast("long")
    unit = [bucket, "first", "second"]
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(member), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("other", size)
        .repartition(*unit).sortWithinPartitions(*unit)
    )


def asking_blocks(rows: DataFrame, bucket: str, member: str, size: str, asking: str,
                  n_asking: str) -> DataFrame:
    """``rows`` sorted into units that compare some members of a bucket with all of them.

    ``asking`` tells the members that look for partners; ``size`` and ``n_asking``
    count all members and those. Adds the unit's ``first`` and ``second`` block and
    ``asks``, the row's part in the unit. A member is sent once for every block of
    asking ones (so once where they are few), and these once more for every block
    of members. Rows of a unit are consecutive.
    """
    n_first = F.ceil(F.col(size) / BLOCK_ROWS).cast("long")
    n_second = F.ceil(F.col(n_asking) / BLOCK_ROWS).cast("long")
    own = F.xxhash64(member)

    def units(n, first, second, asks: bool):
        return F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: F.struct(
            first(i).alias("first"), second(i).alias("second"), F.lit(asks).alias("asks")))

    answers = units(n_second, lambda i: F.pmod(own, n_first), lambda i: i, False)
    asks = units(n_first, lambda i: i, lambda i: F.pmod(own, n_second), True)
    unit = [bucket, "first", "second"]
    return (
        rows.withColumn("unit", F.explode(F.when(F.col(asking), F.concat(answers, asks))
                                          .otherwise(answers)))
        .select("*", "unit.*").drop("unit", size, asking, n_asking)
        .repartition(*unit).sortWithinPartitions(*unit)
    )


def whole_runs(batches: Iterator[pa.RecordBatch],
               keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables in which no run of rows with equal ``keys`` is cut, and where each run starts.

    The list of starts ends with the number of rows.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        changed = np.zeros(len(table) - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        rest = table.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest, [0, len(rest)]


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The consecutive rows with equal ``keys``, across the edges of batches."""
    for table, starts in whole_runs(batches, keys):
        for start, stop in zip(starts, starts[1:]):
            yield table.slice(start, stop - start)
