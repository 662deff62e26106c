"""Balanced buckets for ordered work per key.

Some reports need each key's rows in order (sessions, next-event look-ups).
A window partitioned by the key alone sends a hot key's rows to one task.
Instead, rows are range-partitioned on (key, order...) into buckets whose
bounds Spark samples from the data, so every bucket holds a similar number of
rows and a hot key spans many buckets, each holding one ordered run of it.
Windows then run per (key, bucket), and a small per-(key, bucket) summary,
ordered by bucket, carries state across bucket edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

BUCKET = "bucket"


def balanced_buckets(df: DataFrame, key: str, order: Sequence[str],
                     num_buckets: int | None = None) -> DataFrame:
    """``df`` with a ``bucket`` column: ranges of (key, *order), ascending.

    For one key, a higher bucket holds later rows. The range bounds are
    sampled when the shuffle runs, so the result is checkpointed to the
    session's checkpoint folder: every later use (and every retry) sees the
    same assignment. ``order`` should end in a unique column so that ties
    cannot straddle a bucket edge unpredictably.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, key, *order)
        .withColumn(BUCKET, F.spark_partition_id())
        .checkpoint()
    )
