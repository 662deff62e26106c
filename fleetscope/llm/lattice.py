"""Near-duplicate embeddings by lattice hashing.

A random projection takes every unit vector to eight dimensions, where it is
rounded to the nearest point of the E8 lattice, the densest packing there is.
Several projections give several tables. Each vector is entered under its own
lattice point and under the neighbouring points closest to it, so a pair split by
a cell's wall still meets. Vectors that meet are compared exactly, in blocks.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.components import connected_components
from fleetscope.llm import blocks
from fleetscope.llm.blocks import in_blocks, whole_runs
from fleetscope.session import saved

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(blocks)

#: Tables, and neighbouring points that a vector is also entered under in each.
TABLES, PROBES = 24, 3
#: Projected distance of a pair at the threshold, in units where lattice points are sqrt(2) apart.
PAIR_DISTANCE = 0.35
#: Lattice points, each from a projection of its own, that make up a key: with one alone,
#: about a twelfth of all unrelated pairs would meet.
POINTS = 2


def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: from a point to each of its nearest neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1.0, 1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(signs) / 2 for signs in product((-1.0, 1.0), repeat=8)
              if np.prod(signs) > 0]
    return np.array(steps)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even coordinate sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1.0, -1.0)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 for every row: whole or half coordinates with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def lattice_keys(unit: np.ndarray, cosine: float, tables: int, points: int) -> np.ndarray:
    """For every unit vector its bucket keys: one row with (1 + PROBES) keys per table.

    With ``points`` above 1 a key joins several lattice points, and neighbours are
    tried in the first of them.
    """
    n, size = unit.shape
    apart = math.sqrt(2 - 2 * cosine) * math.sqrt(min(8, size) / size)
    rng = np.random.default_rng([size, 8])
    steps = neighbour_steps()
    weights = rng.integers(1, 2 ** 62, 8 * points) * 2 + 1
    keys = np.empty((n, tables, 1 + PROBES), np.int64)
    for table in range(tables):
        own = []
        for _ in range(points):
            base = np.linalg.qr(rng.standard_normal((size, min(8, size))))[0]
            x = np.zeros((n, 8))
            x[:, :base.shape[1]] = unit @ base * (PAIR_DISTANCE / apart)
            x += rng.uniform(0, 1, 8)
            own.append((x, nearest_lattice_point(x)))
        at = [np.hstack([p for _, p in own])]
        x, point = own[0]
        closest = np.argsort(-((x - point) @ steps.T), axis=1, kind="stable")[:, :PROBES]
        for k in range(PROBES):
            moved = at[0].copy()
            moved[:, :8] += steps[closest[:, k]]
            at.append(moved)
        for k, place in enumerate(at):
            keys[:, table, k] = (np.rint(place * 2).astype(np.int64) * weights).sum(axis=1) + table
    return keys.reshape(n, -1)


def _entered(vectors: DataFrame, cosine: float, tables: int, points: int) -> DataFrame:
    """Adds ``keys`` to the vectors."""
    def enter(batches):
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch["vector"]))
            keys = [None] * len(batch)
            flat = batch["vector"].flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                x = flat[starts[rows][:, None] + np.arange(size)]
                # Scaled first, so that squares of huge or tiny components stay finite.
                x = x / np.abs(x).max(axis=1, keepdims=True)
                found = lattice_keys(x / np.linalg.norm(x, axis=1, keepdims=True),
                                     cosine, tables, points)
                for row, own in zip(rows.tolist(), found):
                    keys[row] = own
            yield batch.append_column("keys", pa.array(keys, pa.list_(pa.int64())))

    schema = ", ".join(f"{n} {t}" for n, t in vectors.dtypes)
    return vectors.mapInArrow(enter, f"{schema}, keys array<long>")


def met_before(keys: pa.ListArray, key: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every pair of rows ``a, b`` whether they share one of their ``keys`` below ``key``."""
    rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    own = keys.take(pa.array(rows))
    values = own.flatten().to_numpy()
    owner = np.repeat(np.arange(len(rows)), np.asarray(pa.compute.list_value_length(own)))
    earlier = values < key
    _, code, count = np.unique(values[earlier], return_inverse=True, return_counts=True)
    useful = count > 1
    holds = np.zeros((len(rows), int(useful.sum())), np.float32)
    holds[owner[earlier][useful[code]], (np.cumsum(useful) - 1)[code[useful[code]]]] = 1
    return (holds @ holds.T)[place[:len(a)], place[len(a):]] > 0


def links_of(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray,
             first: np.ndarray) -> pa.RecordBatch:
    """``v, near, links`` for linked rows ``a, b``; only pairs that meet ``first`` here count."""
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a[first], copies[b[first]])
    np.add.at(links, b[first], copies[a[first]])
    near, before = ids.copy(), None
    while before is None or (near != before).any():
        before = near.copy()
        np.minimum.at(near, a, before[b])
        np.minimum.at(near, b, before[a])
    rows = np.flatnonzero((links > 0) | (near != ids))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[rows]), pa.array(near[rows]), pa.array(links[rows])],
        names=["v", "near", "links"])


def _compared(units: DataFrame, cosine: float) -> DataFrame:
    """``v, near, links`` from every unit of work.

    ``near`` is a vector of the same group of links, so that these rows connect what
    is linked. ``links`` counts the linked vectors, each pair where it first meets.
    """
    def compare(batches):
        # Most runs are short and without links: columns are converted once for many runs.
        for table, starts in whole_runs(batches, ["key", "first", "second"]):
            vectors = table["vector"].combine_chunks()
            flat = vectors.flatten().to_numpy()
            ends = np.cumsum([0, *pa.compute.list_value_length(vectors).to_numpy()]).tolist()
            columns = [table[c].to_numpy() for c in ("v", "copies", "block", "key")]
            own = table["first"].to_numpy() == table["second"].to_numpy()
            for start, stop in zip(starts, starts[1:]):
                if stop - start < 2:
                    continue
                x = flat[ends[start]:ends[stop]].reshape(stop - start, -1)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                near = x @ x.T >= cosine
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
                a, b = np.nonzero(np.triu(near))
                ids, copies, block, key = (c[start:stop] for c in columns)
                apart = (ids[a] != ids[b]) & (own[start] | (block[a] != block[b]))
                a, b = a[apart], b[apart]
                if len(a):
                    keys = table["keys"].slice(start, stop - start).combine_chunks()
                    yield links_of(ids, copies, a, b, ~met_before(keys, key[0], a, b))

    return units.mapInArrow(compare, "v long, near long, links long")


def near_embeddings(table: DataFrame, cosine: float = 0.98, tables: int = TABLES,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Links between embeddings of the same label with a cosine of at least ``cosine``.

    One row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is the vector itself). Cosines are taken in double
    precision. A vector links with nothing if it is null, zero, or holds a null or
    non-finite component, or if its label or id is null; nor do vectors of
    different length link. Rows that repeat are links of each other.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        & F.exists("vector", lambda x: x != 0))
    # Equal vectors are compared once: their smallest id stands for all of them.
    distinct = saved(usable.groupBy("label", "vector").agg(
        F.min("id").alias("v"), F.count("*").alias("copies")), "distinct-vectors")
    # Only vectors of one label and size may meet, so both are part of every key.
    entered = saved(
        _entered(distinct, cosine, tables, POINTS).withColumn(
            "keys", F.array_distinct(F.transform("keys", lambda k: F.xxhash64(
                "label", F.size("vector"), k)))).drop("label"),
        "lattice-keys")
    spread = entered.select("v", F.explode("keys").alias("key"))
    shared = spread.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    units = in_blocks(spread.join(shared, "key").join(entered, "v"), "key", "v", "n")
    found = saved(_compared(units, cosine), "embedding-links")
    groups = connected_components(found.select(F.col("v").alias("a"), F.col("near").alias("b")))
    classes = (
        distinct.join(found.groupBy("v").agg(F.sum("links").alias("links")), "v", "left")
        .join(groups.withColumnRenamed("id", "v"), "v", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                .alias("n_links"), F.coalesce("component", "v").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce(
            "n_links", F.lit(0).cast("long"))).otherwise(0).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
