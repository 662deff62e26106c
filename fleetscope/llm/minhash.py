"""Near-duplicate documents by MinHash.

One hash per five-word shingle fills the bins of a one-permutation MinHash;
empty bins borrow from others by optimal densification. Bands of four bins are
bucket keys. Within a bucket every document is first compared with one of them
only, which forms stars instead of all pairs. What a star leaves in separate
groups is then compared in blocks of bounded size, and only a link that would join
two groups goes on. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.components import connected_components
from fleetscope.llm import blocks
from fleetscope.llm.blocks import asking_blocks, runs
from fleetscope.llm.text import whole_text
from fleetscope.session import saved

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(blocks)

#: A pair at the threshold shares no band with a chance of (1 - 0.75**4)**32, about 5 in a million.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word sequences of ``width`` words.

    Words are split at ASCII white space after lower-casing A to Z. A text with
    fewer words is one sequence; one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = _mixed(total + hashes[i:len(words) - width + 1 + i])
    return np.unique(total)


def donor_table(bins: int = BINS, attempts: int = 4096) -> np.ndarray:
    """For every attempt and empty bin the bin to borrow from: the same for all documents."""
    return np.random.default_rng(5).integers(0, bins, (attempts, bins))


def signature(shingles: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin borrows from the first full one it tries."""
    bins = np.full(donors.shape[1], _EMPTY)
    # The set is sorted, so the last one written to a bin is its smallest.
    bins[(shingles % np.uint64(len(bins)))[::-1].astype(np.intp)] = shingles[::-1]
    full = bins != _EMPTY
    found = bins.copy()
    waiting = np.flatnonzero(~full)
    for first, last in ((0, 32), (32, len(donors))):
        if len(waiting):
            tried = full[donors[first:last, waiting]]
            hit, attempt = tried.any(axis=0), first + tried.argmax(axis=0)
            source = donors[attempt, waiting]
            # Marked by the attempt, so that a borrowed value differs from one of the bin's own.
            found[waiting[hit]] = _mixed(bins[source] + attempt.astype(np.uint64))[hit]
            waiting = waiting[~hit]
    if len(waiting):
        found[waiting] = bins[full][0]
    return found


def _signed(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, digest, bands``; the last two are null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        donors = donor_table()
        places = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    bands.append(None)
                    continue
                bins = signature(shingles, donors)
                key = places
                for column in bins.reshape(BANDS, ROWS).T:
                    key = _mixed(key + column)
                digests.append(xxh3_128_digest(shingles.tobytes()))
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(
        sign, "id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """``id, shingles, short``: the full sets, and their lower halves packed in 32 bits each."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                 pa.array([x.astype(np.uint32).tobytes() for x in sets], pa.binary())],
                names=["id", "shingles", "short"])

    return docs.mapInArrow(collect, "id long, shingles array<long>, short binary")


def shared_values(sets: list[np.ndarray], asking: np.ndarray) -> np.ndarray:
    """How many values each ``asking`` set shares with every set, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    useful = np.bincount(code) > 1
    owner, code = owner[useful[code]], (np.cumsum(useful) - 1)[code[useful[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(asking), len(sets)), np.float32)
    width = 4096  # values at a time, which bounds the memory for sets of any size
    for first in range(0, int(useful.sum()), width):
        start, stop = np.searchsorted(code, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[start:stop], code[start:stop] - first] = 1
        shared += holds[asking] @ holds.T
    return shared


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shared shingles are at least ``percent`` of their union."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b", shared.alias("shared"))
        .where(F.col("shared") * 100 >= union * percent)
        .select("a", "b")
    )


def _left_over_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame,
                     percent: int) -> DataFrame:
    """Pairs in a shared bucket that would join groups which the stars left apart.

    Shares are counted on 32-bit values, which can only overstate them, so no link
    is missed. One pair is enough to join a document to a group.
    """
    grouped = members.join(groups.toDF("v", "found"), "v", "left").select(
        "bucket", "v", F.coalesce("found", "v").alias("group"))
    # Members of a bucket's commonest group are already together: only others ask.
    open_buckets = (
        grouped.groupBy("bucket", "group").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("main"))
        .where("main.n < size")
        .select("bucket", "size", (F.col("size") - F.col("main.n")).alias("n_asking"),
                F.col("main.group").alias("main")))
    rows = (grouped.join(open_buckets, "bucket")
            .withColumn("asking", F.col("group") != F.col("main")).drop("main")
            .join(sets.select(F.col("id").alias("v"), "short"), "v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["bucket", "first", "second"]):
            ids, group = run["v"].to_numpy(), run["group"].to_numpy()
            asks = run["asks"].to_numpy(zero_copy_only=False).astype(bool)
            asking = np.flatnonzero(asks)
            if not len(asking):
                continue
            sets = [np.frombuffer(x, np.uint32) for x in run["short"].to_pylist()]
            size = np.array([len(x) for x in sets])
            shared = shared_values(sets, asking)
            union = size[asking][:, None] + size - shared
            near = (100 * shared >= percent * union) & (group[asking][:, None] != group) & ~asks
            a, b = np.nonzero(near)
            if len(a):
                _, first = np.unique(np.stack([a, group[b]]), axis=1, return_index=True)
                a, b = ids[asking[a[first]]], ids[b[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return (asking_blocks(rows, "bucket", "v", "size", "asking", "n_asking")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Two documents are linked when at least ``percent`` of their joint five-word
    shingles are shared. One row per input row: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is the document itself). Texts without words and null
    texts are linked with nothing. Rows that share an id are one document. A row
    without an id can be in no group: its ``component_id`` is null and it is kept.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    signed = saved(_signed(source), "minhash-signatures")
    named = signed.where("id IS NOT NULL AND digest IS NOT NULL")
    # Equal sets need one comparison only: their smallest id stands for all of them.
    classes = saved(named.groupBy("digest").agg(F.min("id").alias("v")), "equal-shingle-sets")
    copies = named.join(classes, "digest").where("id != v").select(
        F.col("v").alias("a"), F.col("id").alias("b"))
    distinct = named.join(classes, (named["digest"] == classes["digest"])
                          & (named["id"] == classes["v"]), "left_semi")
    spread = distinct.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    stars = (spread.groupBy("bucket")
             .agg(F.min("id").alias("centre"), F.min_by("n_shingles", "id").alias("n_centre"),
                  F.max("id").alias("last"))
             .where("centre < last").drop("last"))
    members = saved(spread.join(stars, "bucket").select(
        "bucket", "centre", "n_centre", F.col("id").alias("v"), "n_shingles"), "minhash-buckets")
    wanted = saved(members.select(F.col("v").alias("id")).distinct(), "bucket-members")
    sets = saved(_sets(source.join(wanted, "id", "left_semi")), "shingle-sets")
    # Sets whose sizes are too far apart cannot be linked, and need not be fetched.
    alike = (F.least("n_centre", "n_shingles") * 100
             >= F.greatest("n_centre", "n_shingles") * percent)
    star_pairs = members.where((F.col("centre") < F.col("v")) & alike).select(
        F.col("centre").alias("a"), F.col("v").alias("b")).distinct()
    star_links = saved(_confirmed(star_pairs, sets, percent), "star-links")
    left_over = _left_over_pairs(members.where("centre < v").select("bucket", "v"),
                                 connected_components(star_links), sets, percent)
    links = star_links.unionByName(_confirmed(left_over, sets, percent)).unionByName(copies)
    groups = connected_components(links).withColumnRenamed("component", "found")
    return signed.join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("found", "id").alias("component_id"),
        F.coalesce(F.col("found") == F.col("id"), F.lit(True)).alias("kept"))
