"""Exact, near and embedding duplicates against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import exact_dedup, lattice, minhash
from fleetscope.llm.blocks import BLOCK_ROWS, asking_blocks
from fleetscope.llm.exact_dedup import exact_duplicates
from fleetscope.llm.lattice import near_embeddings
from fleetscope.llm.minhash import near_duplicates


def components(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(spark):
    rng = random.Random(1)
    texts = [None, "", "Abc", "aBC", "É", "é", "x\x00", *["copy"] * 400, *["Copy"] * 100,
             *[f"text {rng.randint(0, 300)}" for _ in range(600)]]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0, "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, id int, keep_id string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(ascii_lower(text), []).append(i)
    rows = exact_duplicates(docs.repartition(7)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        key = ascii_lower(texts[r["doc_id"]])
        assert (r["keep_id"], r["group_size"]) == (max(groups[key]), len(groups[key]))
        assert r["kept"] == (r["doc_id"] == r["keep_id"])
        assert r["text_sha256"] == hashlib.sha256(key.encode()).hexdigest()
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_frequent_texts_are_found_in_every_case(spark):
    ids = spark.range(40_000).selectExpr("xxhash64(if(id % 3 = 0, -1, id)) AS short")
    found = {r["short"] for r in exact_dedup.frequent_values(ids, "short").collect()}
    assert ids.groupBy("short").count().where("count > 1").first()["short"] in found


def made_up_documents(rng):
    """Families of edited copies, some far from each other, and lone texts."""
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for family in range(25):
        base = rng.choices(words, k=rng.randint(5, 160))
        for _ in range(rng.randint(1, 14)):
            edited = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    texts += [None, "", " \n", "one", "One", "two words", "two  WORDS", "a b c d", "a b c d e",
              "É a b c d e", "é a b c d e", " ".join(["same"] * 5000), "same " * 9]
    return texts


def shingles(text):
    words = ascii_lower(text).replace("\x0b", " ").split() if text else []
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_by_brute_force(texts, percent=75):
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return sets, components(range(len(texts)), links)


def test_near_duplicates(spark):
    texts = made_up_documents(random.Random(5))
    sets, groups = near_by_brute_force(texts)
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, found string, id int")
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(sets):
        assert rows[i]["n_shingles"] == len(own)
        assert rows[i]["component_id"] == groups[i], texts[i]
        assert rows[i]["kept"] == (groups[i] == i)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_in_one_large_family(spark):
    # Copies of one text with many edits each: few are linked to the bucket's first one.
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=120)
    texts = []
    for _ in range(700):
        edited = list(base)
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    _, groups = near_by_brute_force(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert len(set(groups.values())) > 1
    assert got == groups


def test_members_of_a_bucket_are_sent_once_for_a_few_that_ask(spark):
    rows = spark.range(20_000).selectExpr("7L AS bucket", "id AS v", "20000L AS size",
                                          "id % 10000 = 5 AS asking", "2L AS n_asking")
    sent = asking_blocks(rows, "bucket", "v", "size", "asking", "n_asking")
    assert sent.where("NOT asks").count() == 20_000
    assert sent.where("asks").count() == 2 * math.ceil(20_000 / BLOCK_ROWS)
    # With many that ask, every one of them still meets every member once.
    rows = spark.range(700).selectExpr("7L AS bucket", "id AS v", "700L AS size",
                                       "id % 2 = 0 AS asking", "350L AS n_asking")
    sent = asking_blocks(rows, "bucket", "v", "size", "asking", "n_asking")
    met = sent.where("asks").select("first", "second", F.col("v").alias("asked_by")).join(
        sent.where("NOT asks"), ["first", "second"])
    assert met.count() == met.select("asked_by", "v").distinct().count() == 350 * 700


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(4, text), (4, text), (9, text + " k"), (None, text), (5, "z")],
                                 "doc_id long, text string")
    rows = sorted((str(r["doc_id"]), r["component_id"], r["kept"])
                  for r in near_duplicates(docs).collect())
    assert rows == [("4", 4, True), ("4", 4, True), ("5", 5, True), ("9", 4, False),
                    ("None", None, True)]


def test_borrowed_bins_depend_on_the_set_alone():
    donors = minhash.donor_table()
    one = minhash.signature(np.array([12345], np.uint64), donors)
    assert (one == minhash.signature(np.array([12345], np.uint64), donors)).all()
    assert len(one) == minhash.BINS and (one != minhash._EMPTY).all()


def test_nearest_lattice_points():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 1.5, (300, 8))
    point = lattice.nearest_lattice_point(x)
    steps = lattice.neighbour_steps()
    assert len(steps) == 240 and np.allclose((steps ** 2).sum(axis=1), 2)
    own = ((x - point) ** 2).sum(axis=1)
    around = ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2)
    assert (own[:, None] <= around + 1e-9).all()


def test_pairs_that_shared_an_earlier_key():
    rng = np.random.default_rng(4)
    keys = [sorted(set(rng.integers(-20, 20, rng.integers(1, 9)).tolist())) for _ in range(40)]
    a, b = np.triu_indices(40, 1)
    for key in (-20, -3, 0, 19):
        got = lattice.met_before(pa.array(keys, pa.list_(pa.int64())), key, a, b)
        assert got.tolist() == [any(k < key for k in set(keys[i]) & set(keys[j]))
                                for i, j in zip(a, b)]


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    vectors = []
    for _ in range(60):
        centre = rng.normal(size=48)
        for _ in range(int(rng.integers(1, 14))):
            vectors.append((centre + rng.normal(size=48) * 0.14).astype(np.float32).tolist())
    vectors += [vectors[0]] * 300
    labels = [int(i) for i in rng.integers(0, 2, len(vectors))]
    labels[3] = None
    odd = [None, [], [0.0] * 48, [math.nan] * 48, [None] + [1.0] * 47, [math.inf] + [1.0] * 47,
           [1.0, 0.0], [1.0, 0.01], [1e30] * 48, [2e30] * 48]
    vectors, labels = vectors + odd, labels + [1] * len(odd)
    usable = [v is not None and len(v) > 0 and None not in v and any(v)
              and all(map(math.isfinite, v)) for v in vectors]
    links = []
    for i, v in enumerate(vectors):
        for j in range(i):
            w = vectors[j]
            if usable[i] and usable[j] and len(v) == len(w) and labels[i] == labels[j] is not None:
                a, b = np.float32(v).astype(float), np.float32(w).astype(float)
                if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= 0.98:
                    links.append((i, j))
    groups = components(range(len(vectors)), links)
    table = spark.createDataFrame(
        [(i, v, lab, 5) for i, (v, lab) in enumerate(zip(vectors, labels))],
        "vec_id long, embedding array<float>, label int, v int")
    rows = {r["vec_id"]: r for r in near_embeddings(table).collect()}
    assert len(rows) == len(vectors) and len(links) > 1000
    found = sum(r["n_links"] for r in rows.values())
    assert 0.995 * 2 * len(links) <= found <= 2 * len(links)
    assert sum(rows[i]["component_id"] == g for i, g in groups.items()) >= 0.99 * len(rows)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in rows.items())
    assert near_embeddings(table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [8, 64, 300])
def test_pairs_at_the_threshold_meet_and_others_hardly_do(size):
    rng = np.random.default_rng(size)

    def unit(n):
        x = rng.normal(size=(n, size))
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    a, other = unit(2000), unit(2000)
    away = other - (a * other).sum(axis=1, keepdims=True) * a
    b = 0.9801 * a + math.sqrt(1 - 0.9801 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    keys = [lattice.lattice_keys(x, 0.98, lattice.TABLES, lattice.POINTS) for x in (a, b, other)]
    near, apart = ([bool(set(x) & set(y)) for x, y in zip(keys[0].tolist(), k.tolist())]
                   for k in keys[1:])
    assert np.mean(near) >= 0.998
    assert np.mean(apart) <= 0.02


def test_vector_without_an_id_has_no_links(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)],
                                  "vec_id long, embedding array<double>, label int")
    rows = {r["vec_id"]: tuple(r)[1:] for r in near_embeddings(table).collect()}
    assert rows == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True)}
