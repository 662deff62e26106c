"""Tokens, packing, languages, quality, mixing and the whole pipeline on made-up documents."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm.language import grow_trees, identify_languages, train_languages
from fleetscope.llm.mixing import mix_sources, source_rates
from fleetscope.llm.packing import best_fit, local_search, pack_documents
from fleetscope.llm.quality import fit_quality_rules
from fleetscope.llm.text import keep_listed
from fleetscope.llm.token_counts import count_tokens

PARTS = [" ", "  ", "\n", "\t", "a", "the ", "The ", "É", "é", "<|endoftext|>", "<s>", "▁", " ",
         "don't ", "12 ", "日本", "😀", "Σς", "İ", "ﬁ", "\r\n", "...", "end. ", "straße "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(800)]
    return [None, "", *texts, "the long text " * 3000, *texts[:3]]


def test_token_counts_equal_those_of_whole_texts(spark):
    import sentencepiece

    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int")
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect():
        text = texts[r["doc_id"]] or ""
        n = len(model.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (
            len(text.encode()), n, n > 4096), text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_rebuild_every_document(spark, name):
    from tokenizers import Tokenizer

    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int")
    rows = pack_documents(docs, tokenizer(name)).collect()
    own = Tokenizer.from_file(tokenizer(name))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        for n, r in enumerate(sorted(documents[i], key=lambda r: r["piece"])):
            part = ids[2048 * n:2048 * (n + 1)]
            assert (r["piece"], r["start"], r["length"]) == (n, 2048 * n, len(part)), text
            assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        assert len(documents[i]) == -(-len(ids) // 2048)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 2048)
    assert pack_documents(docs.limit(0), tokenizer(name)).count() == 0


def test_local_search_empties_a_bin_by_exchanges():
    # Room is left in bits: only swapping 5 for 6 and 4 for 5 makes place for the last piece.
    bins = [[5, 4], [6, 3], [1]]
    packed = local_search(bins, 10)
    assert sorted(sum(packed, [])) == [1, 3, 4, 5, 6] and len(packed) == 2
    rng = random.Random(4)
    for _ in range(30):
        lengths = [rng.randint(1, 100) for _ in range(60)]
        first = best_fit(lengths, 100)
        packed = local_search(first, 100)
        assert sorted(sum(packed, [])) == sorted(lengths)
        assert all(sum(b) <= 100 for b in packed) and len(packed) <= len(first)


def test_local_search_needs_fewer_bins_than_best_fit():
    for seed in range(5):
        rng = random.Random(seed)
        lengths = [rng.randint(400, 900) for _ in range(600)]
        first = best_fit(lengths, 2048)
        packed = local_search(first, 2048)
        assert sorted(sum(packed, [])) == sorted(lengths)
        assert all(sum(b) <= 2048 for b in packed)
        assert len(packed) <= 0.98 * len(first)


WORDS = {"aa": "the and of with this that have from they which were their".split(),
         "bb": "der die und mit nicht eine auch werden über schön für größe".split(),
         "cc": "les des une dans qui avec été très même où ça leçon".split()}


def made_up_documents(n):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        words = rng.choices(WORDS[lang], k=rng.randint(8, 80))
        good = rng.random() < 0.7
        text = " ".join(words if good else [w + rng.choice(["%%%", "&&&"]) for w in words])
        rows.append((i, text, lang, "big" if i % 3 else f"s{i % 4}", len(text), int(good)))
    return rows


def test_languages_of_held_out_documents(spark):
    docs = spark.createDataFrame(made_up_documents(600),
                                 "doc_id long, text string, lang string, source string, n_chars long, good int")
    trees = train_languages(docs.where("doc_id % 4 != 2"))
    held = docs.where("doc_id % 4 = 2")
    right = identify_languages(held, trees).join(held, "doc_id").where("lang_pred = lang").count()
    assert right >= 0.97 * held.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "d"), (5, "der " * 200_000)],
                                "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_languages(odd, trees).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and got[5]["lang_pred"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = identify_languages(held, train_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_code_lengths_byte_by_byte():
    rng = random.Random(6)
    learned = {lang: [" ".join(rng.choices(words, k=12)).encode() for _ in range(5)]
               for lang, words in WORDS.items()}
    followers = {lang: Counter() for lang in WORDS}
    for lang, texts in learned.items():
        for text in texts:
            text = b"\xff" * 3 + text
            for i in range(3, len(text)):
                followers[lang].update((text[i - depth:i], text[i]) for depth in range(4))

    def cost(seen: Counter, context: bytes, byte: int) -> float:
        here = {b: n for (c, b), n in seen.items() if c == context}
        total = sum(here.values()) + len(here)
        if byte in here:
            return -math.log2(here[byte] / total)
        leave = -math.log2(len(here) / total) if here else 0.0
        return leave + (cost(seen, context[1:], byte) if context else 8.0)

    rows = [(lang, int.from_bytes(c + bytes([b])), n) for lang, seen in followers.items()
            for (c, b), n in seen.items() if len(c) == 3]
    trees = grow_trees(*map(np.array, zip(*rows)))
    texts = [b"", b"d", "für die".encode(), b"\x00\x01zzz", "très même the".encode(), b"", b"of"]
    got = trees.bits(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
    for text, bits in zip(texts, got):
        padded = b"\xff" * 3 + text
        for lang, own in zip(trees.languages, bits):
            plain = sum(cost(followers[lang], padded[i - 3:i], padded[i]) for i in range(3, len(padded)))
            assert own == pytest.approx(plain, rel=1e-5), (text, lang)


def test_quality_of_held_out_documents(spark):
    docs = spark.createDataFrame(made_up_documents(600),
                                 "doc_id long, text string, lang string, source string, n_chars long, quality int")
    labels = docs.select("doc_id", "quality")
    rules = fit_quality_rules(docs.drop("quality"), labels.where("doc_id % 3 != 1"))
    scored = rules.score(docs).where("doc_id % 3 = 1")
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 0.97 * scored.count()
    odd = spark.createDataFrame([(None, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in rules.score(odd).collect())
    one_class = fit_quality_rules(docs.drop("quality"), labels.where("quality = 1"))
    assert one_class.score(odd).where("score > 0.9").count() == 3
    unknown = fit_quality_rules(docs.drop("quality"), labels.limit(0))
    assert {r["score"] for r in unknown.score(odd).collect()} == {0.5}


def test_mixing_meets_the_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('text ', id % 10) AS text", "'x' AS copy_of",
        "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN 'small' END AS source")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5})
    counts = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert None not in counts
    assert abs(counts["big"] - 10_000) < 500 and abs(counts["small"] - 10_000) < 500
    spread = {r["n"]: r["docs"] for r in mixed.where("source = 'small'").groupBy("doc_id")
              .agg(F.count("*").alias("n")).groupBy("n").agg(F.count("*").alias("docs")).collect()}
    # Poisson with mean 2.5: 20.5% once, 25.7% twice.
    assert abs(spread[1] / 4000 - 0.205) < 0.03 and abs(spread[2] / 4000 - 0.257) < 0.03
    assert sorted(mixed.select("doc_id", "copy").collect()) == sorted(
        mix_sources(docs.repartition(3), {"big": 0.5, "small": 0.5}).select("doc_id", "copy").collect())
    assert mix_sources(docs.limit(0)).count() == 0
    empty = spark.createDataFrame([(1, None, "a"), (2, "", "a")], "doc_id long, text string, source string")
    assert source_rates(empty).first()["rate"] == 1.0


def test_listed_rows_stay_once(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "e")],
                                 "doc_id long, text string")
    keep = spark.createDataFrame([(1,), (3,), (None,)], "doc_id long")
    got = keep_listed(docs, keep).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in got} == {1: 1, 3: 1, None: 2}


def test_pipeline_on_odd_documents(spark, scratch):
    rows = made_up_documents(300)
    documents = [r[:5] for r in rows] + [(1000 + i, *r[1:5]) for i, r in enumerate(rows[:40])]
    documents += [(None, None, None, None, None), (2000, None, None, None, 0), (2001, "", "aa", None, 0),
                  documents[5], documents[5]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], r[5], 0) for r in rows], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = f"{scratch}/stage{n}"
        stage(spark, docs, scratch).write.parquet(out)
        docs = spark.read.parquet(out)
        kept[name] = docs.collect()
        if n < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good = {r[0] for r in rows if r[5]}
    assert len(good - {r["doc_id"] for r in kept["quality classifier"]}) <= 0.02 * len(good)
    texts = [r["text"].lower() for r in kept["exact dedup"] if r["text"]]
    assert len(texts) == len(set(texts))
    assert kept["packing"]


def test_every_count_is_a_plain_poisson_inversion(spark):
    docs = spark.createDataFrame(
        [(i, "word " * 40, "low") for i in range(300)] + [(1000 + i, "w", "high") for i in range(20)],
        "doc_id long, text string, source string")
    weights = {"low": 0.5, "high": 0.5}
    rates = {r["source"]: r["rate"] for r in source_rates(docs, weights).collect()}
    assert rates["low"] < 1 and rates["high"] > 1000
    hashes = {r["doc_id"]: r["h"] for r in docs.select(
        "doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("h")).collect()}
    part_hashes = {(r["doc_id"], r["n"]): r["h"] for r in docs.select(
        "doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("own"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(200).cast("long"))).alias("n")).select(
        "doc_id", "n", F.xxhash64("own", "n").alias("h")).where("doc_id >= 1000").collect()}

    def inverted(value: int, mean: float) -> int:
        chance, n, one, total = (value % 2 ** 64 >> 11) / 2 ** 53, 0, math.exp(-mean), 0.0
        while (total := total + one) <= chance:
            n += 1
            one *= mean / n
        return n

    expected = {}
    for i, value in hashes.items():
        rate = rates["low" if i < 1000 else "high"]
        draws = max(1, math.ceil(rate / 16))
        expected[i] = inverted(value, rate / draws) + sum(
            inverted(part_hashes[i, n], rate / draws) for n in range(1, draws))
    counts = {r["doc_id"]: r["count"] for r in mix_sources(docs, weights).groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in expected.items() if n}


def test_a_very_high_rate(spark):
    docs = spark.createDataFrame([(1, "x", "tiny"), (2, "y" * 100_000, "large")],
                                 "doc_id long, text string, source string")
    n = mix_sources(docs, {"tiny": 1.0}).count()
    assert abs(n - 100_001) < 5 * 100_001 ** 0.5


def test_stages_keep_columns_of_any_name(spark):
    names = ["copy", "at_most", "position", "y", "_id", "_score", "_source", "_chance", "_count",
             "_vocabulary", "_pick", "count", "rate", "hash", "__x"]
    docs = spark.createDataFrame(
        [(i, f"some plain words of text {i} " * (1 + i % 3), "s", *[f"{n}{i}" for n in names])
         for i in range(40)], ", ".join(["doc_id long", "text string", "source string",
                                         *[f"`{n}` string" for n in names]]))
    before = {r["doc_id"]: tuple(r) for r in docs.collect()}
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    scored = fit_quality_rules(docs, labels).score(docs, into="score")
    listed = keep_listed(docs.union(docs.where("doc_id < 3")), docs.where("doc_id < 30"))
    for result in (mix_sources(docs), scored, listed):
        rows = result.select(docs.columns).collect()
        assert rows and all(tuple(r) == before[r["doc_id"]] for r in rows)
    assert listed.count() == 30
