import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm.license_scan import NAMES, NOTICES, find_licenses


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_places(text):
    """Every place of every template, by trying all starts."""
    words, found = plain_words(text), []
    for t in NAMES + NOTICES:
        for start in range(-len(t.words), len(words)):
            if all(start + at >= 0 and words[start + at:start + at + len(phrase)] == phrase
                   for at, phrase in t.key_places()):
                same = sum(0 <= start + i < len(words) and words[start + i] == w
                           for i, w in enumerate(t.words))
                found.append((max(start, 0), t.text, t.label, same / len(t.words)))
    return sorted(found)


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = plain_places(text)
        assert rows[i]["n_words"] == len(plain_words(text))
        assert sorted(map(tuple, rows[i]["places"])) == expected
        assert rows[i]["labels"] == ",".join(sorted({p[2] for p in expected}))
        assert rows[i]["score"] == max((p[3] for p in expected), default=0.0)
    return rows


def test_names_notices_and_odd_texts(spark):
    mit = next(t.text for t in NOTICES if t.label == "mit")
    rows = check(spark, [
        None, "", "...", "Released under the MIT License.", "MIT\n/* License */ mit-license",
        "licensed under the Apache License, Version 2.0 and CC BY-NC 4.0",
        "GNU General Public License", "gnu general gnu general public license, VERSION 3",
        "license mit", "the mit licenses", "ÀMIT License", mit, mit.replace("person", "one"),
        mit.replace("charge", "cost"), " ".join(mit.split()[1:]), mit + " " + mit,
        "compliance with the license " * 3, "word " * 5000 + "apache license " * 2000,
    ])
    assert rows[3]["labels"] == "mit" and rows[9]["labels"] == ""
    assert rows[5]["labels"] == "apache,apache-2.0,cc-by,cc-by-nc"
    assert rows[12]["score"] == pytest.approx(19 / 20)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    "gnu general public license apache cc by nc mit version 2 3 0 the".split()),
    max_size=25).map(" ".join), min_size=1, max_size=40))
def test_any_order_of_licence_words(spark, texts):
    check(spark, texts)


def test_empty_table_repeated_ids_and_other_columns(spark):
    columns = "doc_id long, text string, words string, places int, id string, held string"
    assert find_licenses(spark.createDataFrame([], columns)).count() == 0
    rows = [(None, "MIT license", "w", 1, "i", "h"), (1, "cc by", "w", 1, "i", "h"),
            (1, "cc by", None, None, None, None)]
    found = find_licenses(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r["doc_id"] or 0, r["labels"]) for r in found) == [
        (0, "mit"), (1, "cc-by"), (1, "cc-by")]
