"""Secrets and personal data against plain regular expressions.

All credentials, names and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetscope.llm.personal_data import find_personal_data
from fleetscope.llm.secret_scan import find_secrets, trigram_query
from fleetscope.llm.spans import written

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


SECRETS = [
    ("assign", ASSIGN, lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
PERSONAL = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    ("ip", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
     lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", re.compile(r"[0-9]([\x20-]?[0-9])+"),
     lambda m: 14 <= len(only_digits(m[0])) <= 19 and luhn(only_digits(m[0]))),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
     lambda m: 10 <= len(only_digits(m[0])) <= 15),
]
PARTS = {
    "secrets": ["password", "PassWd", "secret", "tokEN", "api_key", "apikey", ":", "=", " ", "  ",
                '"', "'", "abc123", "Zz+/9_.=-", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
                "deadbeefcafe", "é", "😀", "\n", "x", "İ", "$1", "\\"],
    "personal": ["ann.lee", "@", "example", ".org", ".com", "_x", "+", "1", "255", "256", ".", "-",
                 " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "(555)",
                 "0", "007", "49", "é", "😀", "\n", "card ", "%", ")"],
}


def expected(text: str | None, rules) -> str:
    found = [(m.start(), n, kind, m.end()) for n, (kind, pattern, keep) in enumerate(rules)
             for m in pattern.finditer(text or "") if keep(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def made_up_texts(parts: list[str], n: int) -> list[str | None]:
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(n)]
    return [None, "", " ", *texts, *texts[:5]]


@pytest.mark.parametrize(("find", "parts", "rules"), [
    (find_secrets, "secrets", SECRETS), (find_personal_data, "personal", PERSONAL)])
def test_base_spans_match_plain_search(spark, find, parts, rules):
    texts = made_up_texts(PARTS[parts], 3000)
    docs = spark.createDataFrame(
        [(i if i != 7 else None, t, "x", i) for i, t in enumerate(texts)],
        "doc_id long, text string, spans string, id long")
    found = find(docs)
    kinds = [kind for kind, _, _ in rules]
    got = found.select("doc_id", written([F.col(k) for k in kinds]).alias("base"), "spans")
    rows = {r["doc_id"]: r for r in got.collect()}
    assert len(rows) == len(texts)
    assert sum(bool(r["base"]) for r in rows.values()) > 100
    for i, text in enumerate(texts):
        row = rows[i if i != 7 else None]
        assert row["base"] == expected(text, rules), text
        assert set(filter(None, row["base"].split(","))) <= set(row["spans"].split(","))


def test_very_long_texts_and_empty_tables(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "+1" * 50_000, "deadbeef" * 20_000,
             "secret" + " " * 100_000 + "= abcdefg", "x" * 200_000 + "ann@example.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    secrets = {r["doc_id"]: r["spans"] for r in find_secrets(docs).collect()}
    assert secrets[4] == "hex:0:160000" and secrets[5] == "assign:0:100015"
    personal = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert personal[6] == "email:0:200015" and personal[0] == ""
    assert find_secrets(docs.limit(0)).count() == find_personal_data(docs.limit(0)).count() == 0


def test_bank_accounts_and_context(spark):
    docs = spark.createDataFrame([
        (1, "Konto: GB82 WEST 1234 5698 7654 32."), (2, "GB82 WEST 1234 5698 7654 33"),
        (3, "my card 4111111111111111"), (4, "number 4111111111111111")],
        "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert rows[1]["spans"] == "iban:7:34" and rows[2]["iban"] == []
    assert rows[3]["card"][0]["score"] > rows[4]["card"][0]["score"]


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    words = trigram_query("(?:secret|api_?key) *=")
    assert frozenset({"api", "pik", "ike", "key"}) in words and len(words) == 3
    assert trigram_query("ab(?:c[0-9])d") == [frozenset({"abc"})]


def test_digest_of_no_spans_is_that_of_an_empty_text(spark):
    docs = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    row = find_secrets(docs).select(F.sha2("spans", 256).alias("d")).first()
    assert row["d"] == hashlib.sha256(b"").hexdigest()


def test_texts_with_very_many_matches(spark):
    n = 200_000
    text = " ".join(f"a{i}@example.org" for i in range(n))
    docs = spark.createDataFrame([(1, text), (2, "AKIA" + "A" * 16 + " " + "é token=abcdef\n" * n)],
                                 "doc_id long, text string")
    emails = find_personal_data(docs.where("doc_id = 1")).select("email").first()[0]
    assert len(emails) == n and emails[-1]["end"] == len(text)
    found = find_secrets(docs.where("doc_id = 2")).select("assign").first()[0]
    assert len(found) == n and found[-1]["end"] == 21 + 15 * n - 1 and found[700]["start"] == 21 + 15 * 700 + 2


def test_numbers_that_need_a_word_before_them(spark):
    docs = spark.createDataFrame([
        (1, "She was born on 1981-02-28."), (2, "released 1981-02-28"), (3, "born 1981-02-30"),
        (4, "SSN: 123-45-6789"), (5, "part 123-45-6789"), (6, "ssn 000-45-6789")],
        "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert {i: r["spans"] for i, r in rows.items() if r["spans"]} == {
        1: "birth_date:16:26", 4: "social_security:5:16"}
    assert rows[1]["scores"] == [0.8] and rows[2]["scores"] == []
