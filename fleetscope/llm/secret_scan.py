"""Finding credentials in texts through a trigram index.

Every rule is a regular expression. The literal text that a match must contain
gives a Boolean query over trigrams: any of some words, each as all of its
trigrams. An inverted index lists the documents of each of these trigrams;
intersecting the lists leaves the candidates, and only they are searched with
the rule itself. A rule without such a text is tried on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.spans import matches, of_kind, written
from fleetscope.llm.text import whole_text
from fleetscope.session import saved

#: Longest list of alternative texts that is worked out for one rule.
MOST_WORDS = 64


@dataclass(frozen=True)
class SecretRule:
    """A pattern, and how long its first group (or else the match) must be."""

    kind: str
    pattern: str
    least: int = 1

    def long_enough(self, match: Column) -> Column:
        if re.compile(self.pattern).groups:
            return F.length(F.regexp_extract(match["value"], self.pattern, 1)) >= self.least
        return F.length(match["value"]) >= self.least


#: The first three are always reported on their own as well. None may match an empty text.
RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 24),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def _texts_of(parsed) -> list[set[str]]:
    """Sets of texts of which a match holds one each; a break between sets is free text."""
    sets, open_set = [], {""}

    def extend(options: set[str]) -> None:
        nonlocal open_set
        joined = {a + b for a in open_set for b in options}
        if len(joined) > MOST_WORDS:
            sets.append(open_set)
            joined = options
        open_set = joined

    for kind, value in parsed:
        name = str(kind)
        inner = None
        if name == "LITERAL":
            inner = [{chr(value).lower()}]
        elif name == "SUBPATTERN":
            inner = _texts_of(value[-1])
        elif name == "BRANCH":
            branches = [_texts_of(b) for b in value[1]]
            inner = [set().union(*(b[0] for b in branches))] if all(
                len(b) == 1 for b in branches) else None
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            inner = [{chr(c).lower() for _, c in value}]
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT") and value[:2] == (0, 1):
            own = _texts_of(value[2])
            inner = [own[0] | {""}] if len(own) == 1 else None
        elif name in ("ASSERT", "ASSERT_NOT", "AT"):
            continue
        if inner is None:
            sets.append(open_set)
            open_set = {""}
            # A break: nothing may join across it.
            sets.append(set())
        elif len(inner) == 1:
            extend(inner[0])
        else:
            extend(inner[0])
            sets += [open_set, *inner[1:-1]]
            open_set = inner[-1]
    return [*sets, open_set]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams of a match: one of the returned sets lies fully in its lower-cased text.

    An empty list means that no trigram is certain.
    """
    sets = _texts_of(re._parser.parse(pattern))
    usable = [s for s in sets if s and min(map(len, s)) >= 3]
    if not usable:
        return []
    best = max(usable, key=lambda s: (min(map(len, s)), -len(s)))
    return sorted({frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in best}, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str,
                     text_col: str) -> DataFrame:
    """``trigram, id`` for each of the ``trigrams`` in each document's lower-cased text.

    ``trigram`` is the position in the list.
    """
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(whole_text(text_col)).alias("low"))
    present = F.array(*[F.when(F.contains("low", F.lit(t)), i) for i, t in enumerate(trigrams)])
    return lowered.select(F.explode(F.array_compact(present)).alias("trigram"), "id")


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...], id_col: str,
               text_col: str) -> DataFrame:
    """``id, rules``: the positions of the rules whose trigram query each document meets."""
    words = [(n, word) for n, rule in enumerate(rules) for word in trigram_query(rule.pattern)]
    trigrams = sorted(set().union(*(word for _, word in words)))
    postings = saved(trigram_postings(docs, trigrams, id_col, text_col), "trigram-postings")
    uses = docs.sparkSession.createDataFrame(
        [(trigrams.index(t), w, n, len(word)) for w, (n, word) in enumerate(words) for t in word],
        "trigram int, word int, rule int, needed int")
    return (
        postings.distinct().join(F.broadcast(uses), "trigram")
        .groupBy("id", "word", "rule", "needed").agg(F.count("*").alias("n"))
        .where("n = needed").groupBy("id").agg(F.collect_set("rule").alias("rules"))
    )


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The credentials in every text, one row per row; null counts as an empty text.

    Returns the id, one column of spans for each rule (named by its kind) and
    ``spans``, all of them as ``kind:start:end`` by position. Positions count
    characters; a rule's matches do not overlap, those of different rules may.
    """
    met = saved(candidates(docs, rules, id_col, text_col), "secret-candidates")
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(
        met, "id", "left")
    kinds = {}
    for n, rule in enumerate(rules):
        found = of_kind(matches(text, rule.pattern), rule.kind, n, rule.long_enough)
        if trigram_query(rule.pattern):
            # Rows without an id cannot be looked up in the index.
            possible = F.array_contains("rules", n) | F.col("id").isNull()
            found = F.when(possible, found).otherwise(F.array())
        kinds[rule.kind] = found
    return rows.select("id", *[c.alias(k) for k, c in kinds.items()]).select(
        F.col("id").alias(id_col), *kinds, written([F.col(k) for k in kinds]).alias("spans"))
