"""Finding licences in texts through a positional index of their rarest words.

Every template is a name or a notice of a licence, with key phrases that must
stand in a text word for word. All its words are listed with their positions.
The words of the key phrases that are rarest in the collection are looked up in
each text: every occurrence says where the template would have to start, and only
starts that all of them agree on are compared with the text itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text import ascii_lower, whole_text

#: What stands between words, once A to Z are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of each template that are looked up.
LOOKUPS = 2


@dataclass(frozen=True)
class LicenseTemplate:
    """Words of a licence, in lower case, and the phrases of them that must stand in a text.

    Without ``key_phrases`` the whole template is one.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def key_places(self) -> list[tuple[int, list[str]]]:
        """Where in the template each key phrase starts, and its words."""
        found = []
        for phrase in self.key_phrases or (self.text,):
            words = phrase.split()
            at = next(i for i in range(len(self.words)) if self.words[i:i + len(words)] == words)
            found.append((at, words))
        return found

    def key_words(self) -> list[str]:
        return sorted({w for _, words in self.key_places() for w in words})


#: Licences as texts usually name them.
NAMES = (
    LicenseTemplate("gpl", "gnu general public license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("mit", "mit license"),
)

#: Names with a version or variant, and passages from the notices that the licences ask for.
NOTICES = (
    LicenseTemplate("gpl-2.0", "gnu general public license version 2"),
    LicenseTemplate("gpl-3.0", "gnu general public license version 3"),
    LicenseTemplate("lgpl", "gnu lesser general public license"),
    LicenseTemplate("agpl", "gnu affero general public license"),
    LicenseTemplate("apache-2.0", "apache license version 2 0"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("cc-by-nd", "cc by nd"),
    LicenseTemplate("cc-by", "creative commons attribution"),
    LicenseTemplate("cc0", "cc0 1 0"),
    LicenseTemplate(
        "gpl", "this program is free software you can redistribute it and or modify it under "
               "the terms of the gnu general public license as published by",
        ("you can redistribute it and or modify it", "general public license")),
    LicenseTemplate(
        "apache-2.0", "you may not use this file except in compliance with the license you may "
                      "obtain a copy of the license at",
        ("use this file except in compliance with the license",)),
    LicenseTemplate(
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of "
               "this software and associated documentation files",
        ("permission is hereby granted free of charge", "associated documentation files")),
    LicenseTemplate(
        "bsd", "redistribution and use in source and binary forms with or without modification "
               "are permitted provided that the following conditions are met",
        ("use in source and binary forms with or without modification",)),
    LicenseTemplate(
        "isc", "permission to use copy modify and or distribute this software for any purpose "
               "with or without fee is hereby granted",
        ("distribute this software for any purpose with or without fee",)),
    LicenseTemplate(
        "mpl-2.0", "this source code form is subject to the terms of the mozilla public license "
                   "v 2 0", ("mozilla public license v 2 0",)),
    LicenseTemplate(
        "unlicense", "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",)),
)


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of a-z, 0-9 and all that is not ASCII."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS, -1), "")


def _constant(words: Sequence[str]) -> Column:
    """The words as one constant array."""
    return F.split(F.lit(" ".join(words)), " ")


def document_frequencies(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the ``vocabulary`` occurs."""
    held = words.select(F.explode(F.array_intersect(
        _constant(vocabulary), "words")).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def template_index(templates: Sequence[LicenseTemplate],
                   rarest: dict[LicenseTemplate, list[str]]) -> Column:
    """The templates as one constant array, with the postings of their ``rarest`` words."""
    def entry(t: LicenseTemplate) -> Column:
        keys = [F.struct(F.lit(at).alias("at"), _constant(words).alias("words"))
                for at, words in t.key_places()]
        rare = [F.struct(F.lit(w).alias("word"), F.array(*[
            F.lit(i) for i, own in enumerate(t.words) if own == w]).alias("postings"))
            for w in rarest[t]]
        return F.struct(F.lit(t.label).alias("label"), F.lit(t.text).alias("text"),
                        _constant(t.words).alias("words"), F.array(*keys).alias("keys"),
                        F.array(*rare).alias("rarest"))

    return F.array(*map(entry, templates))


def _starts(rare: Column) -> Column:
    """Where a template would start, by every occurrence of one of its words."""
    met = F.filter("hits", lambda hit: hit["word"] == rare["word"])
    return F.flatten(F.transform(met, lambda hit: F.transform(
        rare["postings"], lambda own: hit["at"] - own)))


def _places(template: Column) -> Column:
    """``start, template, label, share`` wherever all key phrases of a template stand."""
    agreed = F.aggregate(template["rarest"], _starts(template["rarest"][0]),
                         lambda starts, rare: F.array_intersect(starts, _starts(rare)))

    def stands(start: Column) -> Column:
        return F.forall(template["keys"], lambda key: F.size(F.filter(
            key["words"], lambda word, i: F.get("words", start + key["at"] + i) == word))
            == F.size(key["words"]))

    def share(start: Column) -> Column:
        same = F.filter(template["words"], lambda word, i: F.get("words", start + i) == word)
        return F.size(same) / F.size(template["words"])

    return F.transform(F.filter(agreed, stands), lambda start: F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"), template["text"].alias("template"),
        template["label"].alias("label"), share(start).alias("share")))


def find_licenses(docs: DataFrame, templates: Sequence[LicenseTemplate] = NAMES + NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that every text names or quotes, one row per row.

    Returns the id, ``n_words``, ``places`` (one ``start, template, label, share``
    for each place of a template; ``start`` counts words from 0 and ``share`` is
    the part of the template's words that stand there), ``labels`` (distinct,
    sorted, comma-joined) and ``score``, the greatest share or 0. A null text
    counts as empty and has no places. A notice cut off before its first key
    phrase starts at 0. Ids may repeat or be null; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), words_of(whole_text(text_col)).alias("words"))
    vocabulary = sorted({w for t in templates for w in t.key_words()})
    held_by = document_frequencies(rows, vocabulary)
    rarest = {t: sorted(t.key_words(), key=lambda w: (held_by.get(w, 0), w))[:LOOKUPS]
              for t in templates}
    looked_up = _constant(sorted({w for words in rarest.values() for w in words}))
    # Few texts hold all the rarest words of a template; only they are looked at closely.
    possible = F.filter(template_index(templates, rarest), lambda t: F.forall(
        t["rarest"], lambda rare: F.array_contains("held", rare["word"])))
    hits = F.filter(F.transform("words", lambda word, at: F.struct(
        at.alias("at"), word.alias("word"))), lambda hit: F.array_contains("held", hit["word"]))
    found = (
        rows.withColumn("held", F.array_intersect(looked_up, "words"))
        .withColumn("possible", possible).withColumn("hits", F.when(F.size("possible") > 0, hits))
        .select("id", F.size("words").cast("long").alias("n_words"),
                F.flatten(F.transform("possible", _places)).alias("places")))
    return found.select(
        F.col("id").alias(id_col), "n_words", "places",
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
