"""Finding the places in texts where patterns match, with column functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Characters before a match that are kept with it.
CONTEXT = 40
#: Matches whose lengths are summed up together on the way to later ones.
CHUNK = 100


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column, first: Column, last: Column) -> Column:
    return F.aggregate(F.sequence(first, last), F.lit(0), lambda sum_, i: sum_ + F.get(numbers, i))


def running_totals(numbers: Column) -> Column:
    """For every number the sum up to it, itself included.

    Sums start from the last whole chunk, so that the work grows about in step with
    the length of the array.
    """
    def from_chunks(numbers: Column) -> Column:
        last = F.size(numbers) - 1
        chunk = F.transform(F.sequence(F.lit(0), F.floor(last / CHUNK).cast("int")), lambda k: _total(
            numbers, k * CHUNK, F.least(k * CHUNK + CHUNK - 1, last)))
        before = _once(chunk, lambda sums: F.transform(
            sums, lambda own, k: _total(sums, F.lit(0), k) - own))
        return _once(before, lambda before: F.transform(numbers, lambda _, i: F.get(
            before, F.floor(i / CHUNK).cast("int")) + _total(numbers, i - i % CHUNK, i)))

    return _once(numbers, from_chunks)


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first and without overlap.

    An array of ``start, end, value, before``; positions count characters from 0 and
    ``end`` is exclusive. ``before`` is up to ``CONTEXT`` characters of text between the
    last match and this one. The pattern must not match the empty string.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def placed(found: Column) -> Column:
        # What lies between the matches tells where each of them ends.
        ends = running_totals(F.transform(found, lambda m: F.length(m["gap"]) + F.length(m["value"])))
        return F.zip_with(found, ends, lambda m, end: F.struct(
            (end - F.length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"),
            F.right(m["gap"], F.lit(CONTEXT)).alias("before")))

    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(text.rlike(pattern), _once(
        F.filter(pairs, lambda p: p["value"].isNotNull()), placed)).otherwise(none)


def of_kind(found: Column, kind: str, order: int, keep: Callable[[Column], Column],
            score: Callable[[Column], Column] | None = None) -> Column:
    """The matches that pass ``keep``, as ``start, rank, kind, end, score`` for sorting."""
    return F.transform(F.filter(found, keep), lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("rank"), F.lit(kind).alias("kind"),
        m["end"].alias("end"), (score(m) if score else F.lit(1.0)).alias("score")))


def written(kinds: Sequence[Column]) -> Column:
    """``kind:start:end`` of all spans, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(F.concat(*kinds)), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scores(kinds: Sequence[Column]) -> Column:
    """The scores of all spans in the order of ``written``."""
    return F.transform(F.array_sort(F.concat(*kinds)), lambda s: s["score"])
