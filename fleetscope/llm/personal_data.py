"""Finding personal data in texts: patterns propose, checks confirm, context weighs.

Regular expressions propose spans. Numbers with check digits must pass them:
Luhn's for payment cards, the remainder by 97 for bank accounts. Words close
before a span then raise its score. Numbers without check digits that could mean
anything, such as dates, count only with such a word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.spans import matches, of_kind, scores, written
from fleetscope.llm.text import whole_text


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right last digit by Luhn's rule."""
    def weighed(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97."""
    packed = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(packed, 5, 34), F.substring(packed, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class PersonalKind:
    """How one kind of data is written, checked and spoken of.

    ``confidence`` is the score without and with one of the ``context`` words nearby.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    confidence: tuple[float, float]


def _ip_parts_fit(value: Column) -> Column:
    # Leading zeros aside, a part of over three digits is above 255.
    return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(
        0, 3) & (F.coalesce(F.right(part, F.lit(3)).try_cast("int"), F.lit(999)) <= 255))


#: Quantifiers that never give back, and starts only where a run of characters starts or the
#: last match ended, keep the search linear in very long runs.
KINDS = (
    PersonalKind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@"
                          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                 lambda v: F.lit(True), "mail|contact|write to", (0.9, 1.0)),
    PersonalKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts_fit,
                 r"\bip\b|address|host|server|login", (0.6, 0.9)),
    PersonalKind("card", r"[0-9](?:[ -]?[0-9]){13,}+",
                 lambda v: F.length(digits(v)).between(14, 19) & passes_luhn(digits(v)),
                 "card|visa|master|credit|payment", (0.7, 1.0)),
    PersonalKind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
                 lambda v: F.length(digits(v)).between(10, 15),
                 "phone|call|tel|mobile|fax", (0.7, 0.95)),
    PersonalKind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+"
                         r"(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
                 passes_mod_97, "iban|account|bank|konto", (0.9, 1.0)),
    PersonalKind("birth_date", r"(?<![0-9])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9])",
                 lambda v: v.try_cast("date").isNotNull(), r"born|birth|\bdob\b", (0.3, 0.8)),
    PersonalKind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
                 lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), r"social security|\bssn\b",
                 (0.4, 0.9)),
)


def _spans_of(kind: PersonalKind, rank: int, text: Column, least_score: float) -> Column:
    """The confirmed spans of one kind that score at least ``least_score``."""
    def score(match: Column) -> Column:
        alone, supported = kind.confidence
        return F.when(F.lower(match["before"]).rlike(kind.context), supported).otherwise(alone)

    spans = of_kind(matches(text, kind.pattern), kind.kind, rank,
                    lambda m: kind.valid(m["value"]), score)
    return F.filter(spans, lambda s: s["score"] >= least_score)


def find_personal_data(docs: DataFrame, kinds: tuple[PersonalKind, ...] = KINDS,
                       least_score: float = 0.5, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The personal data in every text, one row per row; null counts as an empty text.

    Returns the id, one column of spans for each kind (``start, rank, kind, end,
    score``), ``spans``, all of them as ``kind:start:end`` by position, and their
    ``scores`` in the same order. Spans that score below ``least_score`` are left out;
    the words that raise a score stand at most 40 characters before the span and after
    the last one of its kind. Positions count characters;
    spans of one kind do not overlap, those of different kinds may.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    found = {kind.kind: _spans_of(kind, n, F.col("text"), least_score)
             for n, kind in enumerate(kinds)}
    return rows.select("id", *[c.alias(k) for k, c in found.items()]).select(
        F.col("id").alias(id_col), *found, written([F.col(k) for k in found]).alias("spans"),
        scores([F.col(k) for k in found]).alias("scores"))
