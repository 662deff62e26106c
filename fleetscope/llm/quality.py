"""A text quality score from a sparse ensemble of rules.

Shallow trees are grown on simple statistics of the labelled texts. Every path
from a root to a node is a rule: a conjunction of thresholds. A logistic
regression with an L1 penalty keeps the few rules that matter, and these are
compiled into one column expression, so that scoring is a plain projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text import free_prefix, whole_text

#: Rows that at most are used to fit the rules.
TRAINING_ROWS = 12_000

_SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of one text that hardly depend on its language or length."""
    words = F.split(text, " ", -1)
    n_words = F.size(words).cast("double")
    return {
        "word_length": F.length(text) / n_words,
        # Near 1 for prose of any length, far below for a text that repeats itself. The
        # added words keep one repeated line from condemning a text of a few lines.
        "vocabulary": F.ln(F.size(F.array_distinct(words)) + F.lit(10.0)) / F.ln(n_words + 10.0),
        "symbols": F.regexp_count(text, F.lit(r"[#$%&*|<>{}\[\]\\^~=_@+/]")) / n_words,
        "loose_symbols": F.regexp_count(text, F.lit(r" [^\p{L}\p{N} ]+(?= )")) / n_words,
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold, as (statistic, "<=" or ">", value), and their weight."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        result = F.lit(True)
        for name, sign, value in self.conditions:
            result &= (F.col(name) <= value) if sign == "<=" else (F.col(name) > value)
        return result


@dataclass(frozen=True)
class QualityRules:
    """The fitted rules; ``score`` adds the chance of label 1 to any documents."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, docs: DataFrame, text_col: str = "text", into: str = "score") -> DataFrame:
        """``docs`` with the column ``into`` (0 to 1). Null counts as an empty text."""
        statistics = text_statistics(whole_text(text_col))
        prefix = free_prefix(docs)
        total = F.lit(self.intercept)
        for rule in self.rules:
            own = Rule(tuple((prefix + n, sign, v) for n, sign, v in rule.conditions))
            total += F.when(own.holds(), rule.weight).otherwise(0.0)
        others = [F.col(c) for c in docs.columns if c != into]
        # Expanded as a one-row table, so that a filter on the score cannot make Spark work
        # out the statistics anew for every rule.
        one_row = F.array(F.struct(*[c.alias(prefix + n) for n, c in statistics.items()]))
        return docs.select("*", F.inline(one_row)).select(
            *others, (1 / (1 + F.exp(-total))).alias(into))


def tree_paths(description: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """Every path of a printed tree ensemble, from a root to each of its nodes."""
    paths, open_conditions = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            open_conditions = []
        elif found := _SPLIT.search(line):
            depth = len(line) - len(line.lstrip())
            open_conditions = [c for c in open_conditions if c[0] < depth]
            _, feature, sign, value = found.groups()
            open_conditions.append((depth, (names[int(feature)], sign, float(value))))
            paths.add(tuple(sorted({c for _, c in open_conditions})))
    return paths


def fit_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality",
                      max_rows: int = TRAINING_ROWS, penalty: float = 0.002,
                      seed: int = 0) -> QualityRules:
    """Rules that predict ``label_col`` (0 or 1) of ``labels`` from the texts of ``docs``.

    Uses the ``max_rows`` labelled ids that come first in a hashed order. Null
    labels and ids are ignored. If the labels found hold one class only, or there
    are none, the score is the same for every text.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("y"))
              .dropna().orderBy(F.xxhash64(F.lit(seed), "_id"), "_id", "y").limit(max_rows))
    statistics = text_statistics(whole_text("text"))
    names = list(statistics)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("_id"))
            .select(*[c.alias(n) for n, c in statistics.items()], "y").cache())
    try:
        seen = {r["y"]: r["n"] for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
        if len(seen) < 2:
            return QualityRules({0.0: -5.0, 1.0: 5.0}.get(next(iter(seen), None), 0.0), ())
        table = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
        forest = RandomForestClassifier(labelCol="y", numTrees=12, maxDepth=3, seed=seed,
                                        featureSubsetStrategy="0.6").fit(table)
        rules = [Rule(p) for p in sorted(tree_paths(forest.toDebugString, names))]
        columns = [f"r{i}" for i in range(len(rules))]
        # Many texts meet the same rules: fitting needs each such pattern only once.
        patterns = (rows.select("y", *[r.holds().cast("double").alias(c)
                                       for r, c in zip(rules, columns)])
                    .groupBy("y", *columns).agg(F.count("*").cast("double").alias("n"))
                    .coalesce(1))
        model = LogisticRegression(labelCol="y", weightCol="n", elasticNetParam=1.0,
                                   regParam=penalty, standardization=False, maxIter=40).fit(
            VectorAssembler(inputCols=columns, outputCol="features").transform(patterns))
        weighted = [Rule(r.conditions, float(w))
                    for r, w in zip(rules, model.coefficients.toArray()) if w]
        return QualityRules(float(model.intercept), tuple(weighted))
    finally:
        rows.unpersist()
