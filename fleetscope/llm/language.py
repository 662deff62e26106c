"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to three bytes deep. A byte costs
what the longest context that knows it charges, plus the escapes from longer
contexts that do not. A text starts in a context of its own, so its first bytes
count as well. The counts are frozen after training, so the cost of every context
and byte is worked out once and a text's code length is a sum of table look-ups.
The language with the shortest code wins.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import packing
from fleetscope.llm.packing import slices
from fleetscope.llm.text import unit_hash, whole_text

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(packing)

#: Texts of each language, on average, from which the trees are grown.
TRAINING_TEXTS = 1_500
#: Bytes of context that the trees are deep.
DEPTH = 3
#: Stands before a text's first byte; UTF-8 never holds it.
START = 0xFF
#: Bytes whose costs are worked out at once.
STEP = 1 << 18


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in sorted ``keys``, or their number where it is missing."""
    place = np.searchsorted(keys, wanted)
    place[keys[np.minimum(place, len(keys) - 1)] != wanted] = len(keys)
    return place


def _grams(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes at ``places``, each with its context before it, as one number."""
    grams = padded[places].astype(np.int64)
    for back in range(1, DEPTH + 1):
        grams |= padded[places - back].astype(np.int64) << 8 * back
    return grams


@dataclass(frozen=True)
class Level:
    """Bits in each language (columns) for contexts of one length.

    ``costs`` belong to ``keys``, a context and the byte after it, and ``escapes``
    to ``contexts``. Both end with a row of zeros for what no language has seen.
    """

    keys: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class LanguageTrees:
    """The trees of all languages, as one level for each length of context from 0."""

    languages: tuple[str, ...]
    levels: tuple[Level, ...]

    def _costs(self, grams: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        level = self.levels[depth]
        grams = grams & (1 << 8 * (depth + 1)) - 1
        place = _find(level.keys, grams)
        costs = level.costs[place]
        new = np.flatnonzero(place == len(level.keys))
        if len(new):
            costs[new] = (level.escapes[_find(level.contexts, grams[new] >> 8)]
                          + self._costs(grams[new], depth - 1))
        return costs

    def bits(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The code length of each text in each language; ``data`` holds all their bytes."""
        total = np.zeros((len(lengths), len(self.languages)))
        owner = np.repeat(np.arange(len(lengths)), lengths)
        places = np.arange(len(data)) + DEPTH * (owner + 1)
        padded = np.full(len(data) + DEPTH * len(lengths), START, np.uint8)
        padded[places] = data
        for first in range(0, len(data), STEP):
            costs = self._costs(_grams(padded, places[first:first + STEP]))
            own = owner[first:first + STEP]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[starts]] += np.add.reduceat(costs, starts, axis=0, dtype=np.float64)
        return total


def grow_trees(languages: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageTrees:
    """The trees from how often each language has each byte after each longest context."""
    names, language = np.unique(languages, return_inverse=True)
    levels: list[Level] = []
    for depth in range(DEPTH + 1):
        own = grams & (1 << 8 * (depth + 1)) - 1
        # Without a context every byte has a cost, so that the search always ends.
        keys = np.unique(own) if depth else np.arange(256)
        seen = np.zeros((len(keys), len(names)))
        np.add.at(seen, (np.searchsorted(keys, own), language), counts)
        contexts, starts, context = np.unique(keys >> 8, return_index=True, return_inverse=True)
        total = np.add.reduceat(seen, starts, axis=0)
        kinds = np.add.reduceat(seen > 0, starts, axis=0, dtype=np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            costs = -np.log2(seen / (total + kinds)[context])
        shorter = levels[-1].costs[_find(levels[-1].keys, keys & (1 << 8 * depth) - 1)] if depth else 8.0
        costs = np.where(seen > 0, costs, escapes[context] + shorter)
        nothing = np.zeros((1, len(names)))
        levels.append(Level(keys, np.vstack([costs, nothing]).astype(np.float32),
                            contexts, np.vstack([escapes, nothing]).astype(np.float32)))
    return LanguageTrees(tuple(names.tolist()), tuple(levels))


def train_languages(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS, seed: int = 0,
                    text_col: str = "text", lang_col: str = "lang") -> LanguageTrees:
    """Trees grown from a hashed sample of about ``texts_per_language`` whole texts of each.

    Rows without a text or language are ignored. The number of languages is taken to
    be small: the driver holds one tree for each.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, texts_per_language / n).otherwise(share)

    def count(batches):
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for name, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                data = np.frombuffer(bytes([START] * DEPTH) + text.encode(), np.uint8)
                found.setdefault(name, []).append(_grams(data, np.arange(DEPTH, len(data))))
            for name, parts in found.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(keys), pa.array(n)],
                    names=["lang", "bytes", "n"])

    rows = (known.where(unit_hash(F.lit(seed), "text") < share)
            .mapInArrow(count, "lang string, bytes long, n long")
            .groupBy("lang", "bytes").agg(F.sum("n").alias("n")).toArrow())
    return grow_trees(np.array(rows["lang"].to_pylist(), dtype=str),
                      rows["bytes"].to_numpy(), rows["n"].to_numpy())


def identify_languages(docs: DataFrame, trees: LanguageTrees, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every document, one row per row.

    ``und`` with score 0 stands for null texts, texts without any letter, and for
    all if no language was learned. The score is the winner's share of the
    probability that the languages' codes give the text, per byte: 1 / number of
    languages when they do not differ. Equal codes go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches):
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            texts = batch.column(1)
            letters = pa.compute.match_substring_regex(texts, r"\p{L}").to_numpy(False).astype(bool)
            best = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            for first, last in slices(texts) if model.languages else ():
                part = texts.slice(first, last - first)
                offsets = np.frombuffer(part.buffers()[1], np.int32)[part.offset:][:len(part) + 1]
                data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
                lengths = np.diff(offsets).astype(np.int64)
                bits = model.bits(data, lengths) / np.maximum(lengths, 1)[:, None]
                chances = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                best[first:last] = bits.argmin(axis=1)
                score[first:last] = 1 / chances.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(letters, best, -1)], pa.string()),
                 pa.array(np.where(letters, score, 0.0))], names=["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(identify, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
