"""Counting the tokens of every document without tokenising it.

No token of the model reaches across a space, so the number of tokens of a text
is the sum over its words. Each Python worker splits a batch of texts into words,
runs the tokenizer once for every word it has not met yet, and joins these counts back to the
words of each document. Ids are never kept.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import packing
from fleetscope.llm.packing import slices, worker_wide
from fleetscope.llm.text import whole_text

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(packing)

#: Words whose counts a Python worker remembers at most; beyond that it starts afresh.
REMEMBERED_WORDS = 1_000_000


class TokenCounter:
    """Token counts of whole texts from a sentencepiece model."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        #: Whether every token starts at or after the last space before it.
        self.splits = all("▁" not in p.lstrip("▁") for p in pieces)
        self.known: dict[str, int] = {}

    def whole(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text."""
        if not self.splits:
            return np.array(self.whole(texts.to_pylist()), np.int64)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = pa.compute.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        fresh = [w for w in distinct if w not in self.known]
        self.known.update(zip(fresh, self.whole(fresh)))
        per_distinct = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        sums = np.concatenate([[0], np.cumsum(per_distinct[np.asarray(coded.indices)])])
        ends = np.asarray(words.offsets) - words.offsets[0].as_py()
        totals = sums[ends[1:]] - sums[ends[:-1]]
        # Spaces in a row, at an end of the text or written as their own sign can merge.
        runs = np.flatnonzero(pa.compute.match_substring_regex(texts, "  |^ | $|▁"))
        if len(runs):
            totals[runs] = self.whole(texts.take(pa.array(runs)).to_pylist())
        return totals


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every document, one row per row.

    Tokens are those of the sentencepiece model at ``model_path``, without begin
    or end tokens. Null counts as an empty text, which has no tokens.
    """
    def count(batches):
        counter = worker_wide(f"token counts {model_path}", lambda: TokenCounter(model_path))
        for batch in batches:
            ids, texts = batch.columns
            tokens = np.zeros(len(texts), np.int64)
            for first, last in slices(texts):
                tokens[first:last] = counter.counts(texts.slice(first, last - first))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.compute.binary_length(texts).cast(pa.int64()), pa.array(tokens),
                 pa.array(tokens > limit)],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))
