"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised and cut only where they are longer than a sequence.
The remaining pieces are spread over groups of bounded size. In each group a
best-fit pass fills bins, then a local search exchanges pieces between bins that
are not full: a move, one for one, or two for one. It only accepts exchanges that
raise the sum of the squared fills, so full bins get fuller and the emptiest
ones drain until they are gone.
"""

from __future__ import annotations

import re
import sys
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text import whole_text
from fleetscope.session import saved

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pieces packed by one call: enough that the bin left open in each group hardly counts.
GROUP_PIECES = 20_000
#: Emptiest bins that a bin may exchange pieces with at each step of the search.
DONORS = 64
#: Words whose ids a Python worker remembers at most; beyond that it starts afresh.
REMEMBERED_WORDS = 200_000
#: Bytes of text that are turned into ids at once.
SLICE_BYTES = 1_000_000


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``most`` bytes of text each, or a single longer row."""
    ends = np.cumsum(np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + shift]


def worker_wide(name: str, make: Callable[[], object]) -> object:
    """``make()``, kept under ``name`` for later tasks of the same Python worker."""
    store = sys.modules.setdefault("_worker_wide", ModuleType("_worker_wide")).__dict__
    if name not in store:
        store[name] = make()
    return store[name]


class WordIds:
    """Ids of whole texts, computed once for every distinct word.

    Made for tokenizers that ignore case and never join characters across white
    space. A probe text tells whether the one at ``path`` is of that kind; if not,
    every text is encoded as a whole.
    """

    PROBE = "The <|x|> caf\u00e9s DON'T open, 12 of\n\tthem. Stra\u00dfe e\u0301 ... end."

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: How the model spells the letters of words that are one unit whatever surrounds them.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(c)[0][0]
                         for c in "abcdefghijklmnopqrstuvwxyz\u00df\u00e0\u00e1\u00e2\u00e4\u00e7"
                                  "\u00e8\u00e9\u00ea\u00eb\u00ed\u00ee\u00ef\u00f1\u00f3\u00f4"
                                  "\u00f6\u00f9\u00fa\u00fb\u00fc"}
        self.plain = re.compile("[" + "".join(map(chr, self.spelling)) + "]+")
        self.by_word = True
        self.forget()
        self.by_word = (self.texts(pa.array([self.PROBE]))[0].tolist()
                        == self.whole([self.PROBE])[0])

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        model, plain, spelling = self.tokenizer.model, self.plain.fullmatch, self.spelling
        simple = [w for w in words if plain(w)]
        other = [w for w in words if not plain(w)]
        found = [[t.id for t in model.tokenize(w.translate(spelling))] for w in simple]
        found += self.whole(other)
        self.known.update(zip(simple + other, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(
            [self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.lengths = np.concatenate(
            [self.lengths, np.fromiter(map(len, found), np.int64, len(found))])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many each text has."""
        if not self.by_word:
            found = self.whole(texts.to_pylist())
            return (np.fromiter(chain.from_iterable(found), np.uint32),
                    np.fromiter(map(len, found), np.int64, len(found)))
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        # Fewer distinct words: no line breaks, no capitals, and a final stop apart. Special
        # tokens are matched before any of that, so texts that may hold one keep their case.
        if not pa.compute.any(pa.compute.match_substring(texts, "<|")).as_py():
            texts = pa.compute.ascii_lower(texts)
        texts = pa.compute.replace_substring(texts, "\n", " ")
        texts = pa.compute.replace_substring_regex(texts, "([a-z])([.,])( |$)", r"\1 \2\3")
        words = pa.compute.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in distinct if w not in self.known])
        here = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        word = here[np.asarray(coded.indices)]
        starts = np.cumsum(self.lengths) - self.lengths
        per_word = self.lengths[word]
        sums = np.concatenate([[0], np.cumsum(per_word)])
        ends = np.asarray(words.offsets) - words.offsets[0].as_py()
        return gather(self.ids, starts[word], per_word), sums[ends[1:]] - sums[ends[:-1]]


def text_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: ``id, piece, start, length, ids_crc32``.

    A document is the ids of its text, then ``end_id``; null counts as empty.
    Only a document over ``capacity`` is cut, after every ``capacity`` ids.
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers.
    """
    def cut(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = worker_wide(f"word ids {tokenizer_path}", lambda: WordIds(tokenizer_path))
        end = np.array([end_id], "<u4")
        for batch in batches:
            names = batch.column(0)
            for first, last in slices(batch.column(1)):
                ids, counts = ids_of.texts(batch.column(1).slice(first, last - first))
                ids = ids.astype("<u4", copy=False)
                stops = np.cumsum(counts)
                row, piece, start, length, crc = [], [], [], [], []
                for i, (stop, count) in enumerate(zip(stops.tolist(), counts.tolist())):
                    for n, at in enumerate(range(0, count + 1, capacity)):
                        part = ids[stop - count + at:min(stop, stop - count + at + capacity)]
                        check = zlib.crc32(part)
                        size = len(part)
                        if size < capacity:
                            check, size = zlib.crc32(end, check), size + 1
                        row.append(first + i)
                        piece.append(n)
                        start.append(at)
                        length.append(size)
                        crc.append(check)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece lengths: longest first, each into the fullest bin that has room."""
    open_bins: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    with_room = 0  # bit r is set when a bin with room r is open
    bins = []
    for length in sorted(lengths, reverse=True):
        fitting = with_room >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                with_room ^= 1 << room
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(length)
        open_bins[room - length].append(chosen)
        with_room |= 1 << (room - length)
    return bins


def _exchange(full: list[int], donor: list[int], room: int) -> tuple | None:
    """What to swap so that most tokens, at most ``room``, move from ``donor`` to ``full``.

    Returns the lengths ``full`` gives and those it takes: none for one (a move),
    one for one, or one for two. ``full`` is the fuller bin, so whatever moves
    raises the sum of the squared fills.
    """
    best, found = 0, None
    for length in donor:
        if best < length <= room:
            best, found = length, ((), (length,))
        for own in full:
            if best < length - own <= room:
                best, found = length - own, ((own,), (length,))
    if best < room:
        ordered = sorted(donor)
        for own in full:
            for i, length in enumerate(ordered):
                j = bisect_right(ordered, own + room - length) - 1
                if j > i and length + ordered[j] - own > best:
                    best, found = length + ordered[j] - own, ((own,), (length, ordered[j]))
    return found


def _tightened(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """The bins after each, from the fullest on, has been filled from emptier ones."""
    bins = [list(b) for b in bins]
    waiting = sorted((sum(b), i) for i, b in enumerate(bins))
    while waiting:
        fill, at = waiting.pop()
        full = bins[at]
        while fill < capacity:
            most, best = 0, None
            for place, (_, i) in enumerate(waiting[:DONORS]):
                if found := _exchange(full, bins[i], capacity - fill):
                    moved = sum(found[1]) - sum(found[0])
                    if moved > most:
                        most, best = moved, (place, found)
                    if fill + moved == capacity:
                        break
            if best is None:
                break
            place, (given, taken) = best
            left, i = waiting.pop(place)
            for length in taken:
                bins[i].remove(length)
            for length in given:
                full.remove(length)
            full.extend(taken)
            bins[i].extend(given)
            fill += most
            if bins[i]:
                insort(waiting, (left - most, i))
    return [b for b in bins if b]


def local_search(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Fewer bins with the same pieces, by exchanges that raise the sum of the squared fills.

    Stops when the bins are as few as their total needs, or when a pass over all
    of them empties none.
    """
    least = -(-sum(map(sum, bins)) // capacity)
    before = len(bins) + 1
    while least < len(bins) < before:
        before, bins = len(bins), _tightened(bins, capacity)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 2048,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    Needs a column ``length`` (1 to ``capacity``); all others pass through. Full
    pieces are sequences by themselves. Sequences have no gaps before their end.
    """
    pieces = saved(pieces, "text-pieces")
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    loose = pieces.where(F.col("length") < capacity)
    groups = -(-loose.count() // group_pieces) or 1

    def pack(batches):
        from pyspark import TaskContext

        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        lengths = table.column("length").to_numpy()
        waiting = {}
        for row, length in enumerate(lengths.tolist()):
            waiting.setdefault(length, []).append(row)
        sequence = np.zeros(len(lengths), np.int64)
        offset = np.zeros(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 32
        for n, members in enumerate(local_search(best_fit(lengths.tolist(), capacity), capacity)):
            at = 0
            for length in members:
                row = waiting[length].pop()
                sequence[row], offset[row] = first + n, at
                at += length
        table = table.append_column("sequence_id", pa.array(sequence))
        yield from table.append_column("offset", pa.array(offset)).to_batches()

    schema = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long"
    return whole.unionByName(loose.repartition(groups).mapInArrow(pack, schema))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    One row per piece: the id, ``piece`` (from 0), ``start`` (its document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Rows
    that repeat are packed as often as they occur. An empty table gives no rows.
    """
    pieces = text_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col)
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_col)
