"""Aligning the tokens of two tokenizers over a collection of texts.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
two are linked. How often two tokens are linked in all texts tells how well they
correspond, as is needed to move a model's embeddings to another vocabulary.

The links are kept as an inverted index. Each pair of tokens has a bitmap of the
documents that link it, and further bitmaps, one per binary digit, of how often each
document does so again. Ones are counted to get the pair's score, and the same
bitmaps then carry the scores back to the documents.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm import packing
from fleetscope.llm.packing import gather, slices, worker_wide
from fleetscope.session import saved

# Executors need only the public libraries: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(packing)

#: Documents of one block at most: their numbers in it take two bytes.
BLOCK_DOCUMENTS = 65_536
#: Pairs of a document and a link at which a block is closed; they take 16 bytes each.
BLOCK_POSTINGS = 4_000_000
#: Links and pieces of text that a Python worker remembers at most before it starts afresh.
REMEMBERED_LINKS, REMEMBERED_PIECES = 4_000_000, 300_000
#: Bytes of text that are aligned at once, and cells of a table of plain bits filled at once.
SLICE_BYTES, DENSE_CELLS = 2_000_000, 16_000_000
#: Bits of a key for a token id and for a document's number in its block.
TOKEN_BITS, SLOT_BITS = 24, 16

#: Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

_INDEX = pa.schema([
    ("block", pa.int64()), ("slot", pa.int32()), ("id", pa.string()), ("n_a", pa.int64()),
    ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("dense", pa.bool_()),
    ("bits", pa.binary())])


def _joined(tokens: pa.Array, ids: np.ndarray) -> bytes:
    return _strung(tokens.take(pa.array(ids)), np.array([0, len(ids)]), b"")[0].as_py()


def _strung(texts: pa.Array, edges: np.ndarray, sign: str | bytes) -> pa.Array:
    """The texts between each two edges, joined by a sign."""
    return pa.compute.binary_join(pa.LargeListArray.from_arrays(
        pa.array(edges, pa.int64()), texts), pa.scalar(sign, texts.type))


def _listed(ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """Token ids as text, joined by commas up to each that is the ``last`` of its group."""
    return _strung(pa.array(ids).cast(pa.large_string()),
                   np.concatenate([[0], np.flatnonzero(last) + 1]), ",")


class PieceAligner:
    """The tokens, groups and links of texts, worked out once for every distinct piece.

    Texts are cut at single spaces, which neither tokenizer reaches across: the
    byte-level one starts a new word there, and no token of the other has a space
    after another character.
    """

    #: A space to cut at, and texts in which some space is none.
    CUT = re.compile("(?<=[^ ▁]) (?=[^\\s▁])")
    UNEVEN = "^ | $|▁| [\\s\\x0b\\x1c-\\x1f\\x{85}\\p{Z}]"

    def __init__(self, path_a: str, path_b: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        # A token that no byte-level text has stands for nothing.
        self.bytes_a = pa.array([bytes(map(BYTE_OF.get, t)) if BYTE_OF.keys() >= set(t) else b""
                                 for t in tokens], pa.large_binary())
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = pa.array([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i)
                                 else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
                                pa.large_binary())
        self.by_piece = all("▁" not in p.lstrip("▁") for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: For every piece: tokens of each kind, links, and whether its bytes differ.
        self.counts = np.zeros((0, 4), np.int64)
        self.groups = pa.array([], pa.large_string())
        self.links = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)

    def _tokens(self, pieces: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer all ids, one piece after another, and how many each piece has."""
        found_a = [e.ids for e in self.a.encode_batch_fast(
            [" " + p for p in pieces], add_special_tokens=False)]
        found_b = self.b.encode(pieces, num_threads=1)
        out = []
        for found in (found_a, found_b):
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            out.append((np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes))
        return out

    def _learn(self, pieces: list[str]) -> None:
        (a, sizes_a), (b, sizes_b) = self._tokens(pieces)
        text = " ".join(["", *pieces]).encode()
        if any(_joined(tokens, ids) != text
               for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            # Some piece is changed by a tokenizer; the others are taken without it.
            differ = np.array([any(_joined(tokens, ids[end - size:end]) != (" " + piece).encode()
                                   for tokens, ids, end, size in (
                                       (self.bytes_a, a, end_a, size_a),
                                       (self.bytes_b, b, end_b, size_b)))
                               for piece, end_a, size_a, end_b, size_b in zip(
                                   pieces, sizes_a.cumsum().tolist(), sizes_a.tolist(),
                                   sizes_b.cumsum().tolist(), sizes_b.tolist())])
            a, b = a[np.repeat(~differ, sizes_a)], b[np.repeat(~differ, sizes_b)]
            sizes_a, sizes_b = np.where(differ, 0, sizes_a), np.where(differ, 0, sizes_b)
        else:
            differ = np.zeros(len(pieces), bool)
        ends_a, ends_b = (np.cumsum(np.asarray(pa.compute.binary_length(tokens))[ids])
                          for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        # No token is empty, so just one of each kind ends at the end of a group.
        shared_a, shared_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        groups = pa.compute.binary_join_element_wise(
            _listed(a, shared_a), _listed(b, shared_b), pa.scalar("|", pa.large_string()))
        links = a[shared_a] << TOKEN_BITS | b[shared_b]
        before = np.concatenate([[0], shared_a.cumsum()])[np.concatenate([[0], sizes_a.cumsum()])]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.links) + before[:-1]])
        self.links = np.concatenate([self.links, links.astype(np.uint64)])
        self.counts = np.concatenate([self.counts, np.stack(
            [sizes_a, sizes_b, np.diff(before), differ], axis=1)])
        self.groups = pa.concat_arrays([self.groups, _strung(groups, before, ";")])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """``tokens of each kind and links`` and a digest per text, then all links with their row.

        Links are pairs of token ids in one number.
        """
        if len(self.known) > REMEMBERED_PIECES or len(self.links) > REMEMBERED_LINKS:
            self.forget()
        totals, digests = np.zeros((len(texts), 3), np.int64), [""] * len(texts)
        rows, links = [], []
        whole = pa.compute.equal(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        uneven = pa.compute.match_substring_regex(texts, self.UNEVEN).to_numpy(
            zero_copy_only=False)
        uneven = uneven | (not self.by_piece)
        for part in (~whole & ~uneven, ~whole & uneven):
            at = np.flatnonzero(part)
            own = texts.filter(pa.array(part))
            if not len(at):
                continue
            if not uneven[at[0]]:
                pieces = pa.compute.split_pattern(own, " ")
            else:
                cut = self.CUT.split if self.by_piece else lambda text: [text]
                pieces = pa.array(map(cut, own.to_pylist()), pa.list_(own.type))
            coded = pieces.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            self._learn([p for p in distinct if p not in self.known])
            codes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[
                np.asarray(coded.indices)]
            edges = np.asarray(pieces.offsets) - pieces.offsets[0].as_py()
            sums = np.concatenate([np.zeros((1, 4), np.int64), self.counts[codes].cumsum(axis=0)])
            sums = sums[edges[1:]] - sums[edges[:-1]]
            good = sums[:, 3] == 0
            totals[at] = np.where(good[:, None], sums[:, :3], 0)
            joined = _strung(self.groups.take(pa.array(codes)), edges, ";")
            for row, text, fine in zip(at.tolist(), joined, good.tolist()):
                if fine:
                    digests[row] = hashlib.sha256(text.as_buffer()).hexdigest()
            codes = codes[np.repeat(good, np.diff(edges))]
            links.append(gather(self.links, self.starts[codes], self.counts[codes, 2]))
            rows.append(np.repeat(at, totals[at, 2]))
        return (totals, digests, np.concatenate([*links, np.zeros(0, np.uint64)]),
                np.concatenate([*rows, np.zeros(0, np.int64)]))


def bitmaps(block: int, keys: np.ndarray, times: np.ndarray, size: int) -> Iterator[dict]:
    """Columns of the block's bitmaps: ``a, b, plane, dense, bits``.

    ``keys`` are ascending pairs with the number of a document, and ``times`` how
    often the document links the pair. Plane 0 has all documents of a pair, plane k
    those whose number of further times has the binary digit k. A bitmap is stored as
    the places of its ones or, where that is shorter, as plain bits (``dense``).
    """
    for plane in range(int(times.max(initial=0) - 1).bit_length() + 1 if len(keys) else 0):
        own = keys if plane == 0 else keys[(times - 1) >> (plane - 1) & 1 == 1]
        if not len(own):
            continue
        slots = (own & np.uint64((1 << SLOT_BITS) - 1)).astype(np.uint16)
        pairs = own >> np.uint64(SLOT_BITS)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(pairs)) + 1])
        lengths = np.diff([*starts, len(own)])
        a = (pairs[starts] >> np.uint64(TOKEN_BITS)).astype(np.int32)
        b = (pairs[starts] & np.uint64((1 << TOKEN_BITS) - 1)).astype(np.int32)
        dense = lengths * 16 > size
        at_once = max(1, DENSE_CELLS // size)
        several = np.flatnonzero(dense)
        for of in (np.flatnonzero(~dense), *(several[i:i + at_once]
                                             for i in range(0, len(several), at_once))):
            if not len(of):
                continue
            data = gather(slots, starts[of], lengths[of])
            ends = 2 * np.concatenate([[0], lengths[of].cumsum()])
            if dense[of[0]]:
                ones = np.zeros((len(of), size), bool)
                ones[np.repeat(np.arange(len(of)), lengths[of]), data] = True
                data = np.packbits(ones, axis=1, bitorder="little")
                ends = np.arange(len(of) + 1) * data.shape[1]
            yield {"block": np.full(len(of), block), "a": a[of], "b": b[of],
                   "plane": np.full(len(of), plane, np.int32), "dense": dense[of],
                   "bits": pa.Array.from_buffers(pa.binary(), len(of), [
                       None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])}


def weight(plane: Column) -> Column:
    """How many links a one in a plane stands for."""
    return F.when(plane == 0, 1).otherwise(F.pow(F.lit(2), plane - 1)).cast("long")


def _rows(columns: dict) -> pa.RecordBatch:
    """A batch of the index; columns that are not given are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
         for f in _INDEX], schema=_INDEX)


def link_index(docs: DataFrame, path_a: str, path_b: str, id_col: str, text_col: str) -> DataFrame:
    """Rows of documents (with ``slot``) and of bitmaps (with ``bits``), block by block."""
    def index(batches):
        aligner = worker_wide(f"aligner {path_a} {path_b}", lambda: PieceAligner(path_a, path_b))
        block, size, postings = TaskContext.get().partitionId() << 32, 0, []
        waiting = 0

        def close():
            if postings:
                keys, times = map(np.concatenate, zip(*postings))
                sorting = np.argsort(keys)
                yield from map(_rows, bitmaps(block, keys[sorting], times[sorting], size))

        for batch in batches:
            ids, texts = batch.columns
            for first, last in slices(texts, SLICE_BYTES):
                # Parts of up to the documents that still fit into a block.
                while first < last:
                    stop = min(last, first + BLOCK_DOCUMENTS - size)
                    totals, digests, links, rows = aligner.texts(texts.slice(first, stop - first))
                    slots = np.arange(size, size + stop - first)
                    yield _rows({
                        "block": np.full(len(slots), block), "slot": slots.astype(np.int32),
                        "id": ids.slice(first, stop - first), "n_a": totals[:, 0],
                        "n_b": totals[:, 1], "n_groups": totals[:, 2], "groups_sha256": digests})
                    postings.append(np.unique(
                        links << np.uint64(SLOT_BITS) | slots[rows].astype(np.uint64),
                        return_counts=True))
                    waiting += len(postings[-1][0])
                    size, first = size + stop - first, stop
                    if size == BLOCK_DOCUMENTS or waiting > BLOCK_POSTINGS:
                        yield from close()
                        block, size, postings, waiting = block + 1, 0, [], 0
        yield from close()

    schema = ("block long, slot int, id string, n_a long, n_b long, n_groups long, "
              "groups_sha256 string, a int, b int, plane int, dense boolean, bits binary")
    return docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")) \
        .select("id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(index, schema)


def pair_scores(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_links, best`` for all pairs of linked tokens.

    Blocks hold different documents, so the ones of a pair's merged bitmap are those
    of its blocks together. ``best`` tells whether no other token has more links to ``b``.
    """
    ones = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(
        F.octet_length("bits") / 2).cast("long")
    counted = index.where("bits IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, ones).otherwise(0)).alias("n_docs"),
        F.sum(ones * weight(F.col("plane"))).alias("n_links"))
    # A window holds at most as many rows as the first vocabulary has tokens.
    most = F.max("n_links").over(Window.partitionBy("b"))
    return counted.withColumn("best", F.col("n_links") == most)


def _returned(scored: DataFrame) -> DataFrame:
    """``block, slot, n_best, count_sum`` from bitmaps with their pair's score, sorted by block."""
    def add(batches):
        block, sums = None, np.zeros((2, 1 << SLOT_BITS), np.int64)

        def close():
            slots = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_pydict({
                "block": np.full(len(slots), block or 0), "slot": slots.astype(np.int32),
                "n_best": sums[0, slots], "count_sum": sums[1, slots]})

        for batch in batches:
            blocks, links, scores, best, dense = (
                batch[c].to_numpy(zero_copy_only=False)
                for c in ("block", "links", "n_links", "best", "dense"))
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if blocks[first] != block:
                    if block is not None:
                        yield close()
                    block, sums = blocks[first], np.zeros_like(sums)
                bits = batch["bits"].slice(first, last - first)
                own = dense[first:last]
                each = np.stack([(links * best)[first:last], (links * scores)[first:last]])
                sparse = bits.filter(pa.array(~own))
                slots = np.frombuffer(b"".join(sparse.to_pylist()), np.uint16)
                lengths = pa.compute.binary_length(sparse).to_numpy(zero_copy_only=False) // 2
                for kind in (0, 1):
                    np.add.at(sums[kind], slots, np.repeat(each[kind][~own], lengths))
                for i in np.flatnonzero(own):
                    ones = np.unpackbits(np.frombuffer(bits[i].as_buffer(), np.uint8),
                                         bitorder="little")
                    sums[:, :len(ones)] += ones * each[:, i:i + 1]
        if block is not None:
            yield close()

    return scored.mapInArrow(add, "block long, slot int, n_best long, count_sum long")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers correspond, per document and per pair of tokens.

    ``path_a`` is a byte-level model for ``tokenizers`` and gets every text after a
    space; ``path_b`` is a ``sentencepiece`` model, which adds one itself. Special
    tokens in a text are plain text.

    The first table has one row per row: the id, ``n_a`` and ``n_b`` tokens,
    ``n_groups`` (parts of the text between bytes where both end a token),
    ``n_links`` (pairs of tokens that end together), ``n_best`` (those whose pair has
    the most links in all texts among the pairs of its second token, ties included),
    ``count_sum`` (links in all texts, summed over the document's links) and
    ``groups_sha256``, a digest of the ids ``a1,a2|b1;a3|b2,b3``. A null or empty
    text has no tokens, and neither has one that a tokenizer changes: it gets zeros
    and an empty digest. The second table is ``pair_scores``.
    """
    index = saved(link_index(docs, path_a, path_b, id_col, text_col), "token-links")
    pairs = saved(pair_scores(index), "token-pairs")
    scored = index.where("bits IS NOT NULL").join(pairs, ["a", "b"]).select(
        "block", weight(F.col("plane")).alias("links"), "dense", "bits", "n_links",
        F.col("best").cast("long").alias("best"))
    returned = _returned(scored.repartition("block").sortWithinPartitions("block"))
    zero = F.lit(0).cast("long")
    per_document = index.where("slot IS NOT NULL").join(returned, ["block", "slot"], "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_a", "n_b", "n_groups",
        F.col("n_groups").alias("n_links"), F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
    return per_document, pairs
