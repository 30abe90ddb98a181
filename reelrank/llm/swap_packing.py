"""Packs tokenized documents into as few fixed-length sequences as local search can reach.

Documents are tokenized once. Longer ones are cut, losslessly, into whole
sequences and a first piece with the rest. The pieces are dealt evenly to
groups of bounded size, and each group is packed on its own: pieces are laid
into sequences as they come, and a local search then empties the emptiest
sequences one after another. It moves a piece into the room of another
sequence, or exchanges it for one or two smaller pieces (or two pieces for one).
Every step makes the fuller of the two sequences fuller, so the sum of squared
fills only rises and the search ends.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.packing import PATTERN, RoomTree, default_tokenizer
from reelrank.llm.words import BLANK, Texts, mixed, powers, slices

END_MARK = "<|endoftext|>"
SLICE_BYTES = 2 << 20
# Text bytes whose pieces are packed together; they make at most twice as many bytes of ids.
GROUP_BYTES = 32 << 20


class BatchTokenizer:
    """Byte-pair encoding of many texts at a time.

    A piece of the split pattern always begins at a single blank before a
    visible character. Texts are cut there, each distinct chunk is encoded
    once, and all distinct chunks go through the encoder in one call. The end
    mark is a token of its own wherever a text spells it out.
    """

    # After a blank: control bytes, first bytes of characters that may be white space, and the end mark's first.
    _UNSAFE = BLANK.copy()
    _UNSAFE[:0x21] = True
    _UNSAFE[[0x3C, 0xC2, 0xE1, 0xE2, 0xE3]] = True

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.end = len(table)
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_MARK: self.end})
        self._bytes = np.zeros(self.end + 1, dtype=np.int64)
        self._bytes[list(table.values())] = [len(token) for token in table]
        self._bytes[self.end] = len(END_MARK)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self._bpe.encode(text.decode(), allowed_special="all"), dtype=np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's ids begin."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        inner = np.zeros(len(data) + 1, dtype=bool)
        inner[:-2] = (data[:-1] == 0x20) & ~self._UNSAFE[data[1:]]
        cut = inner.copy()
        cut[texts.offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        sums = texts.prefix_hashes()
        keys = mixed((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts] + (ends - starts).astype(np.uint64))
        _, example, chunk = np.unique(keys, return_index=True, return_inverse=True)
        begins, sizes = starts[example], (ends - starts)[example]
        # Chunks that begin with such a blank can follow one another in one text; others are encoded alone.
        joins = inner[begins]
        order = np.argsort(~joins, kind="stable")
        begins, sizes, together = begins[order], sizes[order], int(joins.sum())
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        after = np.cumsum(sizes)
        joined = after[together - 1] if together else 0
        body = data[np.repeat(begins[:together] - (after - sizes)[:together], sizes[:together]) + np.arange(joined)]
        parts = [self._ids(body.tobytes()), *(self._ids(data[b : b + n].tobytes()) for b, n in zip(begins[together:].tolist(), sizes[together:].tolist()))]
        flat = np.concatenate(parts)
        # Token lengths in bytes tell where each chunk's ids end.
        counted = np.cumsum(self._bytes[flat])
        upto = np.searchsorted(counted, after, side="left") + 1
        first = np.concatenate([[0], upto[:-1]])
        counts = (upto - first)[place[chunk]]
        total = np.cumsum(counts)
        out = flat[np.repeat(first[place[chunk]] - (total - counts), counts) + np.arange(total[-1])]
        return out, np.concatenate([[0], total])[np.searchsorted(starts, texts.offsets)]


@lru_cache(1)
def _tokenizer(ranks: bytes) -> BatchTokenizer:
    """One tokenizer per Python worker."""
    return BatchTokenizer(ranks)


class Shelves:
    """Sequences of pieces, with an index of the places that underfull ones can offer.

    An offer is a sequence's room together with up to two pieces that it would
    hand back. Offers are listed by the capacity that results for something new
    and by the size handed back.
    """

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.rows: list[list[int]] = []
        self.fill: list[int] = []
        open_rows = RoomTree(capacity)
        for piece, size in enumerate(sizes):
            room, row = open_rows.take(size) or (capacity, len(self.rows))
            if row == len(self.rows):
                self.rows.append([])
                self.fill.append(0)
            self.rows[row].append(piece)
            self.fill[row] += size
            if room > size:
                open_rows.add(room - size, row)
        self.changes = [0] * len(self.rows)
        self.offers: dict[tuple[int, int], list[tuple[int, int, tuple[int, ...]]]] = {}
        # Bit b of backs[c] is set while offers[c, b] is listed, bit c of offered while backs[c] has bits.
        self.backs, self.offered = [0] * (capacity + 1), 0
        self.news = self.exchanges = 0
        self.failed: dict[int, tuple[int, int]] = {}
        for row in range(len(self.rows)):
            self._offer(row)

    def _offer(self, row: int) -> None:
        room = self.capacity - self.fill[row]
        if not room or not self.rows[row]:
            return
        held = {self.sizes[p]: p for p in self.rows[row]}
        for back in [(), *((p,) for p in held.values()), *combinations(held.values(), 2)]:
            size = sum(self.sizes[p] for p in back)
            own = self.offers.setdefault((room + size, size), [])
            if not own:
                self.backs[room + size] |= 1 << size
                self.offered |= 1 << (room + size)
                self.news += 1
            own.append((row, self.changes[row], back))

    def _valid(self, capacity: int, size: int) -> tuple[int, tuple[int, ...]] | None:
        own = self.offers[capacity, size]
        while own:
            row, change, back = own[-1]
            if change == self.changes[row]:
                return row, back
            own.pop()
        self.backs[capacity] ^= 1 << size
        if not self.backs[capacity]:
            self.offered ^= 1 << capacity
        return None

    def place_for(self, size: int, source: int) -> tuple[int, tuple[int, ...]] | None:
        """The tightest offer for ``size`` that leaves its sequence fuller than itself and than ``source`` were."""
        room = self.capacity - self.fill[source]
        if self.failed.get(size, (-1, 0)) >= (self.news, room):
            return None
        capacity = size
        while rest := self.offered >> capacity:
            capacity += (rest & -rest).bit_length() - 1
            if capacity >= size + room:
                break
            while smaller := self.backs[capacity] & ((1 << size) - 1):
                if found := self._valid(capacity, smaller.bit_length() - 1):
                    return found
            capacity += 1
        self.failed[size] = self.news, room
        return None

    def exchange(self, source: int, given: tuple[int, ...], row: int, back: tuple[int, ...]) -> None:
        """Put pieces of ``source`` into ``row`` and take ``back`` in return."""
        moved = sum(self.sizes[p] for p in given) - sum(self.sizes[p] for p in back)
        self.rows[source] = [p for p in self.rows[source] if p not in given] + list(back)
        self.rows[row] = [p for p in self.rows[row] if p not in back] + list(given)
        self.fill[source] -= moved
        self.fill[row] += moved
        self.changes[row] += 1
        self.exchanges += 1
        self._offer(row)

    def emptied(self, source: int) -> bool:
        """Hand the pieces of one sequence to others until it is empty or no exchange is left."""
        self.changes[source] += 1
        while self.rows[source]:
            own = sorted({self.sizes[p]: p for p in self.rows[source]}.values(), key=lambda p: -self.sizes[p])
            for given in [*((p,) for p in own), *combinations(own, 2)]:
                found = self.place_for(sum(self.sizes[p] for p in given), source)
                if found:
                    self.exchange(source, given, *found)
                    break
            else:
                self._offer(source)
                return False
        return True


def searched(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers after best fit in the given order and the local search."""
    shelves = Shelves(sizes, capacity)
    least = -(-sum(sizes) // capacity)
    left, before = len(shelves.rows), -1
    while left > least and shelves.exchanges > before:
        before = shelves.exchanges
        underfull = [r for r, own in enumerate(shelves.rows) if own and shelves.fill[r] < capacity]
        for row in sorted(underfull, key=lambda r: shelves.fill[r]):
            if left > least and shelves.fill[row] < capacity:
                left -= shelves.emptied(row)
    return [own for own in shelves.rows if own]


def packed_rows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, none over ``capacity``, as few as the local search reaches.

    Where the search ends above the least possible count, the rows that are still
    underfull are laid out anew, large pieces first, and searched once more.
    """
    rows = searched(sizes, capacity)
    if len(rows) * capacity - sum(sizes) < capacity:
        return rows
    full, loose = [], []
    for own in rows:
        (full if sum(sizes[p] for p in own) == capacity else loose).append(own)
    pieces = sorted((p for own in loose for p in own), key=lambda p: (-sizes[p], p))
    again = [[pieces[k] for k in own] for own in searched([sizes[p] for p in pieces], capacity)]
    return full + min(loose, again, key=len)


PIECES = "row long, doc_id long, piece int, start long, ids binary"
PLACED = "doc_id long, piece int, start long, ids binary, sequence_id long, offset int"


def _tokenized(docs: DataFrame, ranks: bytes, capacity: int, end_id: int) -> DataFrame:
    """PIECES of all documents; ``row`` numbers them apart, also where documents repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, texts in slices(batch["text"], SLICE_BYTES):
                flat, offsets = bpe.encode(texts)
                ids = np.insert(flat, offsets[1:], end_id).astype("<u4")
                begin = offsets + np.arange(len(offsets))
                sizes = np.diff(begin)
                count = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                # Only the first piece may be shorter than a sequence.
                start = np.maximum(0, sizes[doc] - (count[doc] - piece) * capacity)
                edges = np.append(begin[doc] + start, begin[-1]) * 4
                body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
                columns = [pa.array(row + np.arange(len(doc))), batch["doc_id"].take(pa.array(at + doc)), pa.array(piece, pa.int32()), pa.array(start), body.cast(pa.binary())]
                row += len(doc)
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "piece", "start", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def packed(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents (doc_id, text) with their places in sequences of at most ``capacity`` ids.

    One row per piece: ``start`` counts the document's ids before it, ``ids`` are
    little-endian 32-bit token ids, ``offset`` is its place in the sequence
    ``sequence_id``; the pieces of a sequence leave no gap. Every document ends with
    ``end_id``; NULL and empty texts have just that. Repeated rows are packed each
    time, other columns are left out. ``tokenizer`` is the path of a rank file that
    the driver can read.
    """
    with open(tokenizer or default_tokenizer(), "rb") as file:
        pieces = _tokenized(docs, file.read(), capacity, end_id)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if len(b)]
        if not own:
            return
        row = np.concatenate([b["row"].to_numpy() for b in own])
        sizes = np.concatenate([pc.binary_length(b["ids"]).to_numpy() for b in own]) // 4
        order = np.argsort(row)  # the same order after a lost task
        sequence, offset = np.zeros(len(row), dtype=np.int64), np.zeros(len(row), dtype=np.int32)
        for number, pieces in enumerate(packed_rows(sizes[order].tolist(), capacity)):
            places = order[pieces]
            sequence[places] = (TaskContext.get().partitionId() << 32) + number
            offset[places] = np.cumsum(sizes[places]) - sizes[places]
        at = 0
        for b in own:
            new = [pa.array(sequence[at : at + len(b)]), pa.array(offset[at : at + len(b)])]
            at += len(b)
            yield pa.RecordBatch.from_arrays([*b.columns[1:], *new], names=[*b.schema.names[1:], "sequence_id", "offset"])

    return pieces.repartition(size // GROUP_BYTES + 1, "row").mapInArrow(pack, PLACED)
