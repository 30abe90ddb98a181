"""Token ids packed into fixed-length rows for training.

Documents are tokenized and laid into rows of ``row_tokens`` ids. Longer
documents are split, losslessly, into full rows and a rest. The pieces of many
documents are then placed in decreasing order, each into the row with the least
room that still takes it; a segment tree over the room left finds that row.
Rows are written as matrices of little-endian 16- or 32-bit ids together with
the cumulative segment lengths and the places where positions restart.

Each task packs its own documents, a bounded number of tokens at a time. There
is no shuffle, and a lost task only repeats its own part.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import BLANK, Texts, mixed, powers, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 200_000


def default_tokenizer() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Byte-pair encoding with a cache of chunks (a word with the blank before it).

    The split pattern always starts a new piece at a single blank before a
    visible character, so chunks can be encoded on their own without changing
    any id.
    """

    # After a blank: control bytes, and first bytes of characters that may be white space.
    _UNSAFE = BLANK.copy()
    _UNSAFE[:0x21] = True
    _UNSAFE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.size = len(table)
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._known: dict[int, np.ndarray] = {}

    def decode(self, ids: list[int]) -> str:
        return self._bpe.decode(ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's ids begin."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 0x20) & ~self._UNSAFE[data[1:]]
        cut[texts.offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        sums = texts.prefix_hashes()
        keys = mixed((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts] + (ends - starts).astype(np.uint64))
        distinct, example, chunk = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._known) > CACHED_CHUNKS:
            self._known.clear()
        body, ids = data.tobytes(), []
        for key, a, b in zip(distinct.tolist(), starts[example].tolist(), ends[example].tolist()):
            own = self._known.get(key)
            if own is None:
                own = np.array(self._bpe.encode_ordinary(body[a:b].decode()), dtype=np.uint32)
                self._known[key] = own
            ids.append(own)
        lengths = np.array([len(x) for x in ids])
        begins = (np.cumsum(lengths) - lengths)[chunk]
        counts = lengths[chunk]
        after = np.cumsum(counts)
        flat = np.concatenate(ids)[np.repeat(begins - (after - counts), counts) + np.arange(after[-1])]
        return flat, np.concatenate([[0], after])[np.searchsorted(starts, texts.offsets)]


class RoomTree:
    """Segment tree over the room left in open rows; finds the tightest row that fits."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers; pieces go in decreasing size to the fullest row that takes them."""
    tree, rows = RoomTree(capacity), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fit = tree.take(sizes[piece])
        room, row = fit if fit else (capacity, len(rows))
        if not fit:
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.add(room - sizes[piece], row)
    return rows


@dataclass(frozen=True)
class Layout:
    """Shape of the output: ids per row, rows per matrix, tokens that are packed together."""

    row_tokens: int = 2048
    matrix_rows: int = 64
    batch_tokens: int = 2_000_000


PACKED = (
    "token_rows int, row_tokens int, id_bytes int, ids binary, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


def _matrices(ids: list[np.ndarray], names: list[int | None], layout: Layout, kind: type, pad: int) -> Iterator[pa.RecordBatch]:
    width = layout.row_tokens
    pieces = [(d, at) for d, own in enumerate(ids) for at in range(0, len(own), width)]
    rows = best_fit([min(width, len(ids[d]) - at) for d, at in pieces], width)
    for first in range(0, len(rows), layout.matrix_rows):
        part = rows[first : first + layout.matrix_rows]
        matrix = np.full((len(part), width), pad, dtype=kind)
        ends, resets, docs, offsets = [0], [], [], []
        for r, row in enumerate(part):
            at = 0
            for piece in row:
                doc, begin = pieces[piece]
                own = ids[doc][begin : begin + width]
                matrix[r, at : at + len(own)] = own
                resets.append(r * width + at)
                at += len(own)
                ends.append(r * width + at)
                docs.append(names[doc])
                offsets.append(begin)
            if at < width:  # padding is a segment of its own, without a document
                resets.append(r * width + at)
                ends.append((r + 1) * width)
                docs.append(None)
                offsets.append(None)
        values = [len(part), width, matrix.itemsize, matrix.astype(matrix.dtype.newbyteorder("<")).tobytes(), ends, resets, docs, offsets]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=[c.split()[0] for c in PACKED.split(", ")])


_tokenizers: dict[int, Tokenizer] = {}


def packed(docs: DataFrame, tokenizer: str | None = None, layout: Layout = Layout()) -> DataFrame:
    """Matrices of token ids for all documents (doc_id, text); one row per matrix.

    Every document is followed by an end id, one above the largest in the
    vocabulary, which also pads rows. Columns: ``ids`` holds token_rows x
    row_tokens ids of id_bytes each, row by row. Segment i spans
    segment_ends[i] to segment_ends[i + 1] of that matrix and belongs to
    doc_ids[i], starting at that document's token doc_offsets[i]; padding has
    NULL there. position_resets lists where positions start again at 0. NULL
    and empty texts give just the end id. Repeated rows are packed each time.
    ``tokenizer`` is the path of a rank file that the driver can read.
    """
    with open(tokenizer or default_tokenizer(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(ranks.value)
        if key not in _tokenizers:
            _tokenizers[key] = Tokenizer(ranks.value)
        bpe = _tokenizers[key]
        kind = np.uint16 if bpe.size < 2**16 else np.uint32
        ids, names, held = [], [], 0
        for batch in batches:
            for at, texts in slices(batch["text"], 1 << 20):
                flat, offsets = bpe.encode(texts)
                flat = flat.astype(kind)
                names += batch["doc_id"].slice(at, len(texts)).to_pylist()
                ids += [np.append(flat[a:b], kind(bpe.size)) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                held += len(flat)
                if held >= layout.batch_tokens:
                    yield from _matrices(ids, names, layout, kind, bpe.size)
                    ids, names, held = [], [], 0
        if ids:
            yield from _matrices(ids, names, layout, kind, bpe.size)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED)
