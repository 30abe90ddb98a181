"""Vectorised words and word hashes of whole Arrow batches of texts.

A word is a maximal run of characters other than blank and tab to carriage
return. All positions are byte offsets into the batch's UTF-8 data; no text is
turned into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, (1 << 20) + 1024)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (both[0], both[1])
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of some rows; row i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, folded: bool = False) -> np.ndarray:
        """Running sums whose differences, scaled back, are hashes of byte ranges."""
        values = _VALUES[LOWER] if folded else _VALUES
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * powers(len(self.data))[0], out=out[1:])
        return out


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20) -> Iterator[tuple[int, Texts]]:
    """Consecutive rows of a string column with at most ``max_bytes`` (one longer row goes alone).

    Yields the first row's index and the rows' texts; NULL counts as empty.
    """
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        _, places, body = chunk.buffers()
        offsets = np.frombuffer(places, dtype=np.int64, count=len(chunk) + 1, offset=8 * chunk.offset) if len(chunk) else np.zeros(1, np.int64)
        data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield first + at, Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
        first += len(chunk)


@dataclass
class Words:
    """Words of some texts in order; text i has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, texts: Texts, folded: bool = True) -> np.ndarray:
        """A 64-bit hash per word; ``folded`` treats A-Z as a-z."""
        sums = texts.prefix_hashes(folded)
        raw = (sums[self.ends] - sums[self.starts]) * powers(len(texts.data) + 1)[1][self.starts]
        return mixed(raw + (self.ends - self.starts).astype(np.uint64))


def words(texts: Texts) -> Words:
    """Find all words; none crosses from one text to the next."""
    solid = ~BLANK[texts.data]
    n = len(solid)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    left = np.ones(n, dtype=bool)
    left[1:] = ~solid[:-1]
    starts = np.flatnonzero(solid & (left | edge[:-1]))
    right = np.ones(n, dtype=bool)
    right[:-1] = ~solid[1:]
    ends = np.flatnonzero(solid & (right | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def shingle_sets(texts: Texts, length: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes (0 to 2**63 - 1) of its ``length``-word shingles.

    Fewer words than that make one shingle of the whole sequence; no words, none.
    """
    found = words(texts)
    hashes = found.hashes(texts)
    total = len(hashes)
    rolled = np.zeros(max(total - length + 1, 0), dtype=np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(rolled)]
    rolled = mixed(rolled) >> np.uint64(1)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= length:
            out.append(np.unique(rolled[a : b - length + 1]).view(np.int64))
        elif b > a:
            whole = (hashes[a:b] * powers(b - a + 1)[0][1:]).sum(keepdims=True)
            out.append((mixed(whole) >> np.uint64(1)).view(np.int64))
        else:
            out.append(np.zeros(0, dtype=np.int64))
    return out


def int_lists(arrays: list[np.ndarray], kind=np.int64) -> pa.Array:
    """An Arrow list column from numpy arrays."""
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=kind)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind, copy=False)))
