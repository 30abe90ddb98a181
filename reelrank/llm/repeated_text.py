"""Removes long byte strings that occur more than once in a corpus.

Equal strings first have to meet. Every window of the minimum length is assigned
to an anchor, the lowest-hashed 16 bytes inside it, so equal windows have equal
anchors at equal places. Neighbouring windows share their anchor and form a run.
Runs whose anchor occurs once hold nothing repeated; runs with equal text are
repeated throughout. Both are settled by hashes alone.

What is left, parts of runs that share an anchor but differ in text, is decided
on a Burrows-Wheeler transform of those parts. Starting from the empty string, all
strings are extended backwards by one byte at a time, breadth first. Each step
yields the places in suffix order where the common prefix has exactly that
length, so prefixes come in increasing order and the search stops at the minimum
length. Neighbours in suffix order that are still joined then share that many
bytes or more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import discard, stored
from reelrank.llm.words import Texts, mixed, powers, slices

GRAM = 16
PLACE_BITS = np.uint64(24)
# Window starts handled at once, and bytes of runs that share one transform.
SPAN = 1 << 20
BATCH_BYTES = 1 << 20
# Windows that are settled together, and symbols that one transform can hold.
STEP = 32
SYMBOLS = 2**21
# Symbols of a usual transform. Only text with a common core, which has to stay together, makes larger ones.
USUAL_SYMBOLS = 2**19
# Anchors with more different runs than this are decided window by window.
WIDE = 4000


def _runs(texts: Texts, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, length, left, anchor, body) of all runs; starts count from the text's first byte."""
    grams = least - GRAM + 1
    for low in range(0, max(len(texts.data) - least + 1, 0), SPAN):
        data = texts.data[low : low + SPAN + least - 1]
        n = len(data) - least + 1
        sums = Texts(data, np.array([0, len(data)])).prefix_hashes()
        back = powers(len(data) + 1)[1]
        gram = mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(data) - GRAM + 1])
        keyed = (gram >> PLACE_BITS << PLACE_BITS) | np.arange(len(gram), dtype=np.uint64)
        # Lowest key of each window, from running minima within blocks of window size.
        blocks = -(-len(keyed) // grams)
        padded = np.full(blocks * grams, np.iinfo(np.uint64).max)
        padded[: len(keyed)] = keyed
        padded = padded.reshape(blocks, grams)
        ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(padded, axis=1).ravel()
        lowest = np.minimum(ahead[:n], behind[grams - 1 : grams - 1 + n])
        anchor = (lowest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)

        owner = np.searchsorted(texts.offsets, low + np.arange(n), side="right") - 1
        whole = low + np.arange(n) + least <= texts.offsets[owner + 1]
        change = np.ones(n + 1, dtype=bool)
        change[1:n] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(change)
        start, end = edges[:-1], edges[1:]
        start, end = start[whole[start]], end[whole[start]]
        if not len(start):
            continue
        length = end - start + least - 1
        body = mixed((sums[start + length] - sums[start]) * back[start] + length.astype(np.uint64))
        body = mixed(body ^ ((anchor[start] - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        yield owner[start], low + start - texts.offsets[owner[start]], length, anchor[start] - start, gram[anchor[start]].view(np.int64), body.view(np.int64)


def _find_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"]):
            for text, *columns in _runs(texts, least):
                rows = pa.array(at + text)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows), *(pa.array(x, pa.int64()) for x in columns)],
                    names=["doc_id", "text_hash", "start", "length", "left", "anchor", "body"],
                )


PLACE = np.uint64(21)  # bits for a place in a transform of fewer than 2**21 symbols
PLACE_MASK = (np.uint64(1) << PLACE) - np.uint64(1)


def _order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``keys`` (below 2**43) and where each one was; plain sorting of packed values is fast."""
    both = np.sort((keys << PLACE) | np.arange(len(keys), dtype=np.uint64))
    return both >> PLACE, (both & PLACE_MASK).astype(np.int64)


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes sorted by at least their first ``depth`` symbols.

    Symbols are below 2**21. Also returns which sorted rows start with the same
    few symbols as the row above, and how many symbols that is.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    first = max(1, 42 // bits)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(first):
        key <<= np.uint64(bits)
        key[: max(n - k, 0)] |= symbols[k:].astype(np.uint64)
    reach, same = first, None
    while True:
        ranked, order = _order(key)
        fresh = np.ones(n, dtype=bool)
        fresh[1:] = ranked[1:] != ranked[:-1]
        same = ~fresh if same is None else same
        if reach >= depth or fresh.all():
            return order, same, first
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = fresh.cumsum().astype(np.uint64)
        key = rank << PLACE
        key[: max(n - reach, 0)] |= rank[reach:]
        reach *= 2


def repeated_starts(pieces: list[np.ndarray], least: int) -> list[np.ndarray]:
    """For each byte string the starts (mask) of ``least`` bytes that also start somewhere else."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1) - 1
    n = int(ends[-1]) + 1
    if n > SYMBOLS:
        raise ValueError(f"{n} symbols do not fit one transform")
    inside = np.ones(n, dtype=bool)
    inside[ends] = False
    text = np.concatenate(pieces)
    codes = np.zeros(256, dtype=np.int64)
    codes[np.unique(text)] = np.arange(1, len(np.unique(text)) + 1)
    symbols = np.zeros(n, dtype=np.int64)  # 0 ends a string; no window of ``least`` bytes holds one
    symbols[inside] = codes[text]
    order, same, depth = suffix_order(symbols, least + 1)
    transform = symbols[order - 1]
    previous = np.empty(n, dtype=np.int64)
    previous[_order(transform.astype(np.uint64))[1]] = np.arange(n)

    # Rows that share fewer than ``least`` symbols with the row above. Strings of
    # the first few symbols are known from sorting; longer ones come by extension.
    split = np.ones(n + 1, dtype=bool)
    if depth < least:
        split[:-1] = ~same
        low = np.flatnonzero(split)
        low, high = low[:-1], low[1:]
    else:
        split[1:-1] = False
        low, high, depth = np.array([0]), np.array([n]), 0
    for _ in range(depth, least):
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        rows = np.arange(len(owner)) + np.repeat(low - (np.cumsum(size) - size), size)
        extended, at = _order(previous[rows].astype(np.uint64))
        extended, owner, symbol = extended.astype(np.int64), owner[at], transform[rows[at]]
        edge = np.ones(len(extended) + 1, dtype=bool)
        edge[1:-1] = (extended[1:] != extended[:-1] + 1) | (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])
        edge = np.flatnonzero(edge)
        low, high = extended[edge[:-1]], extended[edge[1:] - 1] + 1
        fresh = ~split[high]
        low, high = low[fresh], high[fresh]
        split[high] = True
        if not len(low):
            break
    joined = ~split[:-1]
    joined[:-1] |= ~split[1:-1]
    repeated = np.zeros(n, dtype=bool)
    repeated[order] = joined
    out = []
    for size, end in zip(sizes, ends):
        own = repeated[end - size : end].copy()
        own[max(size - least + 1, 0) :] = False
        out.append(own)
    return out


def _ranges(starts: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Byte ranges covered by windows at the given sorted starts."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > least)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + least).tolist()))


def repeated_ranges(pieces: list[np.ndarray], left: list[int], least: int) -> list[tuple[int, int, int]]:
    """(piece, low, high) of bytes in repeated windows, for runs given with their anchor's place.

    Windows are taken STEP at a time, counted from the anchor, so that equal ones
    fall into equal steps. All windows of a step hold the same core; a core that
    occurs once settles the step, and so does text that occurs twice. Only steps
    with a common core and different text need the transform.
    """
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    data = np.concatenate(pieces)
    sums = Texts(data, np.array([0, len(data)])).prefix_hashes()
    back = powers(len(data) + 1)[1]
    lefts, last = np.array(left), sizes - least
    lowest, highest = (lefts - last) // STEP, lefts // STEP
    counts = highest - lowest + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + lowest[piece]
    origin = lefts[piece] - step * STEP
    low, high = np.maximum(origin - STEP + 1, 0), np.minimum(origin, last[piece]) + least

    def hashed(a: np.ndarray, b: np.ndarray, salt: np.ndarray) -> np.ndarray:
        a, b = a + begins[piece], b + begins[piece]
        return mixed(mixed((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64)) + salt.astype(np.uint64))

    _, core = np.unique(hashed(origin, origin - STEP + 1 + least, step), return_inverse=True)
    _, example, body, copies = np.unique(hashed(low, high, step * 4 * STEP + origin - low), return_index=True, return_inverse=True, return_counts=True)
    twice = copies[body] > 1
    found = list(zip(piece[twice].tolist(), low[twice].tolist(), high[twice].tolist()))

    kinds = np.bincount(core[example])
    open_steps = example[kinds[core[example]] > 1]
    open_steps = open_steps[np.argsort(core[open_steps], kind="stable")]
    room = USUAL_SYMBOLS // (least + STEP)
    while len(open_steps):
        # Equal windows have equal cores, so a transform may end between two cores.
        cut = len(open_steps)
        if cut > room:
            cut = int(np.searchsorted(core[open_steps], core[open_steps[room]])) or int(np.searchsorted(core[open_steps], core[open_steps[0]], side="right"))
        part, open_steps = open_steps[:cut], open_steps[cut:]
        masks = repeated_starts([pieces[piece[k]][low[k] : high[k]] for k in part], least)
        for k, mask in zip(part.tolist(), masks):
            found += [(int(piece[k]), int(low[k]) + a, int(low[k]) + b) for a, b in _ranges(np.flatnonzero(mask), least)]
    return found


COVERED = "anchor long, body long, low long, high long"


def _compare(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of runs that arrive sorted by anchor; whole anchors are compared at once."""
    keys: list[tuple[int, int]] = []
    pieces: list[np.ndarray] = []
    lefts: list[int] = []

    def decided() -> pa.RecordBatch:
        found = [(*keys[i], low, high) for i, low, high in repeated_ranges(pieces, lefts, least)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "body", "low", "high"])

    held = 0
    for batch in batches:
        for anchor, body, left, piece in zip(*(batch[k].to_pylist() for k in ("anchor", "body", "left")), batch["piece"]):
            if held >= BATCH_BYTES and anchor != keys[-1][0]:
                yield decided()
                keys.clear(), pieces.clear(), lefts.clear()
                held = 0
            keys.append((anchor, body))
            lefts.append(left)
            pieces.append(np.frombuffer(piece.as_buffer(), dtype=np.uint8))
            held += len(pieces[-1])
    if keys:
        yield decided()


def _windows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window of each run."""
    for batch in batches:
        for row in range(len(batch)):
            piece = np.frombuffer(batch["piece"][row].as_buffer(), dtype=np.uint8)
            sums = Texts(piece, np.array([0, len(piece)])).prefix_hashes()
            n = len(piece) - least + 1
            own = mixed((sums[least:] - sums[:-least]) * powers(len(piece) + 1)[1][:n])
            keys = [np.full(n, batch[k][row].as_py()) for k in ("anchor", "body")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, np.arange(n), own.view(np.int64))], names=["anchor", "body", "at", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        for text, runs in zip(batch["text"], batch["runs"].to_pylist()):
            data = memoryview(text.as_buffer())
            columns = [[r[k] for r in runs] for k in ("anchor", "body", "left")]
            pieces = [bytes(data[r["start"] : r["start"] + r["length"]]) for r in runs]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(pieces, pa.binary())],
                names=["anchor", "body", "left", "piece"],
            )


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
            data = memoryview(text.as_buffer()) if text.is_valid and len(text.as_buffer()) else memoryview(b"")
            spans: list[list[int]] = []
            for r in sorted((r["low"], r["high"]) for r in ranges or []):
                if spans and r[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r[1])
                else:
                    spans.append(list(r))
            kept, at = hashlib.sha256(), 0
            for low, high in [*spans, [len(data), len(data)]]:
                kept.update(data[at:low])
                at = high
            out.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest(), [{"low": a, "high": b} for a, b in spans]))
        span = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), span))]
        if out:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def without_repeats(docs: DataFrame, least: int = 400, wide: int = WIDE) -> DataFrame:
    """What remains of each document (doc_id, text) without strings of ``least`` bytes that repeat.

    A byte goes when it lies in a ``least``-byte string that starts anywhere
    else too, in the same document or another; overlapping occurrences count and
    all are judged on the input. Returns n_bytes, n_removed, n_spans, the
    SHA-256 of the bytes kept, and ``removed`` byte ranges. NULL counts as
    empty; shorter texts are kept whole; repeated rows remove each other's text.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash"))
    runs = source.mapInArrow(lambda b: _find_runs(b, least), "doc_id long, text_hash long, start long, length long, left long, anchor long, body long")
    runs = stored(runs, "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("body").alias("a"), F.max("body").alias("b"))
    every, runs = runs, stored(runs.join(anchors.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differs")), "anchor"), "shared-runs")
    discard(every)

    place = F.min(F.struct("doc_id", "text_hash", "start", "length", "left")).alias("place")
    kinds = stored(runs.where("differs").groupBy("anchor", "body").agg(F.count("*").alias("copies"), place), "run-kinds")
    widths = kinds.groupBy("anchor").agg((F.count("*") > wide).alias("wide"))

    def pieces(chosen: str) -> DataFrame:
        """Text of one run of each kind; all reads of the texts share one exchange."""
        wanted = kinds.join(widths.where(chosen), "anchor").groupBy("place.doc_id", "place.text_hash").agg(
            F.collect_list(F.struct("anchor", "body", "place.start", "place.length", "place.left")).alias("runs")
        )
        same = [F.col("d.text_hash") == F.col("r.text_hash"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))]
        texts = source.alias("d").join(wanted.alias("r"), same, "left").select("text", "runs").where("runs is not null")
        return texts.mapInArrow(_cut, "anchor long, body long, left long, piece binary")

    few = pieces("not wide").repartition("anchor").sortWithinPartitions("anchor", "body")
    covered = few.mapInArrow(lambda b: _compare(b, least), COVERED)
    if not widths.where("wide").isEmpty():
        windows = pieces("wide").mapInArrow(lambda b: _windows(b, least), "anchor long, body long, at long, window long")
        twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
        at = windows.join(twice, "window").select("anchor", "body", F.col("at").alias("low"), (F.col("at") + least).alias("high"))
        covered = covered.unionByName(at)
    copied = kinds.where("copies > 1").select("anchor", "body", F.lit(0).cast("long").alias("low"), F.col("place.length").alias("high"))
    covered = covered.join(copied, ["anchor", "body"], "left_anti").unionByName(copied)

    key = ["doc_id", "text_hash"]
    whole = runs.where("not differs").select(*key, F.col("start").alias("low"), (F.col("start") + F.col("length")).alias("high"))
    partly = runs.where("differs").join(covered, ["anchor", "body"])
    partly = partly.select(*key, (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    ranges = whole.unionByName(partly).groupBy(*key).agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    same = [F.col("d.text_hash") == F.col("r.text_hash"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))]
    out = source.alias("d").join(ranges.alias("r"), same, "left").select("d.doc_id", "text", "ranges")
    return out.mapInArrow(
        _removed,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<low:long,high:long>>",
    )
