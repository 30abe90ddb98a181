"""Finds benchmark items inside training documents with a BM25 index of the items.

The index holds the test items; the documents are the queries. A document is
read as overlapping passages long enough to hold any item. The terms are pairs
of neighbouring words, because single words are shared by most texts. Scores
are divided by the item's score for its own text, so one threshold fits items
of every length. Block-max WAND retrieves every item that reaches the threshold
and skips postings that cannot. A hit counts when the passage then holds enough
of the item's question and of its answer.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import Texts, mixed, slices, words

K1, B = 1.2, 0.75
STRIDE = 32
BLOCK = 32
# Text bytes of benchmark items in one index; larger benchmarks get several.
INDEX_BYTES = 32 << 20


def word_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and the next one, hash of each word alone, and each text's first word.

    The last word of a text is paired with nothing.
    """
    found = words(texts)
    h = found.hashes(texts)
    pairs = np.zeros(len(h), dtype=np.uint64)
    pairs[:-1] = mixed(h[:-1] * np.uint64(0xD6E8FEB86659FD93) + h[1:])
    filled = found.first[1:] > found.first[:-1]
    pairs[found.first[1:][filled] - 1] = 0
    return pairs, h, found.first


@dataclass
class Postings:
    """Items that hold a term, in order, with their impacts and each block's last item and peak."""

    items: list[int]
    impacts: list[float]
    lasts: list[int]
    peaks: list[float]
    peak: float


class ItemIndex:
    """Inverted index over items given as (id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        column = pa.array([t or "" for _, t in items], pa.string())
        self.parts: list[tuple[frozenset, frozenset]] = []
        # Answers of one word hold no pair; the word itself is looked for.
        self.answers: dict[int, np.uint64] = {}
        terms: list[list[int]] = []
        self.lengths: list[int] = []
        for at, texts in slices(column):
            pairs, single, first = word_pairs(texts)
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                own = pairs[a : max(a, b - 1)].tolist()
                self.lengths.append(b - a)
                cut = self._question_words(items[at + i][1] or "", b - a)
                if own and cut == len(own):
                    self.answers[at + i] = single[b - 1]
                self.parts.append((frozenset(own[: max(cut - 1, 0)]), frozenset(own[cut:])))
                terms.append(own)
        self.longest = max(self.lengths, default=0)
        documents = Counter(t for own in terms for t in set(own))
        mean = max(1.0, sum(map(len, terms)) / max(1, len(terms)))
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, own in enumerate(terms):
            impacts = {}
            for term, tf in Counter(own).items():
                idf = np.log(1 + (len(terms) - documents[term] + 0.5) / (documents[term] + 0.5))
                impacts[term] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(own) / mean))
            whole = sum(impacts.values())
            for term, impact in impacts.items():
                postings[term].append((item, impact / whole))
        self.postings = {t: self._blocks(p) for t, p in postings.items()}
        self.held = [frozenset(own) for own in terms]
        self.terms = np.array(sorted(self.postings), dtype=np.uint64)
        self.bounds = np.array([self.postings[t].peak for t in self.terms.tolist()])
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.terms & np.uint64(0xFFFFF)] = True

    @staticmethod
    def _question_words(text: str, total: int) -> int:
        """Words of the question: up to the last question mark, else the first two thirds."""
        asked = len(text[: text.rfind("?") + 1].split())
        return asked if 0 < asked < total else total * 2 // 3

    @staticmethod
    def _blocks(entries: list[tuple[int, float]]) -> Postings:
        items, impacts = [i for i, _ in entries], [s for _, s in entries]
        starts = range(0, len(items), BLOCK)
        lasts = [items[min(k + BLOCK, len(items)) - 1] for k in starts]
        peaks = [max(impacts[k : k + BLOCK]) for k in starts]
        return Postings(items, impacts, lasts, peaks, max(impacts))

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Every (item, score) that reaches the threshold for distinct query terms."""
        lists = [[self.postings[t], 0] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda c: c[0].items[c[1]])
            bound, pivot = 0.0, -1
            for k, (p, _) in enumerate(lists):
                bound += p.peak
                if bound >= threshold - 1e-9:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = lists[pivot][0].items[lists[pivot][1]]
            while pivot + 1 < len(lists) and lists[pivot + 1][0].items[lists[pivot + 1][1]] == item:
                pivot += 1
            # Peaks of just the blocks that could hold the item, and where the first of them ends.
            held, ends = 0.0, []
            for p, _ in lists[: pivot + 1]:
                block = int(np.searchsorted(p.lasts, item))
                if block < len(p.lasts):
                    held += p.peaks[block]
                    ends.append(p.lasts[block] + 1)
            if held < threshold - 1e-9:
                target = min([*ends, *(c[0].items[c[1]] for c in lists[pivot + 1 : pivot + 2])], default=item + 1)
                target = max(target, item + 1)
            else:
                score = 0.0
                for p, at in lists[: pivot + 1]:
                    at = int(np.searchsorted(p.items, item))
                    score += p.impacts[at] if at < len(p.items) and p.items[at] == item else 0.0
                if score >= threshold - 1e-9:
                    found.append((item, score))
                target = item + 1
            for cursor in lists[: pivot + 1]:
                cursor[1] = int(np.searchsorted(cursor[0].items, target))
            lists = [c for c in lists if c[1] < len(c[0].items)]
        return found

    def score(self, item: int, terms: set[int]) -> float:
        """The item's score for distinct query terms."""
        total = 0.0
        for term in terms & self.held[item]:
            p = self.postings[term]
            total += p.impacts[int(np.searchsorted(p.items, item))]
        return total

    def matches(self, texts: Texts, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question share, answer share), the best passage of each pair."""
        pairs, single, first = word_pairs(texts)
        hits = np.flatnonzero(self.maybe[pairs & np.uint64(0xFFFFF)])
        place = np.minimum(np.searchsorted(self.terms, pairs[hits]), max(len(self.terms) - 1, 0))
        exact = self.terms[place] == pairs[hits] if len(self.terms) else np.zeros(len(hits), dtype=bool)
        hits, place = hits[exact], place[exact]
        # No passage can score above the summed peaks of the terms it holds.
        sums = np.zeros(len(pairs) + 1)
        sums[hits + 1] = self.bounds[place]
        np.cumsum(sums, out=sums)
        counts = np.maximum(0, -(-(np.diff(first)) // STRIDE))
        text = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = first[text] + nth * STRIDE
        end = np.minimum(begin + self.longest + STRIDE, first[text + 1])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for k in np.flatnonzero(sums[end] - sums[begin] >= threshold - 1e-6):
            a, b = np.searchsorted(hits, (begin[k], end[k]))
            for item, _ in self.search(list(set(self.terms[place[a:b]].tolist())), threshold):
                # The passage has room for any item; what counts is the part as long as this one.
                last = min(begin[k] + self.lengths[item] + STRIDE, end[k])
                terms = set(self.terms[place[a : np.searchsorted(hits, last)]].tolist())
                score = self.score(item, terms)
                if score < threshold - 1e-9:
                    continue
                shares = [len(part & terms) / len(part) if part else 1.0 for part in self.parts[item]]
                if item in self.answers:
                    shares[1] = float((single[begin[k] : last] == self.answers[item]).any())
                if min(shares) >= overlap:
                    key = (int(text[k]), item)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, *shares))
        for (row, item), values in best.items():
            yield row, self.ids[item], *values


FOUND = "doc_id long, item_id long, score double, question_share double, answer_share double"


def _indexes(items: DataFrame) -> Iterator[Broadcast]:
    """Broadcast indexes that together hold all items, each over at most about INDEX_BYTES of text."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text")
        rows = [(r[0], r[1]) for r in mine.select("item_id", "text").collect()]
        yield items.sparkSession.sparkContext.broadcast(ItemIndex(rows))


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item (item_id, text) that it holds.

    ``threshold`` is the least BM25 score relative to the item's own, ``overlap``
    the least share of the question's and of the answer's word pairs. Items of
    fewer than two words have no terms and are never found; NULL and empty
    documents hold nothing. Repeated items and documents each give their rows.
    An index holds a bounded amount of item text. Larger benchmarks are split by
    item into several, each with its own term statistics.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in _indexes(items):

        def search(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in slices(batch["text"]):
                    rows = list(index.value.matches(texts, threshold, overlap))
                    if rows:
                        ids = batch["doc_id"].take(pa.array([at + r[0] for r in rows]))
                        columns = list(zip(*rows))[1:]
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array(columns[0], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[1:])],
                            names=["doc_id", "item_id", "score", "question_share", "answer_share"],
                        )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND))
    return found


def decontaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, by the same rules."""

    def holds_none(index: Broadcast):
        def clean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                kept = np.ones(len(column), dtype=bool)
                for at, texts in slices(column):
                    kept[[at + r[0] for r in index.value.matches(texts, threshold, overlap)]] = False
                yield pa.array(kept)

        return F.arrow_udf(clean, "boolean")

    for index in _indexes(items):
        docs = docs.where(holds_none(index)(F.col("text")))
    return docs
