"""Ranks all documents for each item of a query set by multiplying dense matrices.

Only the terms that the items hold matter. They form a compact vocabulary, cut
into tiles. Documents pass by in tiles too: their term impacts are laid out as a
dense matrix and multiplied with the items' term weights by the BLAS library.
Weights and impacts are whole numbers held as doubles, and a tile is so narrow
that no sum reaches 2**53, so every score is exact. Each task keeps the best
documents of every item, with ties settled by document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.runs import ASCII_DIGITS, ASCII_LETTERS, runs
from reelrank.llm.words import Texts, slices

TERM_BYTES = ASCII_LETTERS | ASCII_DIGITS | (np.arange(256) >= 0x80)
# One pass over the documents serves so many items with so much text at most.
PASS_ITEMS, PASS_BYTES = 512, 256 << 10
TILE_TERMS, TILE_DOCS = 4096, 1024
SCALE, LENGTH_SHARE = 1000, 90
PEAK_IMPACT = 1_000_000
NO_ID = np.iinfo(np.int64).min


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term in order, and each text's first term; A-Z count as a-z."""
    found = runs(texts, TERM_BYTES[texts.data])
    return found.hashes(texts), found.first


@dataclass
class ItemSet:
    """Distinct terms of some items: ``held[i]`` lists places in the sorted vocabulary ``terms``."""

    ids: list[int | None]
    terms: np.ndarray
    held: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> ItemSet:
        own: dict[int | None, list[np.ndarray]] = {i: [] for i, _ in rows}
        for at, texts in slices(pa.array([t for _, t in rows], pa.string())):
            hashes, first = _terms(texts)
            for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                own[rows[at + k][0]].append(hashes[a:b])
        held = [np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64) for parts in own.values()]
        terms = np.unique(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        return cls(list(own), terms, [np.searchsorted(terms, h) for h in held])

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term place, occurrences) for each vocabulary term of each text, and the texts' lengths in terms."""
        hashes, first = _terms(texts)
        lengths = np.diff(first)
        if not len(self.terms):
            return *(np.zeros(0, np.int64),) * 3, lengths
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[place] == hashes
        text = np.repeat(np.arange(len(lengths)), lengths)[known]
        cells, n = np.unique(text * len(self.terms) + place[known], return_counts=True)
        return cells // len(self.terms), cells % len(self.terms), n, lengths


def _statistics(docs: DataFrame, items: ItemSet) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms in all, and for each vocabulary term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first two places hold the totals.
        sums = np.zeros(len(items.terms) + 2, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch["text"]):
                _, place, _, lengths = items.counts(texts)
                sums[:2] += (lengths > 0).sum(), lengths.sum()
                sums[2:] += np.bincount(place, minlength=len(items.terms))
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(len(items.terms) + 2, dtype=np.int64)
    sums[[r["place"] for r in rows]] = [r["n"] for r in rows]
    return int(sums[0]), int(sums[1]), sums[2:]


class Scorer:
    """Item weights by vocabulary tile, and the best ``k`` documents of each item so far."""

    def __init__(self, items: ItemSet, filled: int, total: int, holding: np.ndarray, k: int):
        self.items, self.filled, self.total, self.k = items, filled, total, k
        weights = np.array([math.floor(SCALE * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.float64)
        self.width = max(1, min(TILE_TERMS, int(2**53 // (PEAK_IMPACT * max(1.0, weights.max(initial=0.0))))))
        self.tiles = []
        for at in range(0, len(weights), self.width):
            tile = np.zeros((min(self.width, len(weights) - at), len(items.ids)))
            for i, held in enumerate(items.held):
                own = held[(held >= at) & (held < at + self.width)]
                tile[own - at, i] = weights[own]
            self.tiles.append(tile)
        self.best = [np.zeros(0, dtype=np.int64)] * 3  # item, score, document
        self.least = np.ones(len(items.ids), dtype=np.int64)

    def add(self, ids: np.ndarray, texts: Texts) -> None:
        """Score some documents and keep the best."""
        text, place, n, lengths = self.items.counts(texts)
        # In whole numbers of any size, as the product can pass 64 bits.
        norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * x * self.filled // max(1, self.total) for x in lengths.tolist()], dtype=np.int64)
        impact = 1_000_000_000 * n // (1000 * n + 8 * norm[text])
        for first in range(0, len(texts), TILE_DOCS):
            a, b = np.searchsorted(text, (first, first + TILE_DOCS))
            if a < b:
                self._score(ids[first : first + TILE_DOCS], text[a:b] - first, place[a:b], impact[a:b])

    def _score(self, ids: np.ndarray, doc: np.ndarray, place: np.ndarray, impact: np.ndarray) -> None:
        scores = np.zeros((len(ids), len(self.items.ids)), dtype=np.int64)
        for t, weights in enumerate(self.tiles):
            own = place // self.width == t
            dense = np.zeros((len(ids), len(weights)))
            dense[doc[own], place[own] - t * self.width] = impact[own]
            scores += (dense @ weights).astype(np.int64)
        if len(ids) > self.k:
            least = np.maximum(self.least, np.partition(scores, len(ids) - self.k, axis=0)[len(ids) - self.k])
        else:
            least = self.least
        row, item = np.nonzero(scores >= least)  # ties with the last place included
        item, score, name = (np.concatenate(x) for x in zip(self.best, (item, scores[row, item], ids[row])))
        order = np.lexsort((name, -score, item))
        item, score, name = item[order], score[order], name[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[rank == self.k - 1]] = score[rank == self.k - 1]
        self.best = [x[rank < self.k] for x in (item, score, name)]


def _passes(items: DataFrame) -> Iterator[ItemSet]:
    """Sets that together hold all items, each small enough for one pass over the documents."""
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(count // PASS_ITEMS, size // PASS_BYTES) + 1
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) if parts > 1 else items
        yield ItemSet.of([(r[0], r[1]) for r in mine.select("item_id", "text").distinct().orderBy("item_id", "text").collect()])


RANKED = "item_id long, doc_id long, score long"


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Adds ``rank`` from 1; equal scores go by doc_id, NULL first. A term is a run of
    letters, digits and characters beyond ASCII. Its weight falls with the number
    of documents that hold it, its impact grows with its occurrences and shrinks
    with the document's length. Rows of one item_id make one item with the terms of
    all. NULL and empty texts match nothing; repeated documents each take a place.
    Items are collected and served in passes of bounded size.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], RANKED)
    for own in _passes(items):
        shared = spark.sparkContext.broadcast((own, *_statistics(docs, own)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(*shared.value, k)
            for batch in batches:
                ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
                for at, texts in slices(batch["text"]):
                    scorer.add(ids[at : at + len(texts)], texts)
            item, score, name = scorer.best
            names = pa.array(shared.value[0].ids, pa.int64()).take(pa.array(item))
            yield pa.RecordBatch.from_arrays([names, pa.array(name, mask=name == NO_ID), pa.array(score)], names=["item_id", "doc_id", "score"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RANKED))
    # Tasks bring k rows an item each; they are merged in groups first, so that no task gets all of an item's.
    for group in (["item_id", "_part"], ["item_id"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("_part", F.spark_partition_id() % 64) if "_part" in group else found
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
