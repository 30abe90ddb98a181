"""Groups spelling variants: words that one inserted, deleted or replaced character turns into each other.

An index over grams of variable length finds the candidates. The gram
dictionary starts with pairs of characters; a gram is extended only while it is
frequent, up to five characters. So common letter sequences are told apart by
what follows them, and no list of words gets long. For each word the index
knows how many of its grams a single edit can change at most. Two near words
have all others in common, so they meet in the lists of the rarest grams of
each, one more than that bound. Only those lists are merged, and the pairs that
come out are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.runs import latin_letters, runs, spelled
from reelrank.llm.staging import discard, stored
from reelrank.llm.words import mixed, slices

# Most characters of a gram. Also no gram is longer than the shortest word, so that every edit leaves one unchanged.
LONGEST = 5
# A gram is extended when it stands at more places than this, and than one in DICTIONARY of all places.
FREQUENT = 200
DICTIONARY = 100_000
_STEP = np.uint64(0xD6E8FEB86659FD93)


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for the words of all texts: runs of Latin letters, accented ones included.

    Only A-Z are lower-cased. Words of fewer than ``least_length`` characters or
    with fewer than ``least_count`` occurrences are left out; NULL texts hold none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch["text"], 4 << 20):
                found = runs(texts, latin_letters(texts))
                _, example, n = np.unique(found.hashes(texts), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([spelled(texts, found.starts[example], found.ends[example]), pa.array(n)], names=["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@dataclass
class Places:
    """The characters of some words between end marks, and the hash of every gram that starts at each.

    Word i has the places ``first[i]`` to ``first[i + 1]``; ``grams[k]`` holds grams
    of k + 1 characters, 0 where one would leave its word.
    """

    points: np.ndarray
    first: np.ndarray
    word: np.ndarray
    grams: list[np.ndarray]

    @classmethod
    def of(cls, words: pa.Array, longest: int) -> Places:
        texts = [f"\x02{w}\x03" for w in words.to_pylist()]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        word = np.repeat(np.arange(len(texts)), sizes)
        left = first[word + 1] - np.arange(len(points))
        values, rolled, grams = mixed(points.astype(np.uint64) + np.uint64(1)), np.zeros(len(points), dtype=np.uint64), []
        for k in range(longest):
            rolled = rolled * _STEP
            rolled[: max(0, len(points) - k)] += values[k:]
            grams.append(np.where(left > k, mixed(rolled + np.uint64(k)), np.uint64(0)))
        return cls(points, first, word, grams)


@dataclass
class GramDictionary:
    """Frequent grams with their counts, sorted by hash; every other gram ends where it stops being frequent."""

    longest: int
    grams: np.ndarray
    counts: np.ndarray

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Counts of the frequent grams, 0 for others."""
        if not len(self.grams):
            return np.zeros(len(grams), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.counts[at], 0)

    def rarest(self, places: Places) -> tuple[np.ndarray, np.ndarray]:
        """(word, gram) for the rarest grams of each word, one more than an edit can change.

        The gram at a place reads on while what it has read is frequent, so an
        edit changes it only if it reads that far. Grams as rare as the last one
        taken are taken too, as a word can hold one gram twice.
        """
        n = len(places.points)
        counts = [self.count(g) for g in places.grams[1:]]
        reads_on = [np.ones(n, dtype=bool), *(c > 0 for c in counts[:-1])]
        left = places.first[places.word + 1] - np.arange(n)
        gram, weight, going = places.grams[1].copy(), counts[0].copy(), left > 1
        # Grams that an edit at a place can change: the one that starts there and those before it that read up to it.
        changed = (left > 1).astype(np.int64)
        for k in range(1, len(places.grams)):
            reach = np.zeros(n, dtype=bool)
            reach[k:] = (reads_on[k - 1] & going)[:-k] & (places.word[k:] == places.word[:-k])
            changed += reach
            if k > 1:
                going = going & reads_on[k - 1] & (left > k)
                gram[going], weight[going] = places.grams[k][going], counts[k - 1][going]
        bound = np.maximum.reduceat(changed, places.first[:-1])
        order = (weight << 20) | (gram & np.uint64(0xFFFFF)).astype(np.int64)
        own = np.flatnonzero(left > 1)
        own = own[np.lexsort((order[own], places.word[own]))]
        word = places.word[own]
        begin = np.searchsorted(word, np.arange(len(bound)))
        last = np.minimum(begin + bound, np.append(begin[1:], len(own)) - 1)
        taken = own[order[own] <= order[own[last]][word]]
        return places.word[taken], gram[taken]


def _dictionary(words: DataFrame) -> GramDictionary:
    """The dictionary holds at most DICTIONARY grams of each length, whatever the number of words."""
    total, shortest = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0)), F.min(F.length("word"))).first()
    longest = min(LONGEST, shortest or LONGEST)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                grams, n = np.unique(np.concatenate(Places.of(batch["word"], longest).grams[1:]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams[grams > 0].view(np.int64)), pa.array(n[grams > 0])], names=["gram", "n"])

    counts = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > max(FREQUENT, total // DICTIONARY)).toPandas()
    grams = rows["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    return GramDictionary(longest, grams[order], rows["n"].to_numpy(dtype=np.int64)[order])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of words (word, n) that are one edit apart.

    ``words`` must be stored, as it is read several times, and hold each word once.
    Words of one character are not compared.
    """
    words = words.where(F.length("word") > 1)
    dictionary = words.sparkSession.sparkContext.broadcast(_dictionary(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                places = Places.of(batch["word"], dictionary.value.longest)
                word, gram = dictionary.value.rarest(places)
                # One edit changes the parity of at most two characters.
                odd = np.bitwise_xor.reduceat(np.uint64(1) << (places.points & np.uint32(63)).astype(np.uint64), places.first[:-1])
                rows = batch.take(pa.array(word))
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(odd[word].view(np.int64)), rows["word"], rows["n"]], names=["gram", "odd", "word", "n"])

    lists = words.select("word", "n").mapInArrow(listed, "gram long, odd long, word string, n long")
    a, b = lists.alias("a"), lists.hint("merge").alias("b")
    close = (
        (F.col("a.gram") == F.col("b.gram"))
        & (F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= 2)
        & (F.col("a.word") < F.col("b.word"))
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, close).select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select(F.col("p.x.word").alias("word"), F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of ``forms`` (word, root) end.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so a few rounds reach every end.
    """
    links = stored(forms, "forms")
    while True:
        ahead = links.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        joined = links.join(ahead, F.col("root") == F.col("_at"), "left")
        last, links = links, stored(joined.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "forms")
        discard(last)
        moved = links.where("moved").limit(1).count()
        links = links.drop("moved") if not moved else links
        if not moved:
            return links


def variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word (word, n) with the more frequent word that it is probably a variant of.

    Adds ``n_near`` (words one edit away), ``form`` (the most frequent of them, the
    first in code-point order among equals, if it is at least ``ratio`` times as
    frequent as the word), ``form_n`` and ``root`` (where following forms ends; the
    word itself without a form). Repeated words count together, NULL is no word, and
    words of one character have no variants.
    """
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left")
    taken = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"))
    found = stored(found, "near-words")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
