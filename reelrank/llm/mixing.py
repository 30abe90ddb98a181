"""Mixing sources to target weights with equal-token blocks.

Each source's documents are laid end to end in a seeded order and cut into
blocks of equally many words. Sainte-Laguë apportionment (each block goes to
the source with the highest quotient of target over 2 * blocks + 1) turns the
target weights into an integer number of blocks per source. The method never
takes a block back when the total grows, so the quotas of each output shard are
the differences between consecutive totals. A source's blocks are then taken in
a seeded order, which starts again once all have been taken, and fill its quotas
shard by shard.

The driver holds one number per source; documents and blocks stay in Spark.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.staging import running_total, stored

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
MAX_BLOCK_WORDS = 1024
# Blocks that the whole table is cut into at least, so that rounding stays small.
MIN_BLOCKS = 10_000
# Words of a source whose documents are rounded to whole copies together.
ROUNDED_WORDS = 10_000_000


@dataclass(frozen=True)
class SourcePlan:
    """What one source contributes: sizes in words, quotas in blocks."""

    source: str | None
    size: int
    target: float
    blocks: int
    shard_quotas: tuple[int, ...]

    @property
    def quota(self) -> int:
        return sum(self.shard_quotas)


def capped_targets(sizes: list[int], weights: list[float], total: float, cap: float) -> list[float]:
    """``total`` shared by weight, no share above ``cap`` times its size; excess is shared again."""
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > cap * sizes[i]}
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = cap * sizes[i]
            left -= targets[i]
        free -= full
    return targets


def apportioned(targets: list[float], seats: int, most: list[int]) -> list[int]:
    """Sainte-Laguë quotas of ``seats`` blocks, at most ``most[i]`` for source i.

    All blocks whose quotient reaches a limit are given out at once. Bisection finds
    the lowest limit at which they still fit, and highest quotients settle the few
    that are left, so the work does not grow with the number of blocks.
    """
    if sum(targets) <= 0:
        return [0] * len(targets)

    def above(limit: float) -> list[int]:
        return [min(m, int((t / limit + 1) / 2)) for t, m in zip(targets, most)]

    low, high = 0.0, 2 * max(targets)
    for _ in range(64):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(above(middle)) <= seats else (middle, high)
    quotas = above(high)
    heap = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas)) if t > 0 and q < most[i]]
    heapq.heapify(heap)
    given = sum(quotas)
    while given < seats and heap:
        _, i = heapq.heappop(heap)
        quotas[i] += 1
        given += 1
        if quotas[i] < most[i]:
            heapq.heappush(heap, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def planned(
    sizes: list[tuple[str | None, int]],
    share: float = 1.5,
    cap: float = 2.0,
    weights: tuple[float, ...] = WEIGHTS,
    shards: int = 8,
) -> tuple[list[SourcePlan], int]:
    """Targets and block quotas for sources given with their word counts; also the block size.

    Sources are taken by code point, NULL last, and get ``weights`` in turn.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode("utf-32-be")))
    words = [n for _, n in ordered]
    block = max(1, min(MAX_BLOCK_WORDS, sum(words) // MIN_BLOCKS))
    shares = [weights[i % len(weights)] for i in range(len(ordered))]
    targets = capped_targets(words, shares, share * sum(words), cap)
    blocks = [-(-n // block) for n in words]
    most = [math.floor(cap * n) for n in blocks]
    seats = round(sum(targets) / block)
    steps = [apportioned(targets, seats * (j + 1) // shards, most) for j in range(shards)]
    plans = []
    for i, (source, size) in enumerate(ordered):
        taken = [0, *(s[i] for s in steps)]
        quotas = tuple(b - a for a, b in zip(taken, taken[1:]))
        plans.append(SourcePlan(source, size, targets[i], blocks[i], quotas))
    return plans, block


def _stride(blocks: int, seed: int) -> int:
    """A step without common factor with ``blocks``, so that k * step visits each block once."""
    if blocks < 3:
        return 1
    step = max(1, int(blocks * 0.6180339887) + seed % 97) % min(blocks, 2**62 // blocks)
    while math.gcd(max(step, 1), blocks) != 1:
        step += 1
    return max(step, 1)


def plan_table(spark: SparkSession, plans: list[SourcePlan], seed: int) -> DataFrame:
    """One row per source for joining with its documents."""
    rows = [
        (p.source, p.size, float(p.target), p.blocks, p.quota, _stride(p.blocks, seed), list(accumulate(p.shard_quotas)))
        for p in plans
    ]
    return spark.createDataFrame(
        rows,
        "_source string, source_size long, target double, _blocks long, _quota long, _step long, _ends array<long>",
    )


def sized(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """What mixing needs of documents: doc_id, source, size in words and a hash of the text."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col(source).cast("string").alias("source"), size.alias("size"), F.xxhash64(text).alias("text_hash"))


def mixed(
    docs: DataFrame,
    share: float = 1.5,
    cap: float = 2.0,
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = 0,
    shards: int = 8,
) -> DataFrame:
    """``docs`` (as from ``sized``) with ``source_size``, ``target`` and ``taken``, all in words, and ``shards``.

    ``shards`` lists the output shard (from 0) of every taken block that holds words
    of the document, once for each time the block is taken. ``taken`` counts the document's words inside taken blocks, repeats included;
    it is at most ``cap`` (a whole number of passes) times ``size``. NULL and
    empty texts have size 0 and nothing taken; a NULL source is a source of its
    own. Equal rows are interchangeable. The order depends on the rows alone, so
    reruns agree.
    """
    order = F.xxhash64("doc_id", "text_hash", "source", F.lit(seed))
    rows = stored(docs.withColumn("_order", order), "mix-input")
    sizes = [(r[0], int(r[1])) for r in rows.groupBy("source").agg(F.sum("size")).collect()]
    plans, block = planned(sizes, share, cap, weights, shards)
    table = plan_table(docs.sparkSession, plans, seed)

    cells = 64 + sum(p.size for p in plans) // 100_000_000
    placed = running_total(rows, ["source"], "_order", F.col("size"), cells, "_from")
    joined = placed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")))

    begin, end = F.col("_from"), F.col("_from") + F.col("size")
    passes, rest = F.floor(F.col("_quota") / F.col("_blocks")), F.col("_quota") % F.col("_blocks")

    def words_taken(k):
        overlap = F.least(end, (k + 1) * block) - F.greatest(begin, k * block)
        times = passes + ((k * F.col("_step")) % F.col("_blocks") < rest).cast("long")
        return overlap * times

    def shards_taking(k):
        # The block's place in the order of taking, once for each pass.
        turns = F.transform(F.sequence(F.lit(0).cast("long"), passes), lambda p: p * F.col("_blocks") + (k * F.col("_step")) % F.col("_blocks"))
        return F.transform(F.filter(turns, lambda n: n < F.col("_quota")), lambda n: F.size(F.filter("_ends", lambda end: end <= n)))

    blocks = F.sequence(F.floor(begin / block), F.floor((end - 1) / block))
    taken = F.aggregate(F.transform(blocks, words_taken), F.lit(0).cast("long"), lambda a, b: a + b)
    joined = joined.withColumn("taken", F.when(F.col("size") > 0, taken).otherwise(F.lit(0).cast("long")))
    taking = F.when(F.col("size") > 0, F.flatten(F.transform(blocks, shards_taking))).otherwise(F.array().cast("array<int>"))
    return joined.select(*docs.columns, "source_size", "target", "taken", taking.alias("shards"))


def whole_copies(mix: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document of ``mix`` (as from ``mixed``) comes as a whole.

    One row per different doc_id, source and text_hash, with the number of equal
    ``rows`` and their ``copies`` together. Shares of a copy are added up from
    the shortest document to the longest, and a copy is due whenever the sum
    passes a whole number. Each source thus keeps its words up to about the
    length of its longest documents, however its blocks fall.
    """
    keys = ["doc_id", "source", "text_hash"]
    share = F.round(F.sum("taken") / F.max("size") * 2**32).cast("long")
    docs = mix.where("size > 0").groupBy(*keys).agg(
        F.count("*").alias("rows"), F.max("size").alias("size"), F.max("source_size").alias("source_size"), share.alias("share")
    )
    cells = F.floor(F.col("source_size") / ROUNDED_WORDS) + 1
    docs = docs.withColumn("octave", F.floor(F.log2("size"))).withColumn("cell", F.pmod(F.xxhash64(*keys, F.lit(seed)), cells))
    group = ["source", "octave", "cell"]
    start = F.xxhash64(*group, F.lit(seed)).bitwiseAND(F.lit(2**32 - 1))
    upto = F.sum("share").over(Window.partitionBy(*group).orderBy("size", "text_hash", "doc_id")) + start
    copies = F.shiftright(upto, 32) - F.shiftright(upto - F.col("share"), 32)
    return docs.select(*keys, "rows", copies.cast("int").alias("copies"))


def resampled(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix as whole documents, left out or repeated so that each source keeps its words."""
    chosen = whole_copies(mixed(sized(docs), seed=seed, **options), seed).where("copies > 0")
    names = {"doc_id": "_doc", "source": "_source", "text_hash": "_hash", "rows": "_rows", "copies": "_copies"}
    chosen = stored(chosen.withColumnsRenamed(names), "mix-copies")
    same = [
        F.col("doc_id").eqNullSafe(F.col("_doc")),
        F.col("source").cast("string").eqNullSafe(F.col("_source")),
        F.xxhash64("text") == F.col("_hash"),
    ]
    # One of several equal rows stands for all of them.
    single = docs.join(chosen.where("_rows = 1"), same)
    equal = docs.join(chosen.where("_rows > 1"), same).dropDuplicates(["_doc", "_source", "_hash"])
    return single.unionByName(equal).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
