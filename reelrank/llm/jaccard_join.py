"""Exact Jaccard join of documents on word shingles, in metric space.

Jaccard distance is a metric. Most documents are at distance 1 from all others,
where no pivot document tells them apart, so the first pivots are single
shingles. Each document is put into the region of every shingle that could be
the rarest one it shares with a partner: two sets within the threshold differ
in few shingles, so a short prefix of each set, rarest first, must hold a common
one. A document with enough shingles of its own ends here, alone. This is done
twice: with a quarter of all shingles, then with all shingles of what is left.

The rest form regions of related documents, joined with pivot documents:

- A region that fits one task is searched from pivot to pivot. By the triangle
  inequality, a partner of x lies within the threshold of x's own distance from
  the pivot, so only that window is compared. Documents near the pivot are
  linked through it instead of pairwise.
- A larger region is cut into Voronoi cells around pivots. A document also goes
  to each cell whose pivot is at most twice the threshold farther than its
  nearest one, so every linked pair meets in some cell. Cells are cut again
  until they fit. A cell that does not shrink is compared in blocks.

Equal sets are joined first and count as one point of the space, however many
copies there are. No pair is missed, and none is decided by an estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.staging import discard, stored
from reelrank.llm.words import int_lists, mixed, shingle_sets, slices

# Documents that one task joins at once, and pivots that a larger region gets.
REGION_DOCS = 16_000
PIVOTS = 24
# Shingles whose frequency is counted: those in the lowest quarter of all hashes.
COUNTED = 2**61


def _fingerprints(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size, two order-free set hashes and the low-hash shingles of each document."""
    for batch in batches:
        for at, texts in slices(batch["text"]):
            sets = shingle_sets(texts, length)
            low = [s[: max(int(np.searchsorted(s, COUNTED)), len(s) * (100 - percent) // 100 + 1)] for s in sets]
            keys = np.array([(mixed(s.view(np.uint64)).sum(), mixed(~s.view(np.uint64)).sum()) for s in sets], dtype=np.uint64).view(np.int64)
            rows = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["text_hash"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), int_lists(low)],
                names=["doc_id", "text_hash", "n_shingles", "k1", "k2", "low"],
            )


def _shingled(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"], 1 << 20):
            rows = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays([rows["node"], int_lists(shingle_sets(texts, length))], names=["node", "shingles"])


def overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of one sorted set with others."""
    flat = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    ends = np.cumsum([len(s) for s in others])
    hits = np.concatenate([[0], np.cumsum(one[place] == flat)])
    return hits[ends] - hits[ends - [len(s) for s in others]]


class SharedShingles:
    """Intersection sizes within a region, counted through an index from shingle to documents.

    Most documents of a region share few shingles with each other, so following
    the shared ones costs far less than merging whole sets. Where a few sets are
    asked for and the shingles are common, merging is cheaper and is done instead.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        self.keys = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        self.docs = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[np.argsort(self.keys, kind="stable")]
        self.held = np.bincount(self.keys)
        self.first = np.cumsum(self.held) - self.held

    def __call__(self, i: int, among: np.ndarray) -> np.ndarray:
        keys = self.keys[self.ends[i] - self.sizes[i] : self.ends[i]]
        held = self.held[keys]
        if held.sum() > self.sizes[among].sum():
            return overlaps(self.sets[i], [self.sets[j] for j in among])
        keys, held = keys[held > 1], held[held > 1]
        places = np.arange(held.sum()) + np.repeat(self.first[keys] - np.cumsum(held) + held, held)
        return np.bincount(self.docs[places], minlength=len(self.sets))[among]


def linked_in_region(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all pairs within the threshold would.

    Sets must not be empty. A node given twice is taken once.
    """
    nodes, picks = (x.tolist() for x in np.unique(nodes, return_index=True))
    sets = [sets[i] for i in picks]
    shared = SharedShingles(sets)
    sizes = shared.sizes
    reach = 1 - percent / 100 + 1e-9
    links = []

    def near(i: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        common = shared(i, among)
        union = sizes[i] + sizes[among] - common
        return 100 * common >= percent * union, 1 - common / union

    rest = np.arange(len(nodes))
    while len(rest) > 1:
        pivot, rest = int(rest[0]), rest[1:]
        close, distance = near(pivot, rest)
        queue = list(zip(rest[close].tolist(), distance[close].tolist()))
        links += [(nodes[pivot], nodes[i]) for i, _ in queue]
        out, far = rest[~close], distance[~close]
        while queue and len(out):
            x, from_pivot = queue.pop()
            window = np.flatnonzero(np.abs(far - from_pivot) <= reach)
            if len(window):
                window = window[near(x, out[window])[0]]
                queue += zip(out[window].tolist(), far[window].tolist())
                links += [(nodes[x], nodes[i]) for i in out[window]]
                out, far = np.delete(out, window), np.delete(far, window)
        rest = out
    return links


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": [a for a, _ in pairs], "b": [b for _, b in pairs]}, schema=LINKS)


def _sets(table: pa.Table) -> list[np.ndarray]:
    column = table["shingles"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(offsets, offsets[1:])]


def _joined_region(table: pa.Table, percent: int) -> pa.Table:
    return _links(linked_in_region(table["node"].to_pylist(), _sets(table), percent))


def _cells(table: pa.Table, percent: int) -> pa.Table:
    """Rows of a region's part with the cells they go to; the part also holds all pivots."""
    reach = 1 - percent / 100
    sets, nodes = _sets(table), table["node"].to_numpy()
    pivots = np.flatnonzero(table["pivot"].to_numpy(zero_copy_only=False))
    rows = np.flatnonzero(~table["pivot"].to_numpy(zero_copy_only=False))
    sizes = np.array([len(s) for s in sets])
    others = [sets[i] for i in rows]
    common = np.array([overlaps(sets[p], others) for p in pivots]) if len(rows) else np.zeros((len(pivots), 0))
    union = sizes[pivots][:, None] + sizes[rows][None, :] - common
    distance = 1 - common / union
    goes = distance <= distance.min(axis=0, initial=1.0) + 2 * reach + 1e-9
    cell, row = np.nonzero(goes)
    core = (100 * common >= percent * union)[cell, row]
    return table.select(["region", "node"]).take(rows[row]).append_column("cell", pa.array(nodes[pivots[cell]], pa.int64())).append_column("core", pa.array(core))


CELLS = "region long, node long, cell long, core boolean"


def region_links(members: DataFrame, percent: int, limit: int = REGION_DOCS, pivots: int = PIVOTS) -> DataFrame:
    """Links (a, b) inside the regions of ``members`` (region, node, shingles), which must be stored."""
    spark = members.sparkSession
    links = spark.createDataFrame([], "a long, b long")

    def joined(regions: DataFrame) -> DataFrame:
        return regions.groupBy("region").applyInArrow(lambda table: _joined_region(table, percent), "a long, b long")

    while True:
        sizes = members.groupBy("region").agg(F.count("*").alias("docs"), F.min("node").alias("least"))
        large = stored(sizes.where(F.col("docs") > limit), "large-regions")
        if large.isEmpty():
            return links.unionByName(joined(members))
        small = members.join(large, "region", "left_anti")
        links = links.unionByName(joined(small))

        rows = members.join(large, "region").withColumn("parts", F.ceil(F.col("docs") / limit))
        drawn = F.pmod(F.xxhash64("node", "region"), F.col("docs")) < pivots
        chosen = rows.where(drawn | (F.col("node") == F.col("least")))
        parts = rows.select("region", "node", "shingles", F.lit(False).alias("pivot"), F.pmod(F.xxhash64("node"), "parts").alias("part"))
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        parts = parts.unionByName(chosen.select("region", "node", "shingles", F.lit(True).alias("pivot"), everywhere))
        cells = stored(parts.groupBy("region", "part").applyInArrow(lambda table: _cells(table, percent), CELLS), "cells")
        links = links.unionByName(cells.where("core").select(F.col("cell").alias("a"), F.col("node").alias("b")))

        # A cell whose documents are all linked to its pivot is finished.
        found = cells.groupBy("region", "cell").agg(F.count("*").alias("held"), F.count_if(~F.col("core")).alias("loose"))
        found = found.where("loose > 0").join(large.select("region", "docs"), "region")
        found = stored(found.withColumn("next", F.xxhash64("region", "cell")), "open-cells")
        shrunk = (F.col("held") <= limit) | (F.col("held") < 0.7 * F.col("docs"))
        # Only open cells get copies of the shingle sets.
        opened = cells.join(found.withColumn("shrunk", shrunk), ["region", "cell"]).join(members, ["region", "node"])
        stuck = opened.where("not shrunk")
        links = links.unionByName(joined(_in_blocks(stuck, limit)))
        members = opened.where("shrunk").select(F.col("next").alias("region"), "node", "shingles")
        members = stored(members, "regions")


def _in_blocks(rows: DataFrame, limit: int) -> DataFrame:
    """Regions that pair each block of loose documents with each block of the whole cell."""
    half = max(1, limit // 2)
    loose, held = F.ceil(F.col("loose") / half), F.ceil(F.col("held") / half)
    mine = F.xxhash64("node")
    across = rows.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), loose - 1))).withColumn("j", F.pmod(mine, held))
    down = rows.where("not core").withColumn("i", F.pmod(mine, loose)).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), held - 1)))
    both = across.unionByName(down)
    return both.select(F.xxhash64("next", "i", "j").alias("region"), "node", "shingles")


def _prefixes(held: DataFrame, sizes: DataFrame, percent: int, counted_below: int = 2**63 - 1) -> DataFrame:
    """(node, shingle): the rarest shingles of each set, of which any two linked sets share one.

    ``held`` has the counted shingles (node, shingle), and ``sizes`` each set's size n and how
    many of its shingles are counted. Shingles from ``counted_below`` on are counted in some sets
    only; they come last, in the order of their hashes.
    """
    common = held.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    late = F.col("shingle") >= counted_below
    rank = F.struct(late.alias("late"), F.when(~late, F.col("docs")).alias("docs"), "shingle")
    kept = held.join(common, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(rank)).alias("shared")).join(sizes, "node")
    # Shingles of the document alone come first in its prefix and lead nowhere.
    room = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("counted") - F.size("shared"))
    prefix = kept.where(room > 0).select("node", F.explode(F.slice("shared", 1, room.cast("int"))).alias("s"))
    return prefix.select("node", F.col("s.shingle").alias("shingle"))


def near_duplicates(
    docs: DataFrame, length: int = 5, percent: int = 80, limit: int = REGION_DOCS, pivots: int = PIVOTS
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents are linked when their sets of distinct ``length``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest doc_id that links reach. Texts without words (NULL, empty, blank)
    are linked with nothing. Rows without doc_id take part but name no
    component. Repeated rows are copies of each other.
    """
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = stored(
        named.mapInArrow(
            partial(_fingerprints, length=length, percent=percent),
            "doc_id long, text_hash long, n_shingles long, k1 long, k2 long, low array<long>",
        ),
        "fingerprints",
    )
    # One point per distinct set, with one of its documents to read the text from.
    points = prints.where("n_shingles > 0").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("doc"), F.first("n_shingles").alias("n"), F.first(F.size("low")).alias("counted")
    )
    points = stored(points.withColumn("node", F.monotonically_increasing_id()), "points")

    own = [F.col("p.k1") == F.col("q.k1"), F.col("p.k2") == F.col("q.k2"), F.col("p.doc_id").eqNullSafe(F.col("q.doc.doc_id"))]
    held = prints.alias("p").join(points.alias("q"), own).select("node", F.explode("low").alias("shingle"))
    held = stored(held, "shingles")
    prefix = stored(_prefixes(held, points.select("node", "n", "counted"), percent, COUNTED), "prefixes")
    discard(held)
    shared = prefix.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    related = prefix.join(shared, "shingle").select("node").distinct()

    # Whole shingle sets of the related documents only.
    readers = related.join(points, "node").select("node", "doc.*")
    same = [F.col("d.text_hash") == F.col("r.text_hash"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))]
    texts = named.alias("d").join(readers.alias("r"), same).select("node", "text").dropDuplicates(["node"])
    sets = stored(texts.mapInArrow(partial(_shingled, length=length), "node long, shingles array<long>"), "sets")
    discard(prefix)

    # With all their shingles counted, few of them still have a possible partner.
    sizes = sets.select("node", F.size("shingles").alias("n"), F.size("shingles").alias("counted"))
    prefix = stored(_prefixes(sets.select("node", F.explode("shingles").alias("shingle")), sizes, percent), "prefixes")
    hubs = prefix.groupBy("shingle").agg(F.min("node").alias("hub"))
    regions = components(prefix.join(hubs, "shingle").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = sets.join(regions, "node").select(F.col("root").alias("region"), "node", "shingles")
    groups = components(region_links(stored(members, "regions"), percent, limit, pivots))

    owners = points.join(groups, "node", "left").select("k1", "k2", "first_id", F.coalesce("root", "node").alias("root"))
    firsts = owners.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owners = owners.join(firsts, "root").select("k1", "k2", "component_id")
    out = prints.select("doc_id", "n_shingles", "k1", "k2").join(owners, ["k1", "k2"], "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", alone.alias("component_id"))


def one_per_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows repeated whole are kept once; rows without doc_id cannot be told apart
    and all stay.
    """
    groups = near_duplicates(docs, length, percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    hashed = docs.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    return hashed.dropDuplicates(["doc_id", "_text"]).select(*docs.columns).unionByName(docs.where("doc_id is null"))
