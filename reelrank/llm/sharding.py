"""Uniform shuffle of a table into shards of equal row counts.

Source cells (hash ranges of the rows) and shards form a matrix that says how
many rows of each cell go to each shard. Drawing it from the multivariate
hypergeometric distribution gives exactly the counts that a uniform permutation
of all rows would give. Rows are then ordered at random within their cell to
pick who goes where, exchanged, and ordered at random again within the shard.
The result is a uniform permutation with shard sizes at most one row apart, and
no step orders more than one cell or one range of a shard.

Only the matrix is drawn on the driver. It has one row per cell of about
ROWS_PER_CELL rows and holds counts, never rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.staging import running_total, stored

ROWS_PER_CELL = 250_000
MIN_CELLS = 64
# numpy draws from the multivariate hypergeometric distribution below this many rows.
NUMPY_ROWS = 10**9


def _draw(rng: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` places, drawn without replacement, fall to each shard with ``left`` places.

    Beyond numpy's limit, places are drawn with replacement in batches so small
    that they are often all different. A batch is accepted with the probability
    that they are, given its counts, which gives the exact distribution.
    """
    drawn = np.zeros(len(left), dtype=np.int64)
    while rows:
        left_now = left - drawn
        total = int(left_now.sum())
        if total < NUMPY_ROWS:
            return drawn + rng.multivariate_hypergeometric(left_now, rows, method="marginals")
        batch = min(rows, math.isqrt(total))
        while True:
            counts = rng.multinomial(batch, left_now / total)
            if (counts > left_now).any():
                continue
            # ln of (1 - 0/n)(1 - 1/n)...(1 - (c-1)/n), as a sum of falling powers of 1/n.
            c, n = counts.astype(float), np.maximum(left_now, 1).astype(float)
            different = c * (c - 1) / (2 * n) + (c - 1) * c * (2 * c - 1) / (12 * n**2) + ((c - 1) * c) ** 2 / (12 * n**3)
            if rng.random() < math.exp(-different.sum()):
                break
        drawn, rows = drawn + counts, rows - batch
    return drawn


def count_matrix(cell_rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each cell sends to each shard; shard totals differ by at most one."""
    rng = np.random.default_rng(seed)
    total = int(cell_rows.sum())
    left = np.full(shards, total // shards, dtype=np.int64)
    left[: total % shards] += 1
    matrix = np.zeros((len(cell_rows), shards), dtype=np.int64)
    for cell, rows in enumerate(cell_rows):
        matrix[cell] = _draw(rng, left, int(rows))
        left -= matrix[cell]
    return matrix


def shuffled_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Row values do not matter: NULLs, repeated rows and empty texts are dealt like
    any other row. An empty table stays empty. Input columns named ``shard`` or
    ``slot`` are replaced. The same stored input and seed give the same shuffle.
    """
    keep = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.monotonically_increasing_id()
    rows = stored(df.select(*keep, F.xxhash64(row, F.lit(seed)).alias("_first")), "shard-input")
    cells = MIN_CELLS + rows.count() // ROWS_PER_CELL
    rows = rows.withColumn("_cell", F.pmod(F.col("_first"), F.lit(cells)).cast("int"))
    counts = np.zeros(cells, dtype=np.int64)
    for r in rows.groupBy("_cell").count().collect():
        counts[r["_cell"]] = r["count"]
    ends = count_matrix(counts, shards, seed).cumsum(axis=1)
    spark = df.sparkSession
    matrix = spark.createDataFrame([(i, [int(x) for x in e]) for i, e in enumerate(ends)], "_cell int, _ends array<long>")

    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_first"))
    dealt = rows.withColumn("_place", place).join(F.broadcast(matrix), "_cell")
    shard = F.size(F.filter("_ends", lambda end: end < F.col("_place")))
    exchanged = stored(
        dealt.select(*keep, shard.alias("shard"), F.xxhash64("_first", F.lit(seed + 1)).alias("_second")),
        "shard-exchange",
    )
    ranges = 1 + cells // shards
    out = running_total(exchanged, ["shard"], "_second", F.lit(1), ranges, "slot")
    return out.select(*keep, "shard", "slot")
