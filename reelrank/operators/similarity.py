"""Same-group top-k: for every item, the k best other items of its group.

Pairs are ranked by the candidate's own rating (descending, NULL first), its
popularity (descending, NULL first), the gap between the two release years
(ascending, NULL last) and the candidate id (ascending). A plain self-join on
the group yields n·(n - 1) pairs per group of n, which is quadratic. Because
the first two keys belong to the candidate alone, candidates can be cut before
the join without changing the answer:

1. An item loses at most one id to itself. So per group, only rows at least as
   good, by (rating, popularity), as the id that comes k + 1st can be needed.
   Each id stands for its best row here, however often it is repeated.
2. Rows of one id compete with each other for every item. Only those with fewer
   than k better rows of the same id can be needed, and at most k per release
   year where rating and popularity tie.
3. Where rating, popularity and year all tie, the id decides: only the first
   k + 1 ids can be needed.

The cuts are ``row_number``/``rank``/``dense_rank`` filters with a literal bound,
which Spark plans as a WindowGroupLimit that already trims each partition before
the shuffle, so neither a huge group nor an id repeated across a third of the
rows reaches one task whole. The depth never depends on the data. The survivors
are checkpointed, measured and broadcast when small; the join then produces at
most that many pairs per item, and a last row_number filter keeps k per item,
trimmed per partition before the shuffle on movie_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.common import DEFAULT_BROADCAST_BYTES, broadcast_if_small

DEFAULT_K = 10


def pair_order(prefix: str = "") -> list[Column]:
    """The ranking of candidate pairs, most similar first."""
    return [
        F.col(f"{prefix}vote_average").desc_nulls_first(),
        F.col(f"{prefix}popularity").desc_nulls_first(),
        F.col(f"{prefix}year_diff").asc_nulls_last(),
        F.col(f"{prefix}similar_movie_id").asc(),
    ]


def _merit() -> Column:
    """Rating and popularity as one comparable value; NULL is above every number."""
    parts = [(F.col(c).isNull(), F.coalesce(F.col(c), F.lit(0.0))) for c in ("vote_average", "popularity")]
    return F.struct(*(part.alias(f"_{i}") for i, part in enumerate(p for pair in parts for p in pair)))


def candidate_rows(rows: DataFrame, k: int, group: str) -> DataFrame:
    """The rows that can appear in some item's top k (steps 1-3)."""
    rows = rows.withColumn("_merit", _merit())
    best_of_id = rows.groupBy(group, "movie_id").agg(F.max("_merit").alias("_merit"))
    leaders = Window.partitionBy(group).orderBy(F.col("_merit").desc())
    leading = best_of_id.withColumn("_rn", F.row_number().over(leaders)).where(F.col("_rn") <= k + 1)
    floors = leading.groupBy(group).agg(F.min("_merit").alias("_floor"))
    rows = rows.join(floors, group).where(F.col("_merit") >= F.col("_floor")).drop("_floor")

    own = Window.partitionBy(group, "movie_id").orderBy(F.col("_merit").desc())
    same_year = Window.partitionBy(group, "movie_id", "_merit", "release_year").orderBy("title")
    level = Window.partitionBy(group, "_merit", "release_year").orderBy("movie_id")
    for rank, window, depth in ((F.row_number(), same_year, k), (F.rank(), own, k), (F.dense_rank(), level, k + 1)):
        rows = rows.withColumn("_rk", rank.over(window)).where(F.col("_rk") <= depth).drop("_rk")
    return rows.drop("_merit")


def same_group_top_k(
    features: DataFrame,
    k: int = DEFAULT_K,
    group: str = "primary_genre",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Top-k other items of the same group for every item.

    ``features`` needs movie_id, title, release_year, vote_average, popularity
    and the ``group`` column. Rows with a NULL id or group take no part. All
    pairs of one movie_id are ranked together, including those coming from
    repeated rows of that id. ``groups`` (one column named like ``group``)
    restricts the work to those groups.
    """
    rows = features.where(F.col("movie_id").isNotNull() & F.col(group).isNotNull()).select(
        "movie_id", "title", group, "release_year", "vote_average", "popularity"
    )
    if groups is not None:
        rows = rows.join(groups.select(group).distinct(), group, "left_semi")
    candidates = broadcast_if_small(candidate_rows(rows, k, group).checkpoint(), broadcast_bytes)

    # Anchor rows join the broadcast candidates where they are read; the final
    # row_number filter is trimmed per partition before its shuffle, so even
    # an id repeated across a third of the rows sends at most k pairs per
    # partition.
    a = rows.alias("a")
    b = candidates.alias("b")
    pairs = a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col("a.movie_id") != F.col("b.movie_id"))).select(
        F.col("a.movie_id").alias("movie_id"),
        F.col("a.title").alias("movie_title"),
        F.col("b.movie_id").alias("similar_movie_id"),
        F.col("b.title").alias("similar_movie_title"),
        F.col(f"a.{group}").alias(group),
        F.abs(F.col("a.release_year") - F.col("b.release_year")).cast("int").alias("year_diff"),
        F.col("b.vote_average").alias("vote_average"),
        F.col("b.popularity").alias("popularity"),
    )
    best = Window.partitionBy("movie_id").orderBy(*pair_order())
    return pairs.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") <= k).drop("_rn")


def ranking_reasons(features: DataFrame, k: int = DEFAULT_K, group: str = "primary_genre") -> DataFrame:
    """Each top-k pair with its rank and the ranking key that put it before the next candidate.

    ``decided_by`` is ``rating``, ``popularity``, ``year_gap`` or ``id``; ``none`` when
    the next candidate equals the pair in all four, which only repeated ids cause,
    and NULL when nothing comes next. One candidate more than ``k`` is ranked, so
    that the last pair is compared with the first one left out.
    """
    order = Window.partitionBy("movie_id").orderBy(*pair_order())
    keys = {"vote_average": "rating", "popularity": "popularity", "year_diff": "year_gap", "similar_movie_id": "id"}
    ranked = same_group_top_k(features, k + 1, group).select(
        "movie_id", F.row_number().over(order).alias("rank"), *keys, F.lead(F.struct(*keys)).over(order).alias("_next")
    )
    reason = F.when(F.col("_next").isNull(), F.lit(None))
    for key, name in keys.items():
        reason = reason.when(~F.col(key).eqNullSafe(F.col(f"_next.{key}")), F.lit(name))
    return ranked.where(F.col("rank") <= k).select(
        "movie_id", "rank", "similar_movie_id", "vote_average", "popularity", "year_diff", reason.otherwise(F.lit("none")).alias("decided_by")
    )
