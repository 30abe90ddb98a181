"""The nearest movies of the same genre by popularity, rating and release year.

Movies with equal values are one point. The points of each genre are cut into
cells by their quantiles, one value after the other, so that cells hold about
equally many points however the values are spread. Each point is compared with
its own cell first. The distance found there says which other cells can hold a
nearer one, and only those are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.common import broadcast_if_small

VALUES = ("popularity", "vote_average", "release_year")
AXES = ("x0", "x1", "x2")
CUTS = ("c0", "c1", "c2")
CELL_POINTS = 1_000
# Quantiles known per group; the most pieces that one value is cut into.
QUANTILES = 256
# Distances that differ by less may stand in any order.
EXACT = 1e-9
NEAR = "point long, other long, distance double"


def scaled_movies(features: DataFrame) -> DataFrame:
    """(movie_id, genre, x0, x1, x2): movies that have all three values, each divided by its deviation.

    A movie listed several times counts once, with the largest of its values. A
    value that is the same for all movies becomes 0.
    """
    largest = [F.max(v).cast("double").alias(v) for v in VALUES]
    movies = features.where("movie_id is not null").groupBy("movie_id").agg(F.min("primary_genre").alias("genre"), *largest)
    movies = movies.dropna(subset=["genre", *VALUES]).checkpoint()
    spread = movies.agg(*(F.when(F.min(v) < F.max(v), F.stddev_pop(v)) for v in VALUES)).first()
    scaled = [(F.col(v) / s if s else F.lit(0.0)).alias(x) for v, x, s in zip(VALUES, AXES, spread)]
    return movies.select("movie_id", "genre", *scaled)


def _in_cells(points: DataFrame, cell_points: int) -> DataFrame:
    """``points`` with their piece along each axis (c0, c1, c2) inside their genre."""
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    for i, (axis, cut) in enumerate(zip(AXES, CUTS)):
        group = ["genre", *CUTS[:i]]
        pieces = F.least(F.ceil(F.pow(F.count("*") / cell_points, F.lit(1 / (3 - i)))), F.lit(QUANTILES)).cast("int")
        known = points.groupBy(*group).agg(pieces.alias("_n"), F.percentile_approx(axis, shares).alias("_q"))
        edge = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda j: F.get("_q", (j * QUANTILES / F.col("_n")).cast("int") - 1))
        # The first edge has no quantile before it and is NULL.
        bounds = known.select(*group, F.array_compact(edge).alias("_edges")).checkpoint()
        points = points.join(broadcast_if_small(bounds), group)
        below = F.aggregate("_edges", F.lit(0), lambda n, e: n + (e < F.col(axis)).cast("int"))
        points = points.withColumn(cut, below).drop("_edges")
    return points


def _nearest(cells: DataFrame, k: int) -> DataFrame:
    """Per cell, the ``k`` nearest points of the cell for every row marked ``asks``."""

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        places = np.column_stack([table[x].to_numpy() for x in AXES])
        ids = table["point"].to_numpy()
        here, known = places[~asks], ids[~asks]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for point, place in zip(ids[asks].tolist(), places[asks]) if len(known) else ():
            far = np.sqrt(((here - place) ** 2).sum(axis=1))
            best = np.argpartition(far, k - 1)[:k] if len(far) > k else np.arange(len(far))
            found.append((np.full(len(best), point), known[best], far[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["point", "other", "distance"])

    return cells.groupBy("genre", *CUTS).applyInArrow(compare, NEAR)


def _reached(points: DataFrame, asking: DataFrame) -> DataFrame:
    """``asking`` once for every other cell that may hold a point within its ``far``."""
    home = [F.col(c).alias(f"_{c}") for c in CUTS]
    reached = asking.select("genre", "point", *AXES, "far", *home, F.lit(0.0).alias("_gap"))
    for i, (axis, cut) in enumerate(zip(AXES, CUTS)):
        group = ["genre", *CUTS[:i]]
        boxes = points.groupBy(*group, cut).agg(F.min(axis).alias("_low"), F.max(axis).alias("_high")).checkpoint()
        outside = F.greatest(F.col("_low") - F.col(axis), F.col(axis) - F.col("_high"), F.lit(0.0))
        reached = reached.join(broadcast_if_small(boxes), group).withColumn("_gap", F.col("_gap") + outside**2)
        reached = reached.where(F.sqrt("_gap") <= F.col("far") + EXACT).drop("_low", "_high")
    elsewhere = F.struct(*CUTS) != F.struct(*(f"_{c}" for c in CUTS))
    return reached.where(elsewhere)


def closest_movies(features: DataFrame, k: int = 10, cell_points: int = CELL_POINTS) -> DataFrame:
    """For every movie, the ``k`` nearest others of its genre, numbered by distance.

    Equal distances may stand in any order. Movies that lack one of the three
    values take no part.
    """
    movies = scaled_movies(features).checkpoint()
    place = ["genre", *AXES]
    # One more than k all along, as a movie is no answer to itself.
    first = F.row_number().over(Window.partitionBy(*place).orderBy("movie_id"))
    points = movies.withColumn("_rn", first).where(F.col("_rn") <= k + 1).groupBy(*place).agg(F.collect_list("movie_id").alias("ids"))
    points = _in_cells(points.withColumn("point", F.monotonically_increasing_id()).checkpoint(), cell_points).checkpoint()

    def rows(part: DataFrame, asks: bool) -> DataFrame:
        return part.select("genre", *CUTS, F.lit(asks).alias("asks"), "point", *AXES)

    found = _nearest(rows(points, False).unionByName(rows(points, True)), k + 1).checkpoint()
    far = found.groupBy("point").agg(F.when(F.count("*") > k, F.max("distance")).otherwise(float("inf")).alias("far"))
    others = _reached(points, points.join(far, "point"))
    found = found.unionByName(_nearest(rows(points, False).unionByName(rows(others, True)), k + 1))

    nearest = F.row_number().over(Window.partitionBy("point").orderBy("distance", "other"))
    found = found.withColumn("_rn", nearest).where(F.col("_rn") <= k + 1)
    listed = found.join(points.select(F.col("point").alias("other"), F.explode("ids").alias("id")), "other")
    best = listed.groupBy("point").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "id"))), 1, k + 1).alias("best"))
    answers = movies.join(points.join(best, "point").select(*place, "best"), place)
    others = F.slice(F.filter("best", lambda m: m.id != F.col("movie_id")), 1, k)
    return answers.select("movie_id", F.posexplode(others).alias("_at", "_m")).select(
        "movie_id", (F.col("_at") + 1).alias("position"), F.col("_m.id").alias("similar_movie_id"), F.col("_m.distance").alias("distance")
    )
