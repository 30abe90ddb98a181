"""Dashboard cards and charts over the recommendation pairs.

Every query takes the pairs table (``similar_content`` rows) and counts a
repeated row each time it occurs. Averages skip NULLs and are NULL when there
is no value. All are grouped aggregates with map-side combining, so a large
genre never sends its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.similarity import pair_order
from reelrank.plans.models import SIMILAR_CONTENT_CTE

DEFAULT_GENRES = ("Horror", "Western")

# Reference SQL (DuckDB) over the landing tables, on the unpruned ranking; only
# queries whose results are exact (counts, shares, means of whole numbers).
TOTAL_PAIRS_SQL = "WITH" + SIMILAR_CONTENT_CTE + "SELECT count(*) AS total_pairs FROM pairs"
DISTINCT_MOVIES_SQL = "WITH" + SIMILAR_CONTENT_CTE + "SELECT count(DISTINCT movie_id) AS distinct_movies FROM pairs"
AVG_YEAR_DIFF_SQL = "WITH" + SIMILAR_CONTENT_CTE + "SELECT avg(year_diff) AS avg_year_diff FROM pairs"
YEAR_DIFF_HISTOGRAM_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + """
SELECT CAST(5 * floor(year_diff / 5) AS INTEGER) AS bin_start, count(*) AS pairs
FROM pairs WHERE year_diff IS NOT NULL GROUP BY 1
"""
)
GENRE_SIMILARITY_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + "SELECT primary_genre, count(*) AS pairs, avg(year_diff) AS avg_year_diff FROM pairs GROUP BY 1"
)
AVG_RATING_SQL = "WITH" + SIMILAR_CONTENT_CTE + "SELECT avg(vote_average) AS avg_rating FROM pairs"
RATING_BY_GENRE_SQL = (
    "WITH" + SIMILAR_CONTENT_CTE + "SELECT primary_genre, avg(vote_average) AS avg_rating FROM pairs GROUP BY 1"
)
FILTERED_KPIS_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + """
SELECT count(*) AS total_pairs, count(DISTINCT movie_id) AS distinct_movies,
       avg(vote_average) AS avg_rating, avg(year_diff) AS avg_year_diff
FROM pairs WHERE primary_genre IN ('Horror', 'Western')
"""
)
GENRE_DISTRIBUTION_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + """
SELECT primary_genre, count(DISTINCT movie_id) AS movies,
       count(DISTINCT movie_id) / (SELECT count(DISTINCT movie_id) FROM pairs) AS share
FROM pairs GROUP BY 1
"""
)


def total_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.count("*").alias("total_pairs"))


def distinct_movies(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.count_distinct("movie_id").alias("distinct_movies"))


def avg_rating(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.avg("vote_average").alias("avg_rating"))


def avg_year_diff(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.avg("year_diff").alias("avg_year_diff"))


def kpis(pairs: DataFrame) -> DataFrame:
    """The four cards in one pass."""
    return pairs.agg(
        F.count("*").alias("total_pairs"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.avg("vote_average").alias("avg_rating"),
        F.avg("year_diff").alias("avg_year_diff"),
    )


def top_recommended(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recommended (id, title) groups, numbered by position."""
    counts = pairs.groupBy("similar_movie_id", "similar_movie_title").agg(F.count("*").alias("times_recommended"))
    order = [
        F.col("times_recommended").desc(),
        F.col("similar_movie_id").asc(),
        F.col("similar_movie_title").asc_nulls_first(),
    ]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "similar_movie_id",
        "similar_movie_title",
        "times_recommended",
    )


def genre_distribution(pairs: DataFrame) -> DataFrame:
    """Movies with recommendations per genre and their share of all such movies.

    The total is a scalar subquery, evaluated once.
    """
    per_genre = pairs.groupBy("primary_genre").agg(F.count_distinct("movie_id").alias("movies"))
    total = pairs.agg(F.count_distinct("movie_id")).scalar()
    return per_genre.select("primary_genre", "movies", (F.col("movies") / total).alias("share"))


def popularity_vs_rating(pairs: DataFrame) -> DataFrame:
    cols = ["similar_movie_id", "similar_movie_title", "primary_genre", "popularity", "vote_average"]
    return pairs.select(*cols).dropDuplicates(cols)


def year_diff_histogram(pairs: DataFrame, width: int = 5) -> DataFrame:
    return (
        pairs.where(F.col("year_diff").isNotNull())
        .groupBy((F.floor(F.col("year_diff") / width) * width).cast("int").alias("bin_start"))
        .agg(F.count("*").alias("pairs"))
    )


def similar_movie_table(pairs: DataFrame) -> DataFrame:
    """Every pair with its rank 1..k within its movie under the ranking order."""
    w = Window.partitionBy("movie_id").orderBy(*pair_order())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int"))


def genre_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("primary_genre").agg(F.count("*").alias("pairs"), F.avg("year_diff").alias("avg_year_diff"))


def rating_by_genre(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("primary_genre").agg(F.avg("vote_average").alias("avg_rating"))


def apply_filters(pairs: DataFrame, titles=None, genres=DEFAULT_GENRES) -> DataFrame:
    """Keep pairs whose movie_title is in ``titles`` and primary_genre in ``genres``.

    Matching is exact; NULL never matches; ``None`` filters nothing.
    """
    out = pairs
    if titles is not None:
        out = out.where(F.col("movie_title").isin(list(titles)))
    if genres is not None:
        out = out.where(F.col("primary_genre").isin(list(genres)))
    return out


def filtered_kpis(pairs: DataFrame, titles=None, genres=DEFAULT_GENRES) -> DataFrame:
    return kpis(apply_filters(pairs, titles, genres))
