"""Analyses of the models: coverage, reciprocity, genres and source agreement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.features import UNKNOWN_GENRE, genre_shape
from reelrank.functions.payload import whole_number
from reelrank.plans.models import ENRICHED_CTE, FEATURES_CTE, SIMILAR_CONTENT_CTE

# Reference SQL (DuckDB) over the landing tables, on the unpruned ranking.
RECIPROCAL_PAIRS_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + """
SELECT DISTINCT p.movie_id AS movie_a, p.similar_movie_id AS movie_b
FROM pairs p JOIN pairs q ON p.movie_id = q.similar_movie_id AND p.similar_movie_id = q.movie_id
WHERE p.movie_id < p.similar_movie_id
"""
)
SOURCE_CONFLICTS_SQL = (
    "WITH"
    + ENRICHED_CTE
    + """,
joined AS (
    SELECT p.v[7] AS title, p.v[2] AS original_language, p.popularity, p.vote_average, p.vote_count,
           e.title AS api_title, e.original_lang, e.popularity AS api_popularity,
           e.vote_average AS api_vote_average, e.vote_count AS api_vote_count
    FROM parsed p JOIN enriched e ON p.id = e.id
    WHERE p.loaded
)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{field}' AS field, count(*) FILTER (WHERE {left} IS NOT NULL AND {right} IS NOT NULL) AS compared, "
        f"count(*) FILTER (WHERE {left} IS NOT NULL AND {right} IS NOT NULL AND {left} <> {right}) AS differing "
        "FROM joined"
        for field, left, right in (
            ("title", "title", "api_title"),
            ("original_language", "original_language", "original_lang"),
            ("popularity", "popularity", "api_popularity"),
            ("vote_average", "vote_average", "api_vote_average"),
            ("vote_count", "vote_count", "api_vote_count"),
        )
    )
)

UNKNOWN_GENRE_REASONS_SQL = (
    "WITH"
    + ENRICHED_CTE
    + """,
dim AS (
    SELECT p.id AS movie_id, e.genres
    FROM parsed p LEFT JOIN enriched e ON p.id = e.id
    WHERE p.loaded
),
reasons AS (
    SELECT movie_id,
           CASE WHEN genres IS NULL THEN 'no_enrichment'
                WHEN json_type(genres) = 'NULL' THEN 'genres_null'
                WHEN json_type(genres) <> 'ARRAY' THEN 'not_array'
                WHEN json_array_length(genres) = 0 THEN 'genres_empty'
                WHEN coalesce(json_type(genres, '$[0].name'), '') <> 'VARCHAR' THEN 'no_name'
           END AS reason
    FROM dim
)
SELECT reason, count(*) AS rows, count(DISTINCT movie_id) AS movies
FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""
)

MOVIE_GENRES_SQL = (
    "WITH"
    + ENRICHED_CTE
    + """,
arrays AS (
    SELECT id AS movie_id, genres FROM enriched WHERE json_type(genres) = 'ARRAY'
),
elements AS (
    SELECT movie_id, CAST(i AS INTEGER) AS position, json_extract(genres, '$[' || i || ']') AS e
    FROM arrays, range(CAST(json_array_length(genres) AS BIGINT)) r(i)
)
SELECT movie_id, position, TRY_CAST(e ->> '$.id' AS BIGINT) AS genre_id,
       CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS genre_name
FROM elements
"""
)

GENRE_PROFILE_SQL = (
    "WITH"
    + FEATURES_CTE
    + """
SELECT primary_genre, count(*) AS rows, count(DISTINCT movie_id) AS movies,
       avg(vote_average) AS avg_vote_average, avg(runtime) AS avg_runtime,
       count(*) FILTER (WHERE runtime_bucket = 'short') AS short,
       count(*) FILTER (WHERE runtime_bucket = 'medium') AS medium,
       count(*) FILTER (WHERE runtime_bucket = 'long') AS long,
       count(*) FILTER (WHERE runtime_bucket = 'unknown') AS unknown
FROM features
GROUP BY primary_genre
"""
)

RECOMMENDATION_COVERAGE_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + """
SELECT (SELECT count(DISTINCT movie_id) FROM features) AS catalog_movies,
       count(DISTINCT movie_id) AS movies_with_recommendations,
       count(DISTINCT similar_movie_id) AS recommended_movies,
       count(DISTINCT similar_movie_id) / (SELECT count(DISTINCT movie_id) FROM features) AS coverage
FROM pairs
"""
)


def reciprocal_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct id pairs x < y recommended in both directions.

    Each edge is keyed by its sorted ends; an undirected pair is reciprocal
    when both directions occur among its distinct edges.
    """
    edges = pairs.select("movie_id", "similar_movie_id").where(
        F.col("movie_id").isNotNull() & F.col("similar_movie_id").isNotNull()
    ).distinct()
    keyed = edges.select(
        F.least("movie_id", "similar_movie_id").alias("movie_a"),
        F.greatest("movie_id", "similar_movie_id").alias("movie_b"),
        (F.col("movie_id") < F.col("similar_movie_id")).alias("_forward"),
    )
    both = keyed.groupBy("movie_a", "movie_b").agg(F.count_distinct("_forward").alias("_dirs"))
    return both.where(F.col("_dirs") == 2).select("movie_a", "movie_b")


def recommendation_coverage(dim: DataFrame, pairs: DataFrame) -> DataFrame:
    catalog = dim.agg(F.count_distinct("movie_id")).scalar()
    rec = pairs.agg(
        F.count_distinct("movie_id").alias("movies_with_recommendations"),
        F.count_distinct("similar_movie_id").alias("recommended_movies"),
    )
    return rec.select(
        catalog.alias("catalog_movies"),
        "movies_with_recommendations",
        "recommended_movies",
        (F.col("recommended_movies") / catalog).alias("coverage"),
    )


def movie_genres(raw_enriched: DataFrame) -> DataFrame:
    """One row per element of each movie's genres array, with its position."""
    parsed = raw_enriched.select(F.col("id").alias("movie_id"), F.try_parse_json("genres").alias("_g"))
    arrays = parsed.where(F.schema_of_variant("_g").startswith("ARRAY"))
    elements = arrays.select(
        "movie_id", F.posexplode(F.try_variant_get("_g", "$", "array<variant>")).alias("position", "_e")
    )
    name = F.try_variant_get("_e", "$.name", "variant")
    return elements.select(
        "movie_id",
        F.col("position").cast("int").alias("position"),
        whole_number(F.col("_e"), "$.id").alias("genre_id"),
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("genre_name"),
    )


def genre_profile(features: DataFrame) -> DataFrame:
    bucket = F.col("runtime_bucket")
    return features.groupBy("primary_genre").agg(
        F.count("*").alias("rows"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("vote_average").alias("avg_vote_average"),
        F.avg("runtime").alias("avg_runtime"),
        F.count_if(bucket == "short").alias("short"),
        F.count_if(bucket == "medium").alias("medium"),
        F.count_if(bucket == "long").alias("long"),
        F.count_if(bucket == "unknown").alias("unknown"),
    )


# Fields present in both sources: (field name, catalog column, enrichment column).
SHARED_FIELDS = (
    ("title", "title", "api_title"),
    ("original_language", "original_language", "original_lang"),
    ("popularity", "popularity", "api_popularity"),
    ("vote_average", "vote_average", "api_vote_average"),
    ("vote_count", "vote_count", "api_vote_count"),
)


def source_conflicts(stg_movies: DataFrame, stg_enriched: DataFrame) -> DataFrame:
    """Per shared field: joined rows with both values, and those that disagree. One pass."""
    m = stg_movies.where(F.col("movie_id").isNotNull()).alias("m")
    e = stg_enriched.alias("e")
    joined = m.join(e, F.col("m.movie_id") == F.col("e.movie_id"))
    aggs = []
    for field, left, right in SHARED_FIELDS:
        both = F.col(f"m.{left}").isNotNull() & F.col(f"e.{right}").isNotNull()
        aggs += [
            F.count_if(both).alias(f"{field}__compared"),
            F.count_if(both & (F.col(f"m.{left}") != F.col(f"e.{right}"))).alias(f"{field}__differing"),
        ]
    wide = joined.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"{field}__compared").alias("compared"),
                F.col(f"{field}__differing").alias("differing"),
            )
            for field, _, _ in SHARED_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def unknown_genre_reasons(dim: DataFrame) -> DataFrame:
    """Why rows end up in the Unknown genre, with rows and distinct movies per reason.

    The reason is derived from the dimension's genres value directly; a row is
    in the Unknown genre exactly when that value yields no genre name.
    """
    reasons = dim.select("movie_id", genre_shape(F.col("genres_json")).alias("reason"))
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("rows"), F.count_distinct("movie_id").alias("movies"))
    )


def pair_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct (movie_id, similar_movie_id) pairs added or removed between two builds."""
    b = before.select("movie_id", "similar_movie_id").distinct()
    a = after.select("movie_id", "similar_movie_id").distinct()
    added = a.join(b, ["movie_id", "similar_movie_id"], "left_anti").withColumn("change", F.lit("added"))
    removed = b.join(a, ["movie_id", "similar_movie_id"], "left_anti").withColumn("change", F.lit("removed"))
    return reduce(DataFrame.unionByName, [added, removed])


__all__ = [
    "UNKNOWN_GENRE",
    "genre_profile",
    "movie_genres",
    "pair_changes",
    "reciprocal_pairs",
    "recommendation_coverage",
    "source_conflicts",
    "unknown_genre_reasons",
]
