"""The five models, as pure functions from DataFrames to a DataFrame.

raw_movies ──► stg_movies ────┐
                              ├─ left join on movie_id ─► dim_movie ─► content_features ─► similar_content
raw_enriched ─► stg_enriched ─┘
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.features import primary_genre, runtime_bucket
from reelrank.operators.similarity import same_group_top_k
from reelrank.sources.catalog import PARSED_CATALOG_CTE
from reelrank.sources.responses import FLATTENED_BODY_COLUMNS_SQL

# Reference SQL (DuckDB) over the landing tables. The enrichment load keeps
# each loaded catalog id's newest response when it is a successful JSON object.
ENRICHED_CTE = (
    PARSED_CATALOG_CTE
    + """,
requested AS (
    SELECT DISTINCT id AS movie_id FROM parsed WHERE loaded AND id IS NOT NULL
),
newest AS (
    SELECT * FROM api_responses
    WHERE movie_id IN (SELECT movie_id FROM requested)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
enriched AS (
    SELECT movie_id AS id,"""
    + FLATTENED_BODY_COLUMNS_SQL
    + """,
           body AS raw_payload
    FROM newest
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
"""
)

ENRICHMENT_INGEST_SQL = "WITH" + ENRICHED_CTE + "SELECT * FROM enriched"

# The content features: catalog rows merged with their enrichment, the first
# listed genre name (else Unknown) and the runtime bucket.
FEATURES_CTE = (
    ENRICHED_CTE
    + """,
movies AS (
    SELECT id AS movie_id, v[7] AS title, v[3] AS original_title, v[2] AS original_language,
           CAST(year(release_date) AS INTEGER) AS release_year, popularity, vote_average, vote_count
    FROM parsed
    WHERE loaded
),
dim AS (
    SELECT m.movie_id,
           coalesce(e.title, m.title) AS title,
           m.original_title,
           coalesce(e.original_lang, m.original_language) AS original_language,
           m.release_year,
           e.runtime,
           coalesce(e.popularity, m.popularity) AS popularity,
           coalesce(e.vote_average, m.vote_average) AS vote_average,
           coalesce(e.vote_count, m.vote_count) AS vote_count,
           e.genres
    FROM movies m
    LEFT JOIN enriched e ON m.movie_id = e.id
),
features AS (
    SELECT movie_id, title, original_language, release_year, runtime, popularity, vote_average, vote_count,
           coalesce(CASE WHEN json_type(genres, '$[0].name') = 'VARCHAR'
                         THEN json_extract_string(genres, '$[0].name') END, 'Unknown') AS primary_genre,
           CASE WHEN runtime IS NULL THEN 'unknown'
                WHEN runtime < 80 THEN 'short'
                WHEN runtime <= 120 THEN 'medium'
                ELSE 'long' END AS runtime_bucket
    FROM dim
)
"""
)

CONTENT_FEATURES_SQL = "WITH" + FEATURES_CTE + "SELECT * FROM features"

STG_MOVIES_SQL = (
    "WITH"
    + PARSED_CATALOG_CTE
    + """
SELECT id AS movie_id, v[7] AS title, v[3] AS original_title, v[2] AS original_language, release_date,
       CAST(year(release_date) AS INTEGER) AS release_year, v[4] AS overview, popularity, vote_average, vote_count
FROM parsed
WHERE loaded
"""
)

# Every same-genre pair ranked per movie, first ten kept: the unpruned
# statement of the similar-movie table.
SIMILAR_CONTENT_CTE = (
    FEATURES_CTE
    + """,
ranked_base AS (
    SELECT * FROM features WHERE movie_id IS NOT NULL AND primary_genre IS NOT NULL
),
pairs AS (
    SELECT a.movie_id, a.title AS movie_title, b.movie_id AS similar_movie_id, b.title AS similar_movie_title,
           a.primary_genre, CAST(abs(a.release_year - b.release_year) AS INTEGER) AS year_diff,
           b.vote_average, b.popularity
    FROM ranked_base a
    JOIN ranked_base b ON a.primary_genre = b.primary_genre AND a.movie_id <> b.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY a.movie_id
        ORDER BY b.vote_average DESC NULLS FIRST, b.popularity DESC NULLS FIRST,
                 year_diff ASC NULLS LAST, b.movie_id ASC) <= 10
)
"""
)


def stage_movies(raw_movies: DataFrame) -> DataFrame:
    """Rename the id, keep the date, add the release year; no filter, no dedup."""
    return raw_movies.select(
        F.col("id").alias("movie_id"),
        "title",
        "original_title",
        "original_language",
        "release_date",
        F.year("release_date").alias("release_year"),
        "overview",
        "popularity",
        "vote_average",
        "vote_count",
    )


def stage_enriched(raw_enriched: DataFrame) -> DataFrame:
    """Prefix source columns with ``api_`` and parse the genres JSON to VARIANT."""
    return raw_enriched.select(
        F.col("id").alias("movie_id"),
        F.col("title").alias("api_title"),
        "runtime",
        "status",
        F.col("popularity").alias("api_popularity"),
        F.col("vote_average").alias("api_vote_average"),
        F.col("vote_count").alias("api_vote_count"),
        F.col("release_date").alias("api_release_date"),
        "original_lang",
        F.try_parse_json("genres").alias("genres_json"),
        F.col("raw_payload").alias("raw_payload_json_str"),
    )


DIM_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "original_language",
    "runtime",
    "status",
    "popularity",
    "vote_average",
    "vote_count",
    "release_date",
    "release_year",
    "overview",
    "genres_json",
)


def dim_movie(stg_movies: DataFrame, stg_enriched: DataFrame) -> DataFrame:
    """Every catalog row merged with its enrichment; enrichment values win unless NULL.

    Rows with a NULL id can match nothing, so they bypass the join instead of
    all hashing to one shuffle partition.
    """
    m = stg_movies.alias("m")
    e = stg_enriched.alias("e")
    keyed = m.where(F.col("m.movie_id").isNotNull()).join(e, F.col("m.movie_id") == F.col("e.movie_id"), "left")
    merged = keyed.select(
        F.col("m.movie_id").alias("movie_id"),
        F.coalesce("e.api_title", "m.title").alias("title"),
        F.col("m.original_title").alias("original_title"),
        F.coalesce("e.original_lang", "m.original_language").alias("original_language"),
        F.col("e.runtime").alias("runtime"),
        F.col("e.status").alias("status"),
        F.coalesce("e.api_popularity", "m.popularity").alias("popularity"),
        F.coalesce("e.api_vote_average", "m.vote_average").alias("vote_average"),
        F.coalesce("e.api_vote_count", "m.vote_count").alias("vote_count"),
        F.col("m.release_date").alias("release_date"),
        F.col("m.release_year").alias("release_year"),
        F.col("m.overview").alias("overview"),
        F.col("e.genres_json").alias("genres_json"),
    )
    no_id = stg_movies.where(F.col("movie_id").isNull()).select(
        "movie_id",
        "title",
        "original_title",
        "original_language",
        F.lit(None).cast("bigint").alias("runtime"),
        F.lit(None).cast("string").alias("status"),
        "popularity",
        "vote_average",
        "vote_count",
        "release_date",
        "release_year",
        "overview",
        F.lit(None).cast("variant").alias("genres_json"),
    )
    return merged.unionByName(no_id)


def content_features(dim: DataFrame) -> DataFrame:
    """Per row: primary genre from the first listed genre, and a runtime bucket."""
    return dim.select(
        "movie_id",
        "title",
        "original_language",
        "release_year",
        "runtime",
        "popularity",
        "vote_average",
        "vote_count",
        primary_genre(F.col("genres_json")).alias("primary_genre"),
        runtime_bucket(F.col("runtime")).alias("runtime_bucket"),
    )


def similar_content(features: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` best other movies of its primary genre."""
    return same_group_top_k(features, k=k)
