"""Audits of the metadata-service landing table.

All queries count a response_id once, however often it landed, by counting
distinct ids or by deduplicating on response_id before counting. Per-movie
choices use grouped aggregates (map-side combined) rather than windows, so the
movie that is polled all day does not end up whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources import responses as resp
from reelrank.sources.catalog import PARSED_CATALOG_CTE

CATALOG_IDS_CTE = PARSED_CATALOG_CTE + """,
catalog_ids AS (SELECT DISTINCT id AS movie_id FROM parsed WHERE loaded AND id IS NOT NULL)
"""

ORPHAN_RESPONSES_SQL = (
    "WITH"
    + CATALOG_IDS_CTE
    + """
SELECT movie_id, count(DISTINCT response_id) AS responses, max(fetched_at) AS last_fetched_at
FROM api_responses
WHERE movie_id NOT IN (SELECT movie_id FROM catalog_ids)
GROUP BY movie_id
"""
)

ENRICHMENT_RESTART_SQL = (
    "WITH"
    + CATALOG_IDS_CTE
    + """
SELECT movie_id FROM catalog_ids
WHERE movie_id NOT IN (
    SELECT movie_id FROM api_responses WHERE run_date = (SELECT max(run_date) FROM api_responses)
)
"""
)

STALE_ENRICHMENT_SQL = (
    "WITH"
    + CATALOG_IDS_CTE
    + """,
last_success AS (
    SELECT movie_id, max(fetched_at) AS last_success_at
    FROM api_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND fetched_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    GROUP BY movie_id
)
SELECT c.movie_id, l.last_success_at
FROM catalog_ids c LEFT JOIN last_success l ON c.movie_id = l.movie_id
WHERE l.last_success_at IS NULL
   OR l.last_success_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
"""
)

STORM_THRESHOLD = 5
RATE_LIMITED = 429

# Reference SQL (DuckDB) over the landing table ``api_responses``.
OUTCOMES_BY_RUN_SQL = """
SELECT run_date,
       coalesce(CAST(status_code AS VARCHAR), error, 'unknown') AS outcome,
       count(DISTINCT response_id) AS responses,
       count(DISTINCT movie_id) AS movies
FROM api_responses
GROUP BY ALL
"""

REQUEST_STORMS_SQL = """
WITH unique_responses AS (
    SELECT DISTINCT ON (response_id) * FROM api_responses
)
SELECT run_date, movie_id,
       count(*) AS requests,
       count(*) FILTER (WHERE status_code = 429) AS rate_limited,
       count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS failed
FROM unique_responses
GROUP BY run_date, movie_id
HAVING count(*) > 5
"""


PAYLOAD_KEY_PROFILE_SQL = (
    "WITH"
    + resp.SUCCESSES_CTE
    + """,
keys AS (
    SELECT body, unnest(json_keys(body)) AS key_name FROM successes
)
SELECT key_name, count(*) AS bodies_with_key,
       count(*) FILTER (WHERE json_type(json_extract(body, '$."' || key_name || '"')) = 'NULL') AS null_values,
       (SELECT count(*) FROM successes) AS bodies_total
FROM keys
GROUP BY key_name
"""
)

POPULARITY_TREND_SQL = (
    "WITH"
    + resp.SUCCESSES_CTE
    + """,
flat AS (
    SELECT movie_id, response_id, fetched_at, TRY_CAST(body ->> '$.popularity' AS DOUBLE) AS popularity
    FROM successes
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at, response_id DESC) AS first_rank,
           row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) AS last_rank,
           count(*) OVER (PARTITION BY movie_id) AS fetches
    FROM flat WHERE popularity IS NOT NULL
)
SELECT movie_id, any_value(fetches) AS fetches,
       max(popularity) FILTER (WHERE first_rank = 1) AS first_popularity,
       max(popularity) FILTER (WHERE last_rank = 1) AS latest_popularity,
       max(popularity) FILTER (WHERE last_rank = 1) - max(popularity) FILTER (WHERE first_rank = 1) AS change
FROM ranked
GROUP BY movie_id
HAVING any_value(fetches) >= 2
"""
)

ENRICHED_HISTORY_SQL = (
    "WITH"
    + resp.SUCCESSES_CTE
    + """,
flat AS (
    SELECT movie_id, response_id, fetched_at,
           CASE WHEN json_type(body, '$.title') <> 'NULL' THEN body ->> '$.title' END AS title,
           TRY_CAST(body ->> '$.runtime' AS BIGINT) AS runtime,
           CASE WHEN json_type(body, '$.status') <> 'NULL' THEN body ->> '$.status' END AS status,
           CASE WHEN regexp_full_match(body ->> '$.release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND left(body ->> '$.release_date', 4) <> '0000'
                THEN CAST(TRY_STRPTIME(body ->> '$.release_date', '%Y-%m-%d') AS DATE) END AS release_date,
           CASE WHEN json_type(body, '$.original_language') <> 'NULL' THEN body ->> '$.original_language' END AS original_lang,
           coalesce(CASE WHEN json_type(body, '$.genres[0].name') = 'VARCHAR'
                         THEN json_extract_string(body, '$.genres[0].name') END, 'Unknown') AS primary_genre
    FROM successes
),
marked AS (
    SELECT *,
           CASE WHEN lag(response_id) OVER w IS NULL THEN 1
                WHEN row(title, runtime, status, release_date, original_lang, primary_genre)
                     IS DISTINCT FROM lag(row(title, runtime, status, release_date, original_lang, primary_genre)) OVER w
                THEN 1 ELSE 0 END AS starts
    FROM flat
    WINDOW w AS (PARTITION BY movie_id ORDER BY fetched_at, response_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY movie_id ORDER BY fetched_at, response_id) AS version FROM marked
),
versions AS (
    SELECT movie_id, version, min(fetched_at) AS valid_from, count(*) AS fetches,
           arg_min(title, fetched_at) AS title, arg_min(runtime, fetched_at) AS runtime,
           arg_min(status, fetched_at) AS status, arg_min(release_date, fetched_at) AS release_date,
           arg_min(original_lang, fetched_at) AS original_lang, arg_min(primary_genre, fetched_at) AS primary_genre
    FROM numbered
    GROUP BY movie_id, version
)
SELECT movie_id, valid_from, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY version) AS valid_to,
       title, runtime, status, release_date, original_lang, primary_genre, fetches
FROM versions
"""
)


def payload_id_mismatch(history: DataFrame) -> DataFrame:
    """Successful responses whose body id is NULL or differs from the requested id."""
    return history.where(F.col("body_id").isNull() | (F.col("body_id") != F.col("movie_id"))).select(
        "response_id", "movie_id", "body_id", "fetched_at"
    )


def payload_key_profile(responses: DataFrame) -> DataFrame:
    """Per top-level key of successful bodies: bodies with it, JSON nulls, bodies in total."""
    ok = resp.successes(resp.unique_responses(responses))
    entries = ok.select(F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("key_name", "_val"))
    per_key = entries.groupBy("key_name").agg(
        F.count("*").alias("bodies_with_key"),
        F.count_if(F.schema_of_variant(F.col("_val")) == "VOID").alias("null_values"),
    )
    total = ok.agg(F.count("*")).scalar()
    return per_key.withColumn("bodies_total", total)


def fetch_outcomes_daily(responses: DataFrame) -> DataFrame:
    """Per run_date and outcome: distinct responses and distinct movies."""
    return (
        resp.outcomes(responses)
        .groupBy("run_date", "outcome")
        .agg(F.count_distinct("response_id").alias("responses"), F.count_distinct("movie_id").alias("movies"))
    )


def request_storms(responses: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """(run_date, movie_id) with more than ``threshold`` distinct requests."""
    unique = resp.unique_responses(responses)
    failed = F.col("status_code").isNull() | (F.col("status_code") != resp.OK_STATUS)
    per = unique.groupBy("run_date", "movie_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code") == RATE_LIMITED).alias("rate_limited"),
        F.count_if(failed).alias("failed"),
    )
    return per.where(F.col("requests") > threshold)


def orphan_responses(responses: DataFrame, movies: DataFrame) -> DataFrame:
    """Requested ids not among the catalog load's non-NULL ids."""
    catalog_ids = movies.select(F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull()).distinct()
    per = responses.groupBy("movie_id").agg(
        F.count_distinct("response_id").alias("responses"), F.max("fetched_at").alias("last_fetched_at")
    )
    return per.join(catalog_ids, "movie_id", "left_anti")


def stale_enrichment(
    responses: DataFrame,
    movies: DataFrame,
    as_of: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc),
    max_age: dt.timedelta = dt.timedelta(days=30),
) -> DataFrame:
    """Catalog ids never fetched successfully by ``as_of`` or last fetched before ``as_of - max_age``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    cutoff = F.lit(as_of - max_age).cast("timestamp")
    ok = resp.successes(responses.where(F.col("fetched_at") <= as_of_col).select("movie_id", "fetched_at", "status_code", "body"))
    last = ok.groupBy("movie_id").agg(F.max("fetched_at").alias("last_success_at"))
    ids = movies.select(F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull()).distinct()
    joined = ids.join(last, "movie_id", "left")
    return joined.where(F.col("last_success_at").isNull() | (F.col("last_success_at") < cutoff))


def popularity_trend(history: DataFrame) -> DataFrame:
    """First and latest non-NULL popularity of movies with at least two such fetches."""
    rows = history.where(F.col("popularity").isNotNull())
    # Ties on fetched_at go to the larger response_id at both ends.
    earliest = F.struct("fetched_at", (-F.col("response_id")).alias("_neg_id"), "popularity")
    latest = F.struct("fetched_at", "response_id", "popularity")
    per = rows.groupBy("movie_id").agg(
        F.count("*").alias("fetches"), F.min(earliest).alias("_first"), F.max(latest).alias("_last")
    )
    return per.where(F.col("fetches") >= 2).select(
        "movie_id",
        "fetches",
        F.col("_first.popularity").alias("first_popularity"),
        F.col("_last.popularity").alias("latest_popularity"),
        (F.col("_last.popularity") - F.col("_first.popularity")).alias("change"),
    )


def enrichment_restart(responses: DataFrame, movies: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Catalog ids with no request in run ``run_date`` (default: the latest run)."""
    if run_date is None:
        run = responses.agg(F.max("run_date").alias("_run"))
    else:
        run = responses.sparkSession.range(1).select(F.lit(run_date).cast("date").alias("_run"))
    done = responses.join(F.broadcast(run), F.col("run_date") == F.col("_run")).select("movie_id").distinct()
    ids = movies.select(F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull()).distinct()
    return ids.join(done, "movie_id", "left_anti")


def enriched_as_of(responses: DataFrame, as_of: dt.datetime = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The merged enrichment table from rows that had landed by ``as_of``."""
    return resp.current_enrichment(responses.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp")))
