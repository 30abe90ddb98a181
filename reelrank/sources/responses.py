"""Metadata-service responses: outcomes, the latest answer per movie, flattening.

The landing table holds one row per request attempt. Rows may land late and
the same ``response_id`` may land twice as an exact copy, so every reader here
either counts distinct response ids or picks one response per movie with an
order (``fetched_at``, then ``response_id``) that copies cannot change.

Picking the newest response per movie uses ``max`` over a struct in a grouped
aggregate rather than a window: the aggregate combines map-side, so a movie
polled all day (a tenth of the rows) never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.payload import body_id, flattened_columns, is_json_object, outcome_label, parse_body

OK_STATUS = 200

# Reference SQL (DuckDB): typed columns of a response body, for use inside a
# SELECT over rows with ``body`` (a missing key or JSON null gives NULL,
# numeric text converts, dates must be written yyyy-MM-dd).
FLATTENED_BODY_COLUMNS_SQL = r"""
    CASE WHEN json_type(body, '$.title') <> 'NULL' THEN body ->> '$.title' END AS title,
    TRY_CAST(body ->> '$.runtime' AS BIGINT) AS runtime,
    CASE WHEN json_type(body, '$.status') <> 'NULL' THEN body ->> '$.status' END AS status,
    TRY_CAST(body ->> '$.popularity' AS DOUBLE) AS popularity,
    TRY_CAST(body ->> '$.vote_average' AS DOUBLE) AS vote_average,
    TRY_CAST(body ->> '$.vote_count' AS BIGINT) AS vote_count,
    CASE WHEN regexp_full_match(body ->> '$.release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND left(body ->> '$.release_date', 4) <> '0000'
         THEN CAST(TRY_STRPTIME(body ->> '$.release_date', '%Y-%m-%d') AS DATE) END AS release_date,
    CASE WHEN json_type(body, '$.original_language') <> 'NULL' THEN body ->> '$.original_language' END AS original_lang,
    coalesce(CAST(json_extract(body, '$.genres') AS VARCHAR), 'null') AS genres"""

# Successful responses, one row per response_id.
SUCCESSES_CTE = r"""
unique_responses AS (
    SELECT DISTINCT ON (response_id) * FROM api_responses
),
successes AS (
    SELECT * FROM unique_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
"""

FLATTEN_PAYLOAD_SQL = (
    "WITH"
    + SUCCESSES_CTE
    + """
SELECT response_id, movie_id,
       TRY_CAST(body ->> '$.id' AS BIGINT) AS body_id,
       fetched_at,"""
    + FLATTENED_BODY_COLUMNS_SQL
    + """
FROM successes
"""
)

PAYLOAD_ID_MISMATCH_SQL = (
    "WITH"
    + SUCCESSES_CTE
    + """
, flat AS (
    SELECT response_id, movie_id, TRY_CAST(body ->> '$.id' AS BIGINT) AS body_id, fetched_at FROM successes
)
SELECT * FROM flat WHERE body_id IS NULL OR body_id <> movie_id
"""
)


def newest_success_sql(landed_by: str | None = None) -> str:
    """Reference SQL of the newest-success-per-movie table, optionally as of a landing time."""
    where = f"WHERE landed_at <= TIMESTAMPTZ '{landed_by}'" if landed_by else ""
    return f"""
WITH unique_responses AS (
    SELECT DISTINCT ON (response_id) * FROM api_responses {where}
),
successes AS (
    SELECT * FROM unique_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
newest AS (
    SELECT * FROM successes
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT movie_id AS id,{FLATTENED_BODY_COLUMNS_SQL},
       body AS raw_payload, fetched_at, response_id
FROM newest
"""


ENRICHMENT_UPSERT_SQL = newest_success_sql()
ENRICHED_AS_OF_SQL = newest_success_sql("2026-10-15 00:00:00+00")


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (copies of a response are identical)."""
    return responses.dropDuplicates(["response_id"])


def newest_per_movie(responses: DataFrame, columns: list[str]) -> DataFrame:
    """Per movie_id, the row with the latest fetched_at, ties to the larger response_id.

    Returns movie_id plus ``columns`` of the chosen row.
    """
    keep = [c for c in columns if c not in ("fetched_at", "response_id", "movie_id")]
    order = F.struct("fetched_at", "response_id", *keep)
    chosen = responses.groupBy("movie_id").agg(F.max(order).alias("_r"))
    return chosen.select("movie_id", *[F.col(f"_r.{c}").alias(c) for c in columns])


def successes(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body parses as a JSON object, with ``_v`` the parsed body."""
    ok = responses.where(F.col("status_code") == OK_STATUS).withColumn("_v", parse_body(F.col("body")))
    return ok.where(is_json_object(F.col("body"), F.col("_v")))


def flatten_enriched(ok: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw enrichment rows from successful responses (``successes`` output).

    ``id`` is the requested movie_id, never the id inside the body; ``extra``
    columns are appended unchanged.
    """
    return ok.select(
        F.col("movie_id").alias("id"),
        *flattened_columns(F.col("_v")),
        F.col("body").alias("raw_payload"),
        *extra,
    )


def flatten_history(responses: DataFrame) -> DataFrame:
    """Every successful response flattened, one row per response_id.

    Copies of a response are removed last, when failures and bodies are gone.
    """
    ok = successes(responses)
    flat = flattened_columns(F.col("_v"))
    history = ok.select(
        "response_id",
        "movie_id",
        body_id(F.col("_v")).alias("body_id"),
        "fetched_at",
        flat[0],  # title
        flat[1],  # runtime
        flat[2],  # status
        flat[3],  # popularity
        flat[4],  # vote_average
        flat[5],  # vote_count
        flat[6],  # release_date
        flat[7],  # original_lang
        flat[8],  # genres
    )
    return unique_responses(history)


def current_enrichment(responses: DataFrame) -> DataFrame:
    """Per movie, its newest successful response flattened, with fetched_at and response_id.

    Failures never remove a row and late rows never replace newer data,
    because the choice depends only on (fetched_at, response_id) among successes.
    """
    ok = successes(responses).select("movie_id", "fetched_at", "response_id", "body")
    newest = newest_per_movie(ok, ["fetched_at", "response_id", "body"])
    parsed = newest.withColumn("_v", parse_body(F.col("body")))
    return flatten_enriched(parsed, extra=("fetched_at", "response_id"))


def outcomes(responses: DataFrame) -> DataFrame:
    """Responses with an ``outcome`` label: HTTP status text, else error class, else 'unknown'."""
    return responses.withColumn("outcome", outcome_label(F.col("status_code"), F.col("error")))
