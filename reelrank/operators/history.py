"""Keeping enrichment state over time: newest-wins merge and versioned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.features import primary_genre
from reelrank.sources.responses import SUCCESSES_CTE, successes

TRACKED = ("title", "runtime", "status", "release_date", "original_lang", "primary_genre")

GENRE_DRIFT_SQL = (
    "WITH"
    + SUCCESSES_CTE
    + """,
runs AS (
    SELECT movie_id, run_date,
           CASE WHEN json_type(body, '$.genres[0].name') = 'VARCHAR' THEN body ->> '$.genres[0].name' ELSE 'Unknown' END AS genre
    FROM successes
    QUALIFY row_number() OVER (PARTITION BY movie_id, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
steps AS (
    SELECT *, genre <> lag(genre) OVER (PARTITION BY movie_id ORDER BY run_date) AS changed FROM runs
)
SELECT movie_id, count(*) AS runs, count(*) FILTER (WHERE changed) AS changes, count(DISTINCT genre) AS genres,
       max(run_date) FILTER (WHERE changed) AS last_change, arg_max(genre, run_date) AS latest_genre
FROM steps
GROUP BY movie_id
HAVING count(*) FILTER (WHERE changed) > 0
"""
)


def genre_drift(responses: DataFrame) -> DataFrame:
    """Movies whose primary genre changed between enrichment runs, with how often and when last.

    A run counts with its newest success for the movie. Runs are few, whatever the
    number of requests, so the changes are found over one small row per run.
    """
    ok = successes(responses).select(
        "movie_id", "run_date", "fetched_at", "response_id", primary_genre(F.try_variant_get("_v", "$.genres", "variant")).alias("genre")
    )
    runs = ok.groupBy("movie_id", "run_date").agg(F.max(F.struct("fetched_at", "response_id", "genre"))["genre"].alias("genre"))
    before = F.lag("genre").over(Window.partitionBy("movie_id").orderBy("run_date"))
    steps = runs.withColumn("_changed", F.coalesce(F.col("genre") != before, F.lit(False)))
    drift = steps.groupBy("movie_id").agg(
        F.count("*").alias("runs"),
        F.count_if("_changed").alias("changes"),
        F.count_distinct("genre").alias("genres"),
        F.max(F.when(F.col("_changed"), F.col("run_date"))).alias("last_change"),
        F.max_by("genre", "run_date").alias("latest_genre"),
    )
    return drift.where("changes > 0")


def merge_newest(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Union two enrichment snapshots keyed by id; per id the newer (fetched_at, response_id) wins.

    Both inputs have the enrichment columns plus fetched_at and response_id.
    The merge is associative, commutative and idempotent, so applying the same
    responses again, or in another order, changes nothing.
    """
    rows = incoming if existing is None else existing.unionByName(incoming)
    cols = [c for c in rows.columns if c not in ("id", "fetched_at", "response_id")]
    chosen = rows.groupBy("id").agg(F.max(F.struct("fetched_at", "response_id", *cols)).alias("_r"))
    return chosen.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols], "_r.fetched_at", "_r.response_id")


def versioned_history(history: DataFrame) -> DataFrame:
    """One row per period in which a movie's tracked metadata stayed the same.

    ``history`` is the flattened successful responses. A version starts at a
    movie's first fetch and wherever the tracked values differ from the
    previous fetch (NULL equal to NULL); valid_to is the next version's start.

    A movie's fetches are never ordered in one task: rows are windowed per
    (movie, hour of fetch), and each hour learns its predecessor's last
    values, the rows before it and the next version start after it from a
    per-movie window over hourly summaries, which holds one row per hour
    however often the movie was polled.
    """
    tracked = F.struct(*TRACKED)
    rows = history.select(
        "movie_id",
        "response_id",
        "fetched_at",
        "title",
        "runtime",
        "status",
        "release_date",
        "original_lang",
        primary_genre(F.try_parse_json("genres")).alias("primary_genre"),
    ).withColumn("_bucket", F.date_trunc("hour", "fetched_at"))
    in_bucket = Window.partitionBy("movie_id", "_bucket").orderBy("fetched_at", "response_id")
    rows = rows.withColumn("_prev", F.lag(tracked).over(in_bucket)).withColumn("_at", F.row_number().over(in_bucket))

    buckets = rows.groupBy("movie_id", "_bucket").agg(
        F.max(F.struct("fetched_at", "response_id", tracked.alias("v"))).alias("_last"), F.count("*").alias("_n")
    )
    by_time = Window.partitionBy("movie_id").orderBy("_bucket")
    buckets = buckets.select(
        "movie_id",
        "_bucket",
        F.lag("_last.v").over(by_time).alias("_prev_bucket_last"),
        F.coalesce(F.sum("_n").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("movie_id")).alias("_total"),
    )
    rows = rows.join(buckets, ["movie_id", "_bucket"])
    prev = F.when(F.col("_at") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev"))
    starts = rows.where(prev.isNull() | ~tracked.eqNullSafe(prev)).select(
        "movie_id", "_bucket", "fetched_at", *TRACKED, (F.col("_before") + F.col("_at")).alias("_pos"), "_total"
    )

    start_in_bucket = Window.partitionBy("movie_id", "_bucket").orderBy("_pos")
    starts = starts.withColumn("_next", F.lead(F.struct("_pos", "fetched_at")).over(start_in_bucket))
    first_starts = starts.groupBy("movie_id", "_bucket").agg(F.min(F.struct("_pos", "fetched_at")).alias("_first"))
    following = Window.partitionBy("movie_id").orderBy("_bucket")
    first_starts = first_starts.select("movie_id", "_bucket", F.lead("_first").over(following).alias("_after"))
    starts = starts.join(first_starts, ["movie_id", "_bucket"])
    nxt = F.coalesce(F.col("_next"), F.col("_after"))
    return starts.select(
        "movie_id",
        F.col("fetched_at").alias("valid_from"),
        nxt["fetched_at"].alias("valid_to"),
        *TRACKED,
        (F.coalesce(nxt["_pos"], F.col("_total") + 1) - F.col("_pos")).alias("fetches"),
    )
