"""What users look up within one session: movies asked about together, and recommendations followed.

A session is all lookup requests with one session key. Only requests that name
a movie id count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sessions with more distinct movies than this do not pair them up.
WIDE_SESSION = 500

ALSO_LOOKED_UP_SQL = """
WITH asked AS (
    SELECT DISTINCT session_key, movie_id FROM lookup_requests WHERE movie_id IS NOT NULL
),
together AS (
    SELECT a.movie_id, b.movie_id AS also_movie_id, count(*) AS sessions
    FROM asked a JOIN asked b ON a.session_key = b.session_key AND a.movie_id <> b.movie_id
    GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY sessions DESC, also_movie_id) AS position,
       also_movie_id, sessions
FROM together
QUALIFY position <= 10
"""


def _asked(lookups: DataFrame) -> DataFrame:
    return lookups.where(F.col("movie_id").isNotNull())


def _top(pairs: DataFrame, group: str, k: int, place: str) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("sessions"), "also_movie_id")
    return pairs.withColumn(place, F.row_number().over(order)).where(F.col(place) <= k)


def _paired(rows: DataFrame, item: str) -> DataFrame:
    """How many sessions hold both of two values of ``item``, as (a, b, sessions)."""
    a, b = rows.select("session_key", F.col(item).alias("a")), rows.select("session_key", F.col(item).alias("b"))
    return a.join(b, "session_key").groupBy("a", "b").agg(F.count("*").alias("sessions"))


def also_looked_up(lookups: DataFrame, k: int = 10, wide: int = WIDE_SESSION) -> DataFrame:
    """Per movie, the ``k`` others asked about in the most common sessions, ties by id.

    Sessions of up to ``wide`` movies are paired up and counted. A wider one, such
    as a crawl of the whole catalog, would give pairs by the square of its size, so
    it is never paired: movies found in the same wide sessions form a kind, kinds
    are compared instead of movies, and only the lowest k + 1 ids of a kind can
    matter where nothing but wide sessions joins two movies.
    """
    asked = _asked(lookups).select("session_key", "movie_id").distinct().checkpoint()
    crowded = asked.groupBy("session_key").count().where(F.col("count") > wide).select("session_key")
    together = _paired(asked.join(crowded, "session_key", "left_anti"), "movie_id").where("a <> b")

    spread = asked.join(crowded, "session_key", "left_semi")
    hashes = [F.xxhash64("session_key", F.lit(seed)) for seed in (1, 2)]
    same = [F.count("*").alias("_n"), F.bit_xor(hashes[0]).alias("_x"), F.sum(hashes[1].cast("decimal(38,0)")).alias("_s")]
    marked = spread.groupBy("movie_id").agg(*same)
    members = marked.join(marked.groupBy("_n", "_x", "_s").agg(F.min("movie_id").alias("kind")), ["_n", "_x", "_s"]).select("movie_id", "kind").checkpoint()
    shared = _paired(spread.join(members.where("movie_id = kind"), "movie_id"), "kind").checkpoint()

    lowest = Window.partitionBy("kind").orderBy("movie_id")
    first = members.withColumn("_rn", F.row_number().over(lowest)).where(F.col("_rn") <= k + 1)
    fillers = shared.join(first.select(F.col("kind").alias("b"), F.col("movie_id").alias("also_movie_id")), "b")
    fillers = _top(fillers.select(F.col("a").alias("kind"), "also_movie_id", "sessions"), "kind", k + 1, "_rn")
    fillers = members.join(fillers, "kind").where("movie_id <> also_movie_id").select("movie_id", "also_movie_id", "sessions")

    kinds = [members.select(F.col("movie_id").alias(c), F.col("kind").alias(f"_{c}")) for c in ("a", "b")]
    both = together.join(kinds[0], "a", "left").join(kinds[1], "b", "left")
    more = shared.select(F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("sessions").alias("_more"))
    counted = both.join(more, ["_a", "_b"], "left").select(
        F.col("a").alias("movie_id"), F.col("b").alias("also_movie_id"), (F.col("sessions") + F.coalesce("_more", F.lit(0))).alias("sessions")
    )
    # A filler that is also asked about elsewhere has its full count in the other table.
    full = counted.unionByName(fillers).groupBy("movie_id", "also_movie_id").agg(F.max("sessions").alias("sessions"))
    return _top(full, "movie_id", k, "position").select("movie_id", "position", "also_movie_id", "sessions")


def recommendation_hits(lookups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per genre, how often a session goes on to ask for a movie recommended for an earlier request.

    A request counts when its movie has recommendations and the session later asks
    for another movie; it is a hit when one of those is recommended for it. Whether
    a movie is asked for later follows from the last time that the session asked for
    it, so a request meets its few recommendations and never the rest of its session.
    """
    asked = _asked(lookups).select("request_id", "session_key", "movie_id", "requested_at")
    last = asked.groupBy("session_key", "movie_id").agg(F.max("requested_at").alias("last_at")).checkpoint()

    # The last request of a session, and the last one for any other movie.
    latest = Window.partitionBy("session_key").orderBy(F.desc("last_at"), "movie_id")
    ends = last.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= 2).groupBy("session_key").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("movie_id"))).alias("_movie"),
        F.max("last_at").alias("_last"),
        F.max(F.when(F.col("_rn") == 2, F.col("last_at"))).alias("_other"),
    )
    genres = pairs.groupBy("movie_id").agg(F.min("primary_genre").alias("primary_genre"))
    other_at = F.when(F.col("movie_id") == F.col("_movie"), F.col("_other")).otherwise(F.col("_last"))
    followed = asked.join(genres, "movie_id").join(ends, "session_key").where(other_at > F.col("requested_at"))

    advised = pairs.select("movie_id", F.col("similar_movie_id").alias("_advised")).where("movie_id <> _advised").distinct()
    later = last.select("session_key", F.col("movie_id").alias("_advised"), "last_at")
    hits = followed.select("request_id", "session_key", "movie_id", "requested_at").join(advised, "movie_id")
    hits = hits.join(later, ["session_key", "_advised"]).where(F.col("last_at") > F.col("requested_at")).select("request_id").distinct()
    judged = followed.join(hits.withColumn("_hit", F.lit(1)), "request_id", "left")
    rates = judged.groupBy("primary_genre").agg(F.count("*").alias("lookups"), F.count("_hit").alias("hits"))
    return rates.withColumn("hit_rate", F.col("hits") / F.col("lookups"))
