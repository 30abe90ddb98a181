"""The pruned same-genre ranking equals the all-pairs ranking on random tables."""

from __future__ import annotations

from collections import Counter

import plain_rules
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators.insights import pair_changes
from reelrank.operators.similarity import candidate_rows, same_group_top_k

# Small value domains force ties on rating, popularity and year, repeated ids and NULLs.
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 12)),
    st.sampled_from(["Drama", "Comedy", "Unknown"]),
    st.one_of(st.none(), st.integers(1990, 1994)),
    st.one_of(st.none(), st.sampled_from([5.0, 6.5, 8.0])),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0])),
    st.sampled_from(["a", "b"]),
)


def _keys(rows):
    return Counter((r[0], r[2], r[4], r[5], r[6], r[7]) for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=40), k=st.sampled_from([1, 2, 3]))
def test_pruned_equals_all_pairs(spark, rows, k):
    schema = "movie_id bigint, primary_genre string, release_year int, vote_average double, popularity double, title string"
    df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in same_group_top_k(df, k=k).collect()]
    features = [
        dict(movie_id=r[0], primary_genre=r[1], release_year=r[2], vote_average=r[3], popularity=r[4], title=r[5])
        for r in rows
    ]
    want = plain_rules.similar(features, k=k)
    assert _keys(got) == _keys(want)


def test_ranking_plan(spark):
    rows = [(i, "Drama" if i % 2 else "Comedy", 1990 + i % 7, float(i % 5), float(i % 3), f"t{i}") for i in range(200)]
    df = spark.createDataFrame(
        rows, "movie_id bigint, primary_genre string, release_year int, vote_average double, popularity double, title string"
    )
    plan = same_group_top_k(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_depth_above_group_limit_threshold(spark):
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    original = spark.conf.get(key)
    spark.conf.set(key, "5")
    try:
        rows = [(i % 9, "Drama", 1990 + i % 3, float(i % 4), 1.0, f"t{i % 2}") for i in range(60)]
        df = spark.createDataFrame(
            rows, "movie_id bigint, primary_genre string, release_year int, vote_average double, popularity double, title string"
        )
        got = [tuple(r) for r in same_group_top_k(df, k=10).collect()]
        features = [
            dict(movie_id=r[0], primary_genre=r[1], release_year=r[2], vote_average=r[3], popularity=r[4], title=r[5])
            for r in rows
        ]
        assert _keys(got) == _keys(plain_rules.similar(features, k=10))
        assert spark.conf.get(key) == "5"
    finally:
        spark.conf.set(key, original)


def test_one_id_with_a_third_of_all_rows_leaves_few_candidates(spark):
    n = 60_000
    hot = F.col("id") % 3 == 0
    rows = spark.range(n).select(
        F.when(hot, F.lit(7)).otherwise(F.col("id")).alias("movie_id"),
        F.lit("Drama").alias("primary_genre"),
        (1990 + F.col("id") % 20).cast("int").alias("release_year"),
        (F.xxhash64("id") % 1000 / 100).alias("vote_average"),
        F.when(hot, F.col("id") * 1.0).otherwise(F.col("id") % 5 * 1.0).alias("popularity"),
        F.lit("a").alias("title"),
    )
    assert candidate_rows(rows, 10, "primary_genre").count() < 100
    assert same_group_top_k(rows).groupBy("movie_id").count().where("count <> 10").isEmpty()
