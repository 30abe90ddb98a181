"""Edge cases on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.operators import dashboard, quality
from reelrank.operators.similarity import same_group_top_k
from reelrank.plans import build, models
from reelrank.schemas import RAW_ENRICHED, RAW_MOVIES
from reelrank.sources import catalog

HEADER = "id,original_language,original_title,overview,popularity,release_date,title,vote_average,vote_count"


def _records(spark, lines, file_name="f.csv"):
    rows = [(file_name, 1, HEADER)] + [(file_name, i + 2, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, record_no bigint, text string")


def test_csv_edge_cases(spark, warehouse):
    lines = [
        '1,en,Alpha,"Comma, ""quote"" and a\nline break",10.5,2000-01-31,Alpha,8.0,100',
        "2,fr,Bêta,,NULL,null,Beta,7.0,",
        "3,en,Null,back\\slash,1.0,07/15/2010,Null,6.5,3",
        "4,en,Short",
        "5,en,Long,x,1.0,2001-01-01,Long,5.0,5,extra",
        "6,en,BadNumber,x,high,2001-01-01,BadNumber,5.0,5",
        "7,en,BadDate,x,1.0,2001-02-30,BadDate,5.0,5",
        ",en,NoId,x,1.0,2002-02-02,NoId,5.0,5",
        "1,en,Alpha,again,10.5,2000-01-31,Alpha,8.0,100",
        '8,en,"NULL",x,1.0,15-JUL-2010,T,5.0,17.0',
        '9,en,"""",x,+1.5,15-jul-2010,"  T  ",5,-3',
    ]
    load = build.load_catalog(warehouse, _records(spark, lines))
    rows = {(r.id, r.overview): r for r in load.movies.collect()}
    assert load.movie_count == 6 == load.movies.count()
    assert sorted(r.record_no for r in load.rejects.collect()) == [5, 6, 7, 8, 11]
    alpha = rows[(1, 'Comma, "quote" and a\nline break')]
    assert alpha.popularity == 10.5 and alpha.release_date == dt.date(2000, 1, 31)
    beta = rows[(2, None)]
    assert beta.popularity is None and beta.release_date is None and beta.vote_count is None
    assert rows[(3, "back\\slash")].release_date == dt.date(2010, 7, 15)
    assert rows[(3, "back\\slash")].original_title == "Null"
    assert (None, "x") in rows and (1, "again") in rows
    nine = rows[(9, "x")]
    assert nine.original_title == '"' and nine.title == "  T  " and nine.popularity == 1.5 and nine.vote_count == -3
    assert nine.release_date == dt.date(2010, 7, 15)
    report = catalog.load_report(catalog.parse_records(_records(spark, lines))).first()
    assert (report.records, report.loaded, report.rejected) == (11, 6, 5)
    assert sorted(r.movie_id for r in catalog.requested_ids(load.movies).collect()) == [1, 2, 3, 9]


def test_rerun_replaces_tables(spark, warehouse):
    records = _records(spark, ["1,en,A,x,1.0,2000-01-01,A,5.0,1", "2,en,B,x,1.0,2000-01-01,B,5.0,1"])
    build.load_catalog(warehouse, records)
    again = build.load_catalog(warehouse, records)
    assert again.movies.count() == 2 == warehouse.read("raw", "movies").count()


def _movies(spark, rows):
    full = [(i, "en", t, "o", p, d, t, va, 10) for i, t, p, d, va in rows]
    return spark.createDataFrame(full, RAW_MOVIES)


def _enriched(spark, rows):
    return spark.createDataFrame(rows, RAW_ENRICHED)


def test_merge_and_features(spark):
    movies = _movies(
        spark,
        [
            (1, "A", 1.0, None, 7.0),
            (2, "B", 1.0, dt.date(2001, 1, 1), 7.0),
            (3, "C", 1.0, dt.date(2001, 1, 1), 7.0),
            (4, "D", 1.0, dt.date(2001, 1, 1), 7.0),
            (None, "E", 1.0, dt.date(2001, 1, 1), 7.0),
        ],
    )
    g = '[{"name":"Drama"},{"name":"Action"}]'
    enriched = _enriched(
        spark,
        [
            (1, "", 79, "R", None, 8.0, None, dt.date(2001, 1, 1), "es", g, "{}"),
            (2, None, 80, "R", None, 0.0, None, None, None, "[]", "{}"),
            (3, None, 121, "R", None, None, None, None, None, "null", "{}"),
            (5, "only api", 120, "R", None, 9.0, None, None, None, '[{"Name":"A"}]', "{}"),
        ],
    )
    dim = models.dim_movie(models.stage_movies(movies), models.stage_enriched(enriched))
    feats = {r.movie_id: r for r in models.content_features(dim).collect()}
    assert set(feats) == {1, 2, 3, 4, None}
    assert feats[1].title == "" and feats[1].vote_average == 8.0 and feats[1].release_year is None
    assert feats[1].primary_genre == "Drama" and feats[1].runtime_bucket == "short"
    assert feats[2].vote_average == 0.0 and feats[2].runtime_bucket == "medium" and feats[2].primary_genre == "Unknown"
    assert feats[3].vote_average == 7.0 and feats[3].runtime_bucket == "long"
    assert feats[4].runtime_bucket == "unknown" and feats[4].primary_genre == "Unknown"


def _features(spark, rows):
    return spark.createDataFrame(
        rows, "movie_id bigint, primary_genre string, release_year int, vote_average double, popularity double, title string"
    )


SIX = [
    (1, "Drama", 2000, 8.0, 10.0, "t1"),
    (2, "Drama", 2010, 7.0, 5.0, "t2"),
    (3, "Drama", 2005, 7.0, 5.0, "t3"),
    (4, "Drama", 2001, 7.0, 5.0, "t4"),
    (5, "Drama", None, 7.0, 5.0, "t5"),
    (6, "Unknown", 1990, None, 1.0, "t6"),
    (7, "Unknown", 1995, 9.0, 2.0, "t7"),
    (8, "Unknown", 1999, 9.0, None, "t8"),
    (9, "Western", 1960, 6.0, 3.0, "t9"),
    (None, "Drama", 2000, 9.9, 99.0, "tn"),
]


def test_similar_ties_and_nulls(spark):
    out = same_group_top_k(_features(spark, SIX), k=2)
    got = {}
    for r in out.collect():
        got.setdefault(r.movie_id, []).append((r.vote_average, r.popularity, r.year_diff, r.similar_movie_id))
    order = {m: [x[3] for x in sorted(v, key=lambda x: (-(x[0] if x[0] is not None else 1e9), -(x[1] if x[1] is not None else 1e9), x[2] if x[2] is not None else 1e9, x[3]))] for m, v in got.items()}
    assert order == {1: [4, 3], 2: [1, 3], 3: [1, 4], 4: [1, 3], 5: [1, 2], 6: [8, 7], 7: [6, 8], 8: [6, 7]}
    years = {(r.movie_id, r.similar_movie_id): r.year_diff for r in out.collect()}
    assert years[(5, 1)] is None and years[(1, 4)] == 1


def test_similar_repeated_ids(spark):
    rows = SIX + [(1, "Drama", 2000, 8.0, 10.0, "t1 again"), (4, "Drama", 2001, 7.0, 5.0, "t4")]
    out = same_group_top_k(_features(spark, rows), k=3)
    per = {}
    for r in out.collect():
        per.setdefault(r.movie_id, []).append(r.similar_movie_id)
    # Both rows of movie 1 rank its candidates; movie 4's two rows count twice each.
    assert sorted(per[2]) == [1, 1, 3]
    assert sorted(per[1]) == [4, 4, 4]


def test_quality_checks(spark):
    dim = spark.createDataFrame(
        [(1, "A"), (1, "A"), (1, "A"), (2, None), (None, "C"), (None, "D")],
        "movie_id bigint, title string",
    ).select("movie_id", "title", F.lit(None).cast("string").alias("original_title"), F.lit(None).cast("int").alias("release_year"))
    nn = quality.not_null_failures(dim).groupBy("check_column").count().collect()
    assert {r.check_column: r["count"] for r in nn} == {"movie_id": 2, "title": 1}
    uq = quality.unique_failures(dim).collect()
    assert [(r.movie_id, r.n_records) for r in uq] == [(1, 3)]
    pairs = spark.createDataFrame([(1, 2), (1, 99), (1, None)], "movie_id bigint, similar_movie_id bigint")
    rel = quality.relationship_failures(pairs, dim).collect()
    assert [(r.column_name, r.missing_id, r.n_pairs) for r in rel] == [("similar_movie_id", 99, 1)]


def test_dashboard_on_small_pairs(spark):
    pairs = same_group_top_k(_features(spark, SIX), k=2).cache()
    k = dashboard.kpis(pairs).first()
    assert (k.total_pairs, k.distinct_movies) == (16, 8)
    assert k.avg_rating == pytest.approx(110 / 14) and k.avg_year_diff == pytest.approx(71 / 14)
    top = [(r.similar_movie_id, r.times_recommended) for r in dashboard.top_recommended(pairs).orderBy("position").collect()]
    assert top == [(1, 4), (3, 3), (4, 2), (6, 2), (7, 2), (8, 2), (2, 1)]
    dist = {r.primary_genre: (r.movies, r.share) for r in dashboard.genre_distribution(pairs).collect()}
    assert dist == {"Drama": (5, 0.625), "Unknown": (3, 0.375)}
    assert dashboard.popularity_vs_rating(pairs).count() == 7
    hist = {r.bin_start: r.pairs for r in dashboard.year_diff_histogram(pairs).collect()}
    assert hist == {0: 6, 5: 7, 10: 1}
    sim = {r.primary_genre: (r.pairs, r.avg_year_diff) for r in dashboard.genre_similarity(pairs).collect()}
    assert sim == {"Drama": (10, 4.375), "Unknown": (6, 6.0)}
    rating = {r.primary_genre: r.avg_rating for r in dashboard.rating_by_genre(pairs).collect()}
    assert rating["Drama"] == pytest.approx(7.4) and rating["Unknown"] == pytest.approx(9.0)
    assert dashboard.apply_filters(pairs, genres=["Western"]).count() == 0
    assert dashboard.apply_filters(pairs, titles=["t1"], genres=None).count() == 2
