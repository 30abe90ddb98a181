"""Session reports and ranking reasons against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from reelrank.operators import sessions
from reelrank.operators.similarity import ranking_reasons, same_group_top_k

LOOKUPS = "request_id long, session_key string, movie_id long, requested_at timestamp, position int, kind int"


@pytest.fixture(scope="module")
def lookups(spark):
    rng = random.Random(4)
    rows = []
    for session in range(40):
        size = 60 if session % 8 == 0 else rng.randint(1, 8)
        for _ in range(size):
            movie = rng.choice([None, *range(1, 50)]) if session % 16 else rng.randint(20, 90)
            rows.append((len(rows), f"s{session}", movie, dt.datetime(2026, 9, 1, 0, rng.randint(0, 9)), 0, 0))
    return rows, spark.createDataFrame(rows, LOOKUPS)


@pytest.mark.parametrize("wide", [500, 8, 3, 1])
def test_also_looked_up(lookups, wide):
    rows, table = lookups
    by_session = defaultdict(set)
    for _, session, movie, *_ in rows:
        if movie is not None:
            by_session[session].add(movie)
    together = defaultdict(Counter)
    for movies in by_session.values():
        for x in movies:
            together[x].update(movies - {x})
    want = {(x, i + 1, y, n) for x, own in together.items() for i, (y, n) in enumerate(sorted(own.items(), key=lambda p: (-p[1], p[0]))[:4])}
    found = sessions.also_looked_up(table, 4, wide).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_recommendation_hits(spark, lookups):
    rows, table = lookups
    rng = random.Random(9)
    pairs = [(x, y, f"g{x % 4}") for x in range(1, 80) if x % 5 for y in rng.sample(range(1, 90), 3) for _ in range(1 + x % 2)]
    advised = defaultdict(set)
    for x, y, _ in pairs:
        advised[x].add(y)
    want = defaultdict(lambda: [0, 0])
    for _, session, movie, at, *_ in rows:
        later = {m for _, s, m, t, *_ in rows if s == session and t > at and m not in (None, movie)}
        if movie in advised and later:
            want[f"g{movie % 4}"][0] += 1
            want[f"g{movie % 4}"][1] += bool(later & advised[movie])
    table_of_pairs = spark.createDataFrame(pairs, "movie_id long, similar_movie_id long, primary_genre string")
    found = {r["primary_genre"]: [r["lookups"], r["hits"]] for r in sessions.recommendation_hits(table, table_of_pairs).collect()}
    assert found == dict(want) and sum(h for _, h in found.values()) > 10


def test_ranking_reasons(spark):
    rng = random.Random(6)
    rows = [(i % 45, f"m{i % 45}", rng.choice("ab"), rng.choice([None, 1990, 1991]), rng.choice([None, 5.0, 6.0]), rng.choice([1.0, 2.0])) for i in range(60)]
    features = spark.createDataFrame(rows, "movie_id long, title string, primary_genre string, release_year int, vote_average double, popularity double")
    order = [("vote_average", "rating"), ("popularity", "popularity"), ("year_diff", "year_gap"), ("similar_movie_id", "id")]
    everything = defaultdict(list)
    for r in same_group_top_k(features, 1000).collect():
        everything[r["movie_id"]].append(r)
    want = Counter()
    for movie, own in everything.items():
        own.sort(key=lambda r: [*((r[c] is not None, -(r[c] or 0)) for c in ("vote_average", "popularity")), (r["year_diff"] is None, r["year_diff"] or 0), r["similar_movie_id"]])
        for i, r in enumerate(own[:5]):
            after = own[i + 1] if i + 1 < len(own) else None
            reason = next((name for c, name in order if r[c] != after[c]), "none") if after else None
            want[movie, i + 1, r["similar_movie_id"], reason] += 1
    found = Counter((r["movie_id"], r["rank"], r["similar_movie_id"], r["decided_by"]) for r in ranking_reasons(features, 5).collect())
    assert found == want and len({k[3] for k in found}) > 3
