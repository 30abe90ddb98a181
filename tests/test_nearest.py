"""Nearest movies and closest titles against plain comparisons of all with all."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict
from statistics import pstdev

import pytest

from reelrank.operators import closest


@pytest.mark.parametrize("cell_points", [4, 1000])
def test_closest_movies(spark, cell_points):
    rng = random.Random(5)
    rows = [(i, "Drama" if i % 3 else "Unknown", rng.choice([0.0, rng.random() * 90]), rng.choice([0.0, 6.5, 7.1]), 1950 + i % 40) for i in range(120)]
    # A hot point, a lone movie, repeated rows, and movies that take no part.
    rows += [(i, "Drama", 1.0, 1.0, 2000) for i in range(200, 240)] + [(300, "Western", 5.0, 5.0, 1999)]
    rows += rows[:5] + [(1, "Drama", 95.0, None, None), (400, "Drama", None, 5.0, 2000), (None, "Drama", 1.0, 1.0, 2000)]
    table = spark.createDataFrame(rows, "movie_id long, primary_genre string, popularity double, vote_average double, release_year int")
    got = defaultdict(dict)
    for r in closest.closest_movies(table, cell_points=cell_points).collect():
        got[r.movie_id][r.position] = (r.similar_movie_id, r.distance)

    movies = {}
    for movie, genre, *values in rows:
        if movie is not None:
            old = movies.get(movie, (genre, [None] * 3))[1]
            movies[movie] = (genre, [max((v for v in pair if v is not None), default=None) for pair in zip(old, values)])
    movies = {m: v for m, v in movies.items() if None not in v[1]}
    scale = [pstdev(v[1][i] for v in movies.values()) for i in range(3)]

    def distance(a, b):
        return sum(((x - y) / s) ** 2 for x, y, s in zip(movies[a][1], movies[b][1], scale)) ** 0.5

    for movie, (genre, _) in movies.items():
        want = sorted(distance(movie, m) for m in movies if m != movie and movies[m][0] == genre)[:10]
        mine = got.pop(movie, {})
        assert [mine[i + 1][1] for i in range(len(mine))] == pytest.approx(want, abs=1e-9)
        assert len({m for m, _ in mine.values()} - {movie}) == len(want)
        assert all(movies[m][0] == genre and distance(movie, m) == pytest.approx(d, abs=1e-9) for m, d in mine.values())
    assert not got


def test_movies_with_equal_values_are_at_no_distance(spark):
    schema = "movie_id long, primary_genre string, popularity double, vote_average double, release_year int"
    rows = closest.closest_movies(spark.createDataFrame([(i, "Drama", 0.1, 0.1, 2000) for i in range(3)], schema)).collect()
    assert len(rows) == 6 and {r.distance for r in rows} == {0.0}
    assert closest.closest_movies(spark.createDataFrame([], schema)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _key(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()
