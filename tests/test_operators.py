"""Operators against exact or brute-force answers on the odd and sf0.01 tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import history, insights, refresh
from reelrank.operators.similarity import same_group_top_k
from reelrank.plans import build
from reelrank.sources import responses as resp
from reelrank.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("odd")))
    d = str(data_root / "odd")
    records = build.read_landing(spark, d, "catalog_records")
    responses = build.read_landing(spark, d, "api_responses")
    lookups = build.read_landing(spark, d, "lookup_requests")
    load = build.load_catalog(wh, records)
    enriched = build.enrich(wh, load.movies, responses)
    tables, _ = build.transform(wh, load.movies, enriched)
    return dict(wh=wh, responses=responses, lookups=lookups, load=load, tables=tables)


def test_upsert_is_idempotent_and_order_free(spark, odd, tmp_path):
    responses = odd["responses"]
    wh = Warehouse(spark, str(tmp_path))
    cut = responses.where(F.col("landed_at") <= F.lit("2026-10-15").cast("timestamp"))
    build.upsert_enrichment(wh, cut)
    build.upsert_enrichment(wh, responses)
    twice = build.upsert_enrichment(wh, responses)
    direct = resp.current_enrichment(responses)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, direct.collect()))


def test_history_incremental_equals_full(spark, odd, tmp_path):
    responses = odd["responses"]
    wh = Warehouse(spark, str(tmp_path))
    build.update_history(wh, responses.where(F.col("landed_at") <= F.lit("2026-10-15").cast("timestamp")))
    merged = build.update_history(wh, responses)
    full = history.versioned_history(resp.flatten_history(responses))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    again = build.update_history(wh, responses)
    assert again.count() == full.count()


def test_incremental_refresh_equals_full_build(spark, odd, tmp_path):
    wh_before = Warehouse(spark, str(tmp_path / "before"))
    movies = odd["load"].movies
    cut = odd["responses"].where(F.col("landed_at") <= F.lit("2026-11-15").cast("timestamp"))
    before, _ = build.transform(wh_before, movies, build.enrich(wh_before, movies, cut))
    after = odd["tables"]
    inc = Warehouse(spark, str(tmp_path / "inc"))
    refresh.start(inc, before.similar_content, before.content_features)
    refreshed = refresh.refresh_by_genre(inc, after.content_features)
    key = ["movie_id", "similar_movie_id", "primary_genre", "year_diff", "vote_average", "popularity"]
    assert Counter(map(tuple, refreshed.select(*key).collect())) == Counter(map(tuple, after.similar_content.select(*key).collect()))
    changed = refresh.changed_groups(before.content_features, after.content_features).count()
    total = after.content_features.select("primary_genre").distinct().count()
    assert changed <= total


def test_reciprocal_pairs(odd):
    pairs = odd["tables"].similar_content
    edges = {(r.movie_id, r.similar_movie_id) for r in pairs.select("movie_id", "similar_movie_id").collect()}
    want = {(a, b) for a, b in edges if a < b and (b, a) in edges}
    got = {(r.movie_a, r.movie_b) for r in insights.reciprocal_pairs(pairs).collect()}
    assert got == want


def test_same_group_top_k_restricted_to_groups(spark, odd):
    feats = odd["tables"].content_features
    genres = spark.createDataFrame([("Drama",), ("Unknown",)], "primary_genre string")
    part = same_group_top_k(feats, groups=genres)
    whole = odd["tables"].similar_content.where(F.col("primary_genre").isin("Drama", "Unknown"))
    key = ["movie_id", "similar_movie_id", "year_diff", "vote_average", "popularity"]
    assert Counter(map(tuple, part.select(*key).collect())) == Counter(map(tuple, whole.select(*key).collect()))


def test_history_matches_sequential_scan(odd):
    flat = resp.flatten_history(odd["responses"])
    got = Counter(map(tuple, history.versioned_history(flat).collect()))
    rows = flat.select("movie_id", "response_id", "fetched_at", "title", "runtime", "status", "release_date", "original_lang", "genres").collect()
    import json

    def genre(text):
        g = json.loads(text)
        if isinstance(g, list) and g and isinstance(g[0], dict) and isinstance(g[0].get("name"), str):
            return g[0]["name"]
        return "Unknown"

    per = defaultdict(list)
    for r in rows:
        per[r.movie_id].append(r)
    want = Counter()
    for mid, rs in per.items():
        rs.sort(key=lambda r: (r.fetched_at, r.response_id))
        versions = []
        for r in rs:
            vals = (r.title, r.runtime, r.status, r.release_date, r.original_lang, genre(r.genres))
            if not versions or versions[-1][1] != vals:
                versions.append([r.fetched_at, vals, 0])
            versions[-1][2] += 1
        for i, (start, vals, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want[(mid, start, end, *vals, n)] += 1
    assert got == want


def test_refresh_removes_genres_left_without_pairs(spark, tmp_path):
    schema = "movie_id bigint, title string, primary_genre string, release_year int, vote_average double, popularity double"
    old = spark.createDataFrame(
        [(1, "a", "Drama", 2000, 5.0, 1.0), (2, "b", "Drama", 2001, 6.0, 1.0), (3, "c", "War", 2000, 5.0, 1.0), (4, "d", "War", 2002, 7.0, 2.0)],
        schema,
    )
    # Movie 4 moves from War to Drama, leaving War with a single movie and no pairs.
    new = spark.createDataFrame(
        [(1, "a", "Drama", 2000, 5.0, 1.0), (2, "b", "Drama", 2001, 6.0, 1.0), (3, "c", "War", 2000, 5.0, 1.0), (4, "d", "Drama", 2002, 7.0, 2.0)],
        schema,
    )
    old_pairs = same_group_top_k(old)
    wh = Warehouse(spark, str(tmp_path))
    refresh.start(wh, old_pairs, old)
    out = refresh.refresh_by_genre(wh, new)
    key = ["movie_id", "similar_movie_id", "primary_genre"]
    assert Counter(map(tuple, out.select(*key).collect())) == Counter(map(tuple, same_group_top_k(new).select(*key).collect()))
    assert out.where("primary_genre = 'War'").count() == 0


def test_refresh_adds_files_for_changed_genres_only(spark, tmp_path):
    schema = "movie_id bigint, title string, primary_genre string, release_year int, vote_average double, popularity double"
    rows = [(1, "a", "", 2000, 5.0, 1.0), (2, "b", "", 2001, 6.0, 1.0), (3, "c", "War", 2000, 5.0, 1.0), (4, "d", "War", 2002, 7.0, 2.0)]
    old, new = spark.createDataFrame(rows, schema), spark.createDataFrame([*rows, (5, "e", "War", 2003, 8.0, 2.0)], schema)
    wh = Warehouse(spark, str(tmp_path))
    refresh.start(wh, same_group_top_k(old), old)
    files = set(wh.read(*refresh.PAIRS).inputFiles())
    out = refresh.refresh_by_genre(wh, new)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, same_group_top_k(new).collect()))
    added = set(wh.read(*refresh.PAIRS).inputFiles()) - files
    assert files <= set(wh.read(*refresh.PAIRS).inputFiles())
    assert {r.primary_genre for r in spark.read.parquet(*added).collect()} == {"War"}
    refresh.refresh_by_genre(wh, new)
    assert set(wh.read(*refresh.PAIRS).inputFiles()) == files | added
