"""Jobs against their reference SQL run by DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb
import pytest

from reelrank.operators import dashboard, enrichment_audit, history, insights, quality
from reelrank.plans import build, models
from reelrank.operators.enrichment_audit import enriched_as_of, payload_id_mismatch
from reelrank.sources import responses as resp
from reelrank.sources.warehouse import Warehouse

TABLES = ("catalog_records", "api_responses", "lookup_requests")


def _norm(v):
    if isinstance(v, str) and v[:1] in ("[", "{", "n"):
        # JSON text compares by value.
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def _spark(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrichment_load_against_reference_sql(spark, data_root, scale, tmp_path):
    d = str(data_root / scale)
    wh = Warehouse(spark, str(tmp_path))
    load = build.load_catalog(wh, build.read_landing(spark, d, "catalog_records"))
    enriched = build.enrich(wh, load.movies, build.read_landing(spark, d, "api_responses"))
    assert _spark(enriched) == _duck(d, build.ENRICHMENT_INGEST_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_content_features_against_reference_sql(spark, data_root, scale, tmp_path):
    d = str(data_root / scale)
    wh = Warehouse(spark, str(tmp_path))
    load = build.load_catalog(wh, build.read_landing(spark, d, "catalog_records"))
    enriched = build.enrich(wh, load.movies, build.read_landing(spark, d, "api_responses"))
    tables = build.build_models(wh, load.movies, enriched)
    assert _spark(tables.content_features) == _duck(d, models.CONTENT_FEATURES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pair_reports_against_reference_sql(spark, data_root, scale, tmp_path):
    d = str(data_root / scale)
    wh = Warehouse(spark, str(tmp_path))
    load = build.load_catalog(wh, build.read_landing(spark, d, "catalog_records"))
    enriched = build.enrich(wh, load.movies, build.read_landing(spark, d, "api_responses"))
    tables = build.build_models(wh, load.movies, enriched)
    pairs = tables.similar_content
    cases = [
        (dashboard.total_pairs(pairs), dashboard.TOTAL_PAIRS_SQL),
        (dashboard.distinct_movies(pairs), dashboard.DISTINCT_MOVIES_SQL),
        (dashboard.avg_year_diff(pairs), dashboard.AVG_YEAR_DIFF_SQL),
        (dashboard.year_diff_histogram(pairs), dashboard.YEAR_DIFF_HISTOGRAM_SQL),
        (dashboard.genre_similarity(pairs), dashboard.GENRE_SIMILARITY_SQL),
        (dashboard.genre_distribution(pairs), dashboard.GENRE_DISTRIBUTION_SQL),
        (insights.reciprocal_pairs(pairs), insights.RECIPROCAL_PAIRS_SQL),
        (insights.recommendation_coverage(tables.dim_movie, pairs), insights.RECOMMENDATION_COVERAGE_SQL),
    ]
    for df, sql in cases:
        assert _spark(df) == _duck(d, sql), sql[-120:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_and_audits_against_reference_sql(spark, data_root, scale, tmp_path):
    d = str(data_root / scale)
    wh = Warehouse(spark, str(tmp_path))
    responses = build.read_landing(spark, d, "api_responses")
    load = build.load_catalog(wh, build.read_landing(spark, d, "catalog_records"))
    enriched = build.enrich(wh, load.movies, responses)
    tables = build.build_models(wh, load.movies, enriched)
    cases = [
        (tables.stg_movies, models.STG_MOVIES_SQL),
        (quality.not_null_failures(tables.dim_movie), quality.NOT_NULL_FAILURES_SQL),
        (quality.unique_failures(tables.dim_movie), quality.UNIQUE_FAILURES_SQL),
        (quality.genre_not_null(tables.content_features), quality.GENRE_NOT_NULL_SQL),
        (quality.relationship_failures(tables.similar_content, tables.dim_movie), quality.RELATIONSHIP_FAILURES_SQL),
        (enrichment_audit.orphan_responses(responses, load.movies), enrichment_audit.ORPHAN_RESPONSES_SQL),
        (enrichment_audit.enrichment_restart(responses, load.movies), enrichment_audit.ENRICHMENT_RESTART_SQL),
        (enrichment_audit.stale_enrichment(responses, load.movies), enrichment_audit.STALE_ENRICHMENT_SQL),
        (insights.source_conflicts(tables.stg_movies, tables.stg_enriched), insights.SOURCE_CONFLICTS_SQL),
    ]
    for df, sql in cases:
        assert _spark(df) == _duck(d, sql), sql[-120:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_and_genre_reports_against_reference_sql(spark, data_root, scale, tmp_path):
    from reelrank.operators import history

    d = str(data_root / scale)
    wh = Warehouse(spark, str(tmp_path))
    responses = build.read_landing(spark, d, "api_responses")
    load = build.load_catalog(wh, build.read_landing(spark, d, "catalog_records"))
    enriched = build.enrich(wh, load.movies, responses)
    tables = build.build_models(wh, load.movies, enriched)
    flat = resp.flatten_history(responses).cache()
    cases = [
        (enrichment_audit.payload_key_profile(responses), enrichment_audit.PAYLOAD_KEY_PROFILE_SQL),
        (enrichment_audit.popularity_trend(flat), enrichment_audit.POPULARITY_TREND_SQL),
        (history.versioned_history(flat), enrichment_audit.ENRICHED_HISTORY_SQL),
        (insights.unknown_genre_reasons(tables.dim_movie), insights.UNKNOWN_GENRE_REASONS_SQL),
        (insights.movie_genres(enriched), insights.MOVIE_GENRES_SQL),
    ]
    for df, sql in cases:
        assert _spark(df) == _duck(d, sql), sql[-120:]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_means_against_reference_sql(spark, data_root, scale, tmp_path):
    """Means of doubles depend on summation order, so they match to rounding only."""
    d = str(data_root / scale)
    wh = Warehouse(spark, str(tmp_path))
    load = build.load_catalog(wh, build.read_landing(spark, d, "catalog_records"))
    enriched = build.enrich(wh, load.movies, build.read_landing(spark, d, "api_responses"))
    tables = build.build_models(wh, load.movies, enriched)
    pairs = tables.similar_content
    cases = [
        (dashboard.avg_rating(pairs), dashboard.AVG_RATING_SQL),
        (dashboard.rating_by_genre(pairs), dashboard.RATING_BY_GENRE_SQL),
        (dashboard.filtered_kpis(pairs), dashboard.FILTERED_KPIS_SQL),
        (insights.genre_profile(tables.content_features), insights.GENRE_PROFILE_SQL),
    ]
    for df, sql in cases:
        got = sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(v) for v in t if not isinstance(v, float)))
        con = duckdb.connect()
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
        want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=lambda t: tuple(str(v) for v in t if not isinstance(v, float)))
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
