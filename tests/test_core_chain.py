"""The Spark load, enrichment and models against the plain-Python rules."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import plain_rules
import pytest

from reelrank.plans import build

SCALES = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _rows(df, cols):
    return Counter(tuple(_norm(getattr(r, c)) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    out = {}
    for scale in SCALES:
        from reelrank.sources.warehouse import Warehouse

        wh = Warehouse(spark, str(tmp_path_factory.mktemp(scale)))
        records = build.read_landing(spark, str(data_root / scale), "catalog_records")
        responses = build.read_landing(spark, str(data_root / scale), "api_responses")
        load = build.load_catalog(wh, records)
        enriched = build.enrich(wh, load.movies, responses)
        tables, summary = build.transform(wh, load.movies, enriched)
        rec_pd = records.toPandas()
        resp_pd = responses.toPandas()
        loaded, rejected = plain_rules.parse_catalog(rec_pd)
        plain_enriched = plain_rules.enrich(loaded, resp_pd)
        feats = plain_rules.features(loaded, plain_enriched)
        out[scale] = dict(
            load=load,
            enriched=enriched,
            tables=tables,
            summary=summary,
            loaded=loaded,
            rejected=rejected,
            plain_enriched=plain_enriched,
            features=feats,
        )
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_load(built, scale):
    b = built[scale]
    got = _rows(b["load"].movies, plain_rules.COLUMNS)
    want = Counter(tuple(r[c] for c in plain_rules.COLUMNS) for r in b["loaded"])
    assert got == want
    assert b["load"].movie_count == len(b["loaded"])
    got_rej = _rows(b["load"].rejects, ["file_name", "record_no", "text"])
    assert got_rej == Counter(b["rejected"])


@pytest.mark.parametrize("scale", SCALES)
def test_enrichment(built, scale):
    b = built[scale]
    cols = ["id", "title", "runtime", "status", "popularity", "vote_average", "vote_count", "release_date", "original_lang", "raw_payload"]
    got = {r.id: r for r in b["enriched"].collect()}
    want = b["plain_enriched"]
    assert set(got) == set(want)
    for mid, w in want.items():
        g = got[mid]
        for c in cols[1:]:
            assert _norm(getattr(g, c)) == w[c], (mid, c)
        assert json.loads(g.genres) == json.loads(w["genres"]), mid


@pytest.mark.parametrize("scale", SCALES)
def test_content_features(built, scale):
    b = built[scale]
    cols = ["movie_id", "title", "original_language", "release_year", "runtime", "popularity", "vote_average", "vote_count", "primary_genre", "runtime_bucket"]
    got = _rows(b["tables"].content_features, cols)
    want = Counter(tuple(r[c] for c in cols) for r in b["features"])
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_similar_content_equals_all_pairs(built, scale):
    b = built[scale]
    cols = ["movie_id", "movie_title", "similar_movie_id", "similar_movie_title", "primary_genre", "year_diff", "vote_average", "popularity"]
    got = _rows(b["tables"].similar_content, cols)
    want = Counter(plain_rules.similar(b["features"]))
    # Pairs tied on every ranking key may differ in titles only.
    def keys(counter):
        return Counter({(k[0], k[2], k[4], k[5], k[6], k[7]): n for k, n in counter.items()})

    assert sum(got.values()) == sum(want.values())
    assert keys(got) == keys(want)


@pytest.mark.parametrize("scale", SCALES)
def test_check_summary(built, scale):
    b = built[scale]
    summary = {r.check_name: (r.failures, r.passed) for r in b["summary"].collect()}
    loaded = b["loaded"]
    ids = Counter(r["id"] for r in loaded if r["id"] is not None)
    assert summary["not_null_dim_movie_movie_id"][0] == sum(1 for r in loaded if r["id"] is None)
    assert summary["unique_dim_movie_movie_id"][0] == sum(1 for n in ids.values() if n > 1)
    assert summary["not_null_content_features_primary_genre"] == (0, True)
    assert summary["relationships_similar_content_movie_id"] == (0, True)
