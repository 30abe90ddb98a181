"""The remote fetch job and the enrichment flattening with a stand-in service."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelrank.plans import build
from reelrank.schemas import RAW_MOVIES
from reelrank.sources import fetch


def _fake_service():
    # Made-up responses for the test; no network is used.
    def answer(key, timeout_s):
        import json as _json

        if key == 1:
            return 200, _json.dumps(
                {"id": 999, "title": "One", "runtime": "95", "status": "Released", "popularity": 1.5,
                 "vote_average": 7.5, "vote_count": 10, "release_date": "2001-02-03",
                 "original_language": "en", "genres": [{"id": 1, "name": "Drama"}]}
            )
        if key == 2:
            return 404, '{"status_message": "not found"}'
        if key == 3:
            raise TimeoutError("read timed out")
        if key == 4:
            return 429, ""
        if key == 5:
            return 200, "{}"
        if key == 6:
            return 200, '{"release_date": "", "genres": []}'
        return 200, "<html>maintenance</html>"

    return answer


def test_fetch_and_flatten(spark, warehouse):
    keys = spark.createDataFrame([(k,) for k in range(1, 8)], "movie_id bigint")
    outcomes = fetch.fetch_by_key(keys, _fake_service(), partitions=3, max_rps=1000.0)
    landed = warehouse.replace(fetch.with_request_ids(outcomes, dt.date(2026, 12, 1)), "raw", "fetched")
    got = {r.movie_id: r for r in landed.collect()}
    assert set(got) == set(range(1, 8))
    assert got[3].status_code is None and got[3].error == "TimeoutError" and got[3].body is None
    assert got[2].status_code == 404 and got[4].status_code == 429

    movies = spark.createDataFrame([(k, "en", "t", "o", 1.0, None, "t", 5.0, 1) for k in range(1, 8)], RAW_MOVIES)
    enriched = {r.id: r for r in build.enrich(warehouse, movies, landed).collect()}
    assert set(enriched) == {1, 5, 6}
    one = enriched[1]
    assert (one.title, one.runtime, one.release_date, one.original_lang) == ("One", 95, dt.date(2001, 2, 3), "en")
    assert json.loads(one.genres) == [{"id": 1, "name": "Drama"}]
    assert enriched[5].title is None and enriched[5].genres == "null"
    assert enriched[6].release_date is None and json.loads(enriched[6].genres) == []


def test_fetch_runs_each_key_once_per_write(spark, warehouse):
    keys = spark.range(1, 41).select(F.col("id").alias("movie_id"))
    outcomes = fetch.fetch_by_key(keys, _fake_service(), partitions=4, max_rps=1000.0)
    landed = warehouse.replace(fetch.with_request_ids(outcomes, dt.date(2026, 12, 1)), "raw", "fetched")
    assert landed.count() == 40 == landed.select("movie_id").distinct().count()
    assert landed.select("response_id").distinct().count() == 40


def test_resume_requests_only_missing_ids(spark, warehouse):
    movies = spark.createDataFrame([(k, "en", "t", "o", 1.0, None, "t", 5.0, 1) for k in range(1, 8)], RAW_MOVIES)
    run = dt.date(2026, 12, 1)
    first = fetch.fetch_by_key(
        spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint"), _fake_service(), partitions=2, max_rps=1000.0
    )
    landed = warehouse.replace(fetch.with_request_ids(first, run), "raw", "fetched_responses")
    resumed = build.resume_enrichment_run(warehouse, movies, landed, _fake_service(), run, partitions=2, max_rps=1000.0)
    ids = sorted(r.movie_id for r in resumed.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_response_ids_unique_across_appends(spark, warehouse):
    keys = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    for _ in range(2):
        out = fetch.fetch_by_key(keys, _fake_service(), partitions=1, max_rps=1000.0)
        table = warehouse.append(fetch.with_request_ids(out, dt.date(2026, 12, 1)), "raw", "fetched_responses")
    assert table.select("response_id").distinct().count() == 4


def test_stopped_run_requests_only_the_rest(spark, warehouse, tmp_path, monkeypatch):
    # Made-up movies and a service that knows them all.
    def answer(key, timeout_s):
        return 200, f'{{"title": "m{key}", "vote_average": {key % 10}, "genres": [{{"id": 1, "name": "Drama"}}]}}'

    header = "id,original_language,original_title,overview,popularity,release_date,title,vote_average,vote_count"
    lines = [f"{i},en,m{i},o,1.0,2000-01-01,m{i},5.0,1" for i in range(1, 41)]
    (tmp_path / "export.csv").write_text("\n".join([header, *lines]))
    job = dict(export_path=str(tmp_path / "export.csv"), fetcher=answer, run_date=dt.date(2026, 12, 1), partitions=2, max_rps=1000.0, slices=4, k=3)

    append, calls = warehouse.append, []

    def stops_after_two(*args):
        calls.append(args)
        if len(calls) > 2:
            raise KeyboardInterrupt
        return append(*args)

    monkeypatch.setattr(warehouse, "append", stops_after_two)
    with pytest.raises(KeyboardInterrupt):
        build.refresh_from_export(warehouse, **job)
    landed = warehouse.read("raw", "fetched_responses").count()
    assert 0 < landed < 40
    monkeypatch.setattr(warehouse, "append", append)
    tables, _ = build.refresh_from_export(warehouse, **job)
    requests = warehouse.read("raw", "fetched_responses")
    assert requests.count() == 40 == requests.select("movie_id").distinct().count()
    assert tables.similar_content.count() == 40 * 3
