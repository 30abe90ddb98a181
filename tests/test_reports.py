"""Learned models, lookups and ordered reports on the sf0.01 and odd tables."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from reelrank.functions.features import UNKNOWN_GENRE
from reelrank.operators import learn
from reelrank.plans import build
from reelrank.sources.warehouse import Warehouse


def _build(spark, folder, tmp):
    wh = Warehouse(spark, str(tmp))
    load = build.load_catalog(wh, build.read_landing(spark, folder, "catalog_records"))
    enriched = build.enrich(wh, load.movies, build.read_landing(spark, folder, "api_responses"))
    return build.build_models(wh, load.movies, enriched)


@pytest.fixture(scope="module")
def sf001(spark, data_root, tmp_path_factory):
    return _build(spark, str(data_root / "sf0.01"), tmp_path_factory.mktemp("sf001"))


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    return _build(spark, str(data_root / "odd"), tmp_path_factory.mktemp("odd"))


def test_genre_classifier_quality_and_shape(sf001):
    trained = learn.genre_classifier(sf001.dim_movie)
    assert trained.metrics["held_out_accuracy"] >= 0.5
    dim = sf001.dim_movie.select("movie_id", "overview", "genres_json")
    features = sf001.content_features
    unknown = {
        r.movie_id
        for r in features.join(dim.select("movie_id", "overview"), "movie_id")
        .where((F.col("primary_genre") == UNKNOWN_GENRE) & F.col("overview").isNotNull())
        .collect()
    }
    rows = trained.predictions.collect()
    assert len(rows) == len({r.movie_id for r in rows})
    assert {r.movie_id for r in rows} == unknown
    labels = {r.primary_genre for r in features.where(F.col("primary_genre") != UNKNOWN_GENRE).select("primary_genre").distinct().collect()}
    assert {r.predicted_genre for r in rows} <= labels


def test_rating_model_quality_and_range(sf001):
    trained = learn.rating_model(sf001.content_features)
    assert trained.metrics["held_out_rmse"] <= 0.95 * trained.metrics["baseline_rmse"]
    rows = trained.predictions.collect()
    targets = {
        r.movie_id
        for r in sf001.content_features.where(
            F.col("movie_id").isNotNull() & ((F.col("vote_count") == 0) | F.col("vote_average").isNull())
        ).collect()
    }
    assert {r.movie_id for r in rows} == targets
    assert all(0.0 <= r.predicted_rating <= 10.0 for r in rows)


def _key(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()
