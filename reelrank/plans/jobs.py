"""Job entry points over a landing-data folder.

Every function takes a Spark session and the folder holding the landing
tables (``catalog_records``, ``api_responses``, ``lookup_requests`` as
Parquet) and returns a DataFrame. Jobs that load or build tables run their
writes; report queries read the stored models of the folder's workspace,
building them first when missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import (
    closest,
    dashboard,
    enrichment_audit,
    films,
    graph,
    history,
    insights,
    learn,
    lookup,
    near_duplicates,
    plots,
    quality,
    refresh,
    sessions,
    similarity,
    sketches,
    suggestions,
)
from reelrank.plans import build
from reelrank.plans.workspace import Workspace
from reelrank.sources import catalog, responses


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace(spark, data_dir)


# Catalog load -----------------------------------------------------------------


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog export into raw.movies; rejects go to the quarantine."""
    return _ws(spark, data_dir).load_catalog().movies


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records the load rejects, as stored, for the quarantine."""
    ws = _ws(spark, data_dir)
    ws.raw_movies()
    return ws.warehouse.read("quarantine", "catalog_rejects")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: data records, loaded records and rejected records."""
    ws = _ws(spark, data_dir)
    ws.raw_movies()
    return catalog.load_report(ws.warehouse.read("staging", "catalog_parsed"))


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded row count (movie_count); zero rows still pass."""
    return catalog.row_count(_ws(spark, data_dir).raw_movies())


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records that occur more than once, byte for byte, with copies and files."""
    return catalog.repeated_records(_ws(spark, data_dir).records)


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: non-NULL values, NULLs and distinct values."""
    return catalog.column_profile(_ws(spark, data_dir).raw_movies())


# Enrichment -------------------------------------------------------------------


def enrichment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw.enriched from the latest recorded response of each catalog id."""
    return _ws(spark, data_dir).enrich()


# Models -----------------------------------------------------------------------


def stg_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged catalog rows: renamed id, the release date and its year."""
    return _ws(spark, data_dir).models().stg_movies


def stg_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged enrichment rows: api_-prefixed columns and parsed genres."""
    return _ws(spark, data_dir).models().stg_enriched


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie dimension: catalog rows merged with their enrichment."""
    return _ws(spark, data_dir).models().dim_movie


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie primary genre and runtime bucket."""
    return _ws(spark, data_dir).models().content_features


def similar_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten best other movies of its primary genre."""
    return _ws(spark, data_dir).models().similar_content


def transform_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five models, run the checks and return one row per check."""
    _, summary = _ws(spark, data_dir).transform()
    return summary


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, enrich, rebuild and check; return the similar-movie pairs."""
    ws = _ws(spark, data_dir)
    ws.load_catalog()
    ws.enrich()
    tables, _ = ws.transform()
    return tables.similar_content


# Data checks ------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of both not-null checks, stored in the test-results namespace."""
    ws = _ws(spark, data_dir)
    failures = quality.not_null_failures(ws.models().dim_movie)
    return ws.warehouse.replace(failures, "test_results", "not_null_dim_movie")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated movie ids, stored in the test-results namespace."""
    ws = _ws(spark, data_dir)
    failures = quality.unique_failures(ws.models().dim_movie)
    return ws.warehouse.replace(failures, "test_results", "unique_dim_movie_movie_id")


def check_genre_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and rows without a primary genre."""
    return quality.genre_not_null(_ws(spark, data_dir).models().content_features)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair ends whose id has no dimension row."""
    tables = _ws(spark, data_dir).models()
    return quality.relationship_failures(tables.similar_content, tables.dim_movie)


# Dashboard --------------------------------------------------------------------


def kpi_total_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard card: number of recommendation pairs."""
    return dashboard.total_pairs(_ws(spark, data_dir).pairs())


def kpi_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard card: movies that have recommendations."""
    return dashboard.distinct_movies(_ws(spark, data_dir).pairs())


def kpi_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard card: mean rating of recommended movies over all pairs."""
    return dashboard.avg_rating(_ws(spark, data_dir).pairs())


def kpi_avg_year_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard card: mean release-year gap over all pairs."""
    return dashboard.avg_year_diff(_ws(spark, data_dir).pairs())


def top_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recommended movies with their counts."""
    return dashboard.top_recommended(_ws(spark, data_dir).pairs())


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with recommendations per genre and their share."""
    return dashboard.genre_distribution(_ws(spark, data_dir).pairs())


def popularity_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scatter point per distinct recommended movie."""
    return dashboard.popularity_vs_rating(_ws(spark, data_dir).pairs())


def year_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per five-year release-gap bin."""
    return dashboard.year_diff_histogram(_ws(spark, data_dir).pairs())


def similar_movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with its rank within its movie."""
    return dashboard.similar_movie_table(_ws(spark, data_dir).pairs())


def genre_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and mean year gap per genre."""
    return dashboard.genre_similarity(_ws(spark, data_dir).pairs())


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of recommendations per genre."""
    return dashboard.rating_by_genre(_ws(spark, data_dir).pairs())


def dashboard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs kept by the dashboard's default genre filter."""
    return dashboard.apply_filters(_ws(spark, data_dir).pairs())


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cards after the dashboard's default filters."""
    return dashboard.filtered_kpis(_ws(spark, data_dir).pairs())


# Lookups ----------------------------------------------------------------------


def similar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-asked movie's recommendations, best rated first."""
    return lookup.similar_to(_ws(spark, data_dir).pairs())


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged lookup answered by id or typed title, within its genre filter."""
    ws = _ws(spark, data_dir)
    return lookup.batch_lookup(ws.lookups, ws.pairs())


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that name a movie but get no recommendations."""
    ws = _ws(spark, data_dir)
    return lookup.unmatched_lookups(ws.lookups, lookup.batch_lookup(ws.lookups, ws.pairs(), every=False))


def top_requested_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the ten most asked-about movie ids."""
    return lookup.top_requested_daily(_ws(spark, data_dir).lookups)


# Enrichment audits ------------------------------------------------------------


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful response flattened, for history and audits."""
    return responses.flatten_history(_ws(spark, data_dir).responses)


def payload_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses whose body names another movie id."""
    return enrichment_audit.payload_id_mismatch(responses.flatten_history(_ws(spark, data_dir).responses))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of successful bodies, with null counts, to spot drift."""
    return enrichment_audit.payload_key_profile(_ws(spark, data_dir).responses)


def fetch_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: responses and movies by HTTP status or error class."""
    return enrichment_audit.fetch_outcomes_daily(_ws(spark, data_dir).responses)


def request_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies requested more than five times within one run."""
    return enrichment_audit.request_storms(_ws(spark, data_dir).responses)


def orphan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids that the current catalog load does not contain."""
    ws = _ws(spark, data_dir)
    return enrichment_audit.orphan_responses(ws.responses, ws.raw_movies())


def stale_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies never fetched successfully or fetched too long ago."""
    ws = _ws(spark, data_dir)
    return enrichment_audit.stale_enrichment(ws.responses, ws.raw_movies())


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity at a movie's first and latest successful fetch."""
    return enrichment_audit.popularity_trend(responses.flatten_history(_ws(spark, data_dir).responses))


def enrichment_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids the latest run has not requested yet."""
    ws = _ws(spark, data_dir)
    return enrichment_audit.enrichment_restart(ws.responses, ws.raw_movies())


def enriched_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged enrichment table as it stood at a past moment."""
    return enrichment_audit.enriched_as_of(_ws(spark, data_dir).responses)


# Model analyses ---------------------------------------------------------------


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of movies that recommend each other."""
    return insights.reciprocal_pairs(_ws(spark, data_dir).pairs())


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalog the recommendations reach."""
    tables = _ws(spark, data_dir).models()
    return insights.recommendation_coverage(tables.dim_movie, tables.similar_content)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched movie's genre list, one row per element."""
    return insights.movie_genres(_ws(spark, data_dir).raw_enriched())


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rows, movies, mean rating and runtime, bucket counts."""
    return insights.genre_profile(_ws(spark, data_dir).models().content_features)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared field: rows where catalog and enrichment both have a value and disagree."""
    tables = _ws(spark, data_dir).models()
    return insights.source_conflicts(tables.stg_movies, tables.stg_enriched)


def unknown_genre_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why rows land in the Unknown genre, per reason."""
    return insights.unknown_genre_reasons(_ws(spark, data_dir).models().dim_movie)


def similar_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommended pair with its rank and the ranking key that decided it."""
    return similarity.ranking_reasons(_ws(spark, data_dir).models().content_features)


# User sessions ----------------------------------------------------------------


def also_looked_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie asked about, the ten others most often asked about in the same sessions."""
    return sessions.also_looked_up(_ws(spark, data_dir).lookups)


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, how often a session goes on to a movie recommended for an earlier lookup."""
    ws = _ws(spark, data_dir)
    return sessions.recommendation_hits(ws.lookups, ws.pairs())


# History and merges -----------------------------------------------------------


def enrichment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest successful responses into analytics.enrichment_current."""
    ws = _ws(spark, data_dir)
    return build.upsert_enrichment(ws.warehouse, ws.responses)


def genre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose primary genre changed between enrichment runs."""
    return history.genre_drift(_ws(spark, data_dir).responses)


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the versioned metadata history from the landed responses."""
    ws = _ws(spark, data_dir)
    return build.update_history(ws.warehouse, ws.responses)


# Graph, sketches, near duplicates, learning -----------------------------------


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the recommendation graph."""
    return graph.connected_components(_ws(spark, data_dir).pairs())


def recommendation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of movies over the directed recommendation graph."""
    return graph.pagerank(_ws(spark, data_dir).pairs())


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, an estimate of distinct movies requested."""
    return sketches.approx_distinct_movies(_ws(spark, data_dir).responses)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, estimated median and 90th percentile rating."""
    return sketches.approx_rating_quantiles(_ws(spark, data_dir).models().content_features)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, estimated request latency percentiles."""
    return sketches.approx_latency_quantiles(_ws(spark, data_dir).responses)


def approx_top_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily requested movies from bounded-memory frequency summaries."""
    return sketches.approx_top_requested(_ws(spark, data_dir).lookups)


def near_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies listed under two ids with nearly the same overview."""
    movies = _ws(spark, data_dir).raw_movies()
    return near_duplicates.near_duplicate_pairs(movies.select("id", F.col("overview").alias("text")))


def similar_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten others of any genre whose overviews are most alike in wording."""
    return plots.similar_plots(_ws(spark, data_dir).raw_movies())


def closest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten others of its genre nearest in popularity, rating and release year together."""
    return closest.closest_movies(_ws(spark, data_dir).models().content_features)


def film_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per film; the film of every movie id is stored beside it."""
    ws = _ws(spark, data_dir)
    merged = films.films(ws.models().dim_movie)
    ws.warehouse.replace(merged.members, "marts", "film_members")
    return ws.warehouse.replace(merged.records, "marts", "film_master")


def title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every typed title that no movie has, the titles closest in spelling."""
    ws = _ws(spark, data_dir)
    return suggestions.title_suggestions(ws.lookups, ws.models().dim_movie)


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted genres of Unknown-genre movies; the held-out accuracy is stored and logged."""
    ws = _ws(spark, data_dir)
    trained = learn.genre_classifier(ws.models().dim_movie)
    build.store_metrics(ws.warehouse, "genre_classifier", trained.metrics)
    return trained.predictions


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of movies without votes; held-out and baseline errors are stored and logged."""
    ws = _ws(spark, data_dir)
    trained = learn.rating_model(ws.models().content_features)
    build.store_metrics(ws.warehouse, "rating_model", trained.metrics)
    return trained.predictions


# Builds against an earlier state ----------------------------------------------

DEFAULT_CUTOFF = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)


def similar_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs added or removed by the responses landed after the cutoff."""
    ws = _ws(spark, data_dir)
    before = ws.at_cutoff(DEFAULT_CUTOFF).models().similar_content
    return insights.pair_changes(before, ws.pairs())


def incremental_similar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored pairs up to date by ranking only the genres that changed.

    The first run starts the table with the pairs as built at the cutoff.
    """
    ws = _ws(spark, data_dir)
    if not refresh.is_started(ws.warehouse):
        old = ws.at_cutoff(DEFAULT_CUTOFF).models()
        refresh.start(ws.warehouse, old.similar_content, old.content_features)
    return refresh.refresh_by_genre(ws.warehouse, ws.models().content_features)
