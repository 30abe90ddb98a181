"""Batch jobs: catalog load, enrichment, model rebuild and checks.

Each job reads its inputs, writes its tables to a ``Warehouse`` and returns
what it wrote, read back from storage. Writing a table replaces it as a whole
(a new snapshot), so a rerun on the same inputs leaves the same tables and a
run stopped partway can simply be started again.

Namespaces: ``raw`` (typed landing tables), ``quarantine`` (rejected
records), ``staging``, ``analytics`` (dimension, features, pairs) and
``test_results`` (failing rows of each check).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import enrichment_audit, history, quality
from reelrank.plans import models
from reelrank.schemas import RAW_ENRICHED, RAW_MOVIES, RESPONSES
from reelrank.sources import catalog, export_files, fetch, responses
from reelrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ENRICHMENT_INGEST_SQL = models.ENRICHMENT_INGEST_SQL


@dataclass
class CatalogLoad:
    movies: DataFrame
    rejects: DataFrame
    movie_count: int


def load_catalog(warehouse: Warehouse, records: DataFrame) -> CatalogLoad:
    """Parse the export, replace raw.movies in full and quarantine rejected records.

    The parse is stored once and both outputs are read from it, so the two
    never disagree about which records loaded.
    """
    warehouse.create_if_missing("raw", "movies", RAW_MOVIES)
    # A large export arrives as many file splits and parses where it is read;
    # only an input with fewer splits than the cluster has cores is spread first.
    cores = warehouse.spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        records = records.repartition(cores)
    parsed = warehouse.replace(catalog.parse_records(records), "staging", "catalog_parsed")
    movies = warehouse.replace(catalog.loaded_movies(parsed), "raw", "movies")
    rejects = warehouse.replace(catalog.rejected_records(parsed), "quarantine", "catalog_rejects")
    movie_count = catalog.row_count(movies).first()["movie_count"]
    log.info("catalog load: movie_count=%d", movie_count)
    return CatalogLoad(movies, rejects, movie_count)


def land_outcomes(warehouse: Warehouse, movies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Store each requested id's latest outcome once, before anything reads its body.

    ``outcomes`` has the landing-table columns (recorded or freshly fetched).
    Only ids requested by the catalog load are kept; per id the response with
    the latest fetched_at (ties: larger response_id) is its outcome.
    """
    requested = catalog.requested_ids(movies)
    latest = responses.newest_per_movie(
        outcomes.select("movie_id", "fetched_at", "response_id", "status_code", "error", "body"),
        ["fetched_at", "response_id", "status_code", "error", "body"],
    )
    return warehouse.replace(latest.join(requested, "movie_id", "left_semi"), "raw", "enrichment_outcomes")


def enrich(warehouse: Warehouse, movies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Replace raw.enriched with the flattened successful outcomes of the catalog ids.

    Failed requests, non-200 statuses and bodies that are not JSON objects are
    skipped without failing the job.
    """
    warehouse.create_if_missing("raw", "enriched", RAW_ENRICHED)
    landed = land_outcomes(warehouse, movies, outcomes)
    return warehouse.replace(responses.flatten_enriched(responses.successes(landed)), "raw", "enriched")


@dataclass
class ModelTables:
    stg_movies: DataFrame
    stg_enriched: DataFrame
    dim_movie: DataFrame
    content_features: DataFrame
    similar_content: DataFrame


def build_models(warehouse: Warehouse, raw_movies: DataFrame, raw_enriched: DataFrame, k: int = 10) -> ModelTables:
    """Rebuild the five models in dependency order, storing each as a table."""
    stg_movies = warehouse.replace(models.stage_movies(raw_movies), "staging", "stg_movies")
    stg_enriched = warehouse.replace(models.stage_enriched(raw_enriched), "staging", "stg_enriched")
    dim = warehouse.replace(models.dim_movie(stg_movies, stg_enriched), "analytics", "dim_movie")
    features = warehouse.replace(models.content_features(dim), "analytics", "content_features")
    pairs = warehouse.replace(models.similar_content(features, k=k), "analytics", "similar_content")
    return ModelTables(stg_movies, stg_enriched, dim, features, pairs)


def run_checks(warehouse: Warehouse, tables: ModelTables) -> DataFrame:
    """Store every check's failing rows (even when empty) and return the summary."""
    failures = quality.check_failures(tables.dim_movie, tables.content_features, tables.similar_content)
    stored = {name: warehouse.replace(df, "test_results", name) for name, df in failures.items()}
    return warehouse.replace(quality.check_summary(stored), "test_results", "summary")


def transform(warehouse: Warehouse, raw_movies: DataFrame, raw_enriched: DataFrame, k: int = 10):
    """Rebuild all models, then run the checks; failing checks withhold nothing."""
    tables = build_models(warehouse, raw_movies, raw_enriched, k=k)
    return tables, run_checks(warehouse, tables)


def daily_refresh(warehouse: Warehouse, records: DataFrame, outcomes: DataFrame, k: int = 10):
    """Load the catalog, enrich it, rebuild models and checks; return (tables, summary)."""
    load = load_catalog(warehouse, records)
    enriched = enrich(warehouse, load.movies, outcomes)
    return transform(warehouse, load.movies, enriched, k=k)


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def model_tables(warehouse: Warehouse) -> ModelTables:
    return ModelTables(
        warehouse.read("staging", "stg_movies"),
        warehouse.read("staging", "stg_enriched"),
        warehouse.read("analytics", "dim_movie"),
        warehouse.read("analytics", "content_features"),
        warehouse.read("analytics", "similar_content"),
    )


def upsert_enrichment(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Merge the newest success per movie into analytics.enrichment_current.

    New ids are inserted and rows whose chosen response is newer are
    replaced; failures and late rows never overwrite newer data, and a rerun
    over the same responses leaves the table unchanged.
    """
    existing = warehouse.read("analytics", "enrichment_current") if warehouse.exists("analytics", "enrichment_current") else None
    merged = history.merge_newest(existing, responses.current_enrichment(outcomes))
    return warehouse.replace(merged, "analytics", "enrichment_current")


def update_history(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Merge newly landed successes into analytics.enrichment_history.

    Flattened successes seen so far are kept in analytics.response_log. Only
    movies with responses not yet in the log get their versions recomputed;
    the other movies' version rows are carried over unchanged.
    """
    flat = responses.flatten_history(outcomes)
    if not (warehouse.exists("analytics", "response_log") and warehouse.exists("analytics", "enrichment_history")):
        log = warehouse.replace(flat, "analytics", "response_log")
        return warehouse.replace(history.versioned_history(log), "analytics", "enrichment_history")
    log = warehouse.read("analytics", "response_log")
    fresh = flat.join(log.select("response_id"), "response_id", "left_anti").checkpoint()
    if fresh.isEmpty():
        return warehouse.read("analytics", "enrichment_history")
    touched = fresh.select("movie_id").distinct()
    kept = warehouse.read("analytics", "enrichment_history").join(touched, "movie_id", "left_anti")
    redone = history.versioned_history(log.unionByName(fresh).join(touched, "movie_id", "left_semi"))
    merged = warehouse.replace(kept.unionByName(redone), "analytics", "enrichment_history")
    # Logged last: a run stopped before this point finds the same fresh responses again.
    warehouse.append(fresh, "analytics", "response_log")
    return merged


def store_metrics(warehouse: Warehouse, model: str, metrics: dict[str, float]) -> DataFrame:
    """Keep a model's evaluation numbers as a one-row-per-metric table and log them."""
    log.info("%s metrics: %s", model, metrics)
    rows = [(model, name, float(value)) for name, value in metrics.items()]
    df = warehouse.spark.createDataFrame(rows, "model string, metric string, value double")
    return warehouse.replace(df, "analytics", f"{model}_metrics")


def resume_enrichment_run(
    warehouse: Warehouse,
    movies: DataFrame,
    landed: DataFrame,
    fetcher,
    run_date,
    partitions: int,
    max_rps: float = fetch.DEFAULT_MAX_RPS,
    slices: int = 16,
    context: DataFrame | None = None,
) -> DataFrame:
    """Start or finish a run: fetch only ids the run has not requested, append their outcomes.

    ``landed`` is the landing table so far. The new outcomes are appended to
    raw.fetched_responses under ``run_date``; ids already requested in that
    run, whatever their outcome, are not requested again. The ids are fetched in
    ``slices`` parts, each stored when it is done, so a stopped run loses one part
    at most. ``context`` holds one row per movie_id; the fetcher gets its other
    columns by name.
    """
    todo = enrichment_audit.enrichment_restart(landed, movies, run_date)
    todo = (todo if context is None else todo.join(context, "movie_id", "left")).checkpoint()
    extra = tuple(c for c in todo.columns if c != "movie_id")
    for part in range(slices):
        keys = todo.where(F.pmod(F.xxhash64("movie_id"), F.lit(slices)) == part)
        outcomes = fetch.fetch_by_key(keys, fetcher, partitions=partitions, max_rps=max_rps, context_columns=extra)
        warehouse.append(fetch.with_request_ids(outcomes, run_date), "raw", "fetched_responses")
    return warehouse.read("raw", "fetched_responses")


def live_enrichment(
    warehouse: Warehouse,
    movies: DataFrame,
    fetcher,
    run_date,
    partitions: int,
    max_rps: float = fetch.DEFAULT_MAX_RPS,
    slices: int = 16,
    context: DataFrame | None = None,
) -> DataFrame:
    """Request the metadata of every catalog id and replace raw.enriched with what came back.

    Each id is requested once in the run of ``run_date``. Calling this again after a
    stop requests only the ids that are left and ends with the same table.
    """
    landed = warehouse.create_if_missing("raw", "fetched_responses", RESPONSES)
    outcomes = resume_enrichment_run(warehouse, movies, landed, fetcher, run_date, partitions, max_rps, slices, context)
    return enrich(warehouse, movies, outcomes)


def refresh_from_export(
    warehouse: Warehouse,
    export_path: str,
    fetcher,
    run_date,
    partitions: int,
    max_rps: float = fetch.DEFAULT_MAX_RPS,
    slices: int = 16,
    k: int = 10,
    context: DataFrame | None = None,
):
    """From CSV export files to recommendations, requesting the metadata live.

    Loads the files, fetches every id that the run of ``run_date`` has not
    requested yet, and rebuilds models and checks; returns (tables, summary).
    Calling it again after a stop goes on where the requests ended.
    """
    records = warehouse.replace(export_files.read_export_files(warehouse.spark, export_path), "staging", "export_records")
    movies = load_catalog(warehouse, records).movies
    enriched = live_enrichment(warehouse, movies, fetcher, run_date, partitions, max_rps, slices, context)
    return transform(warehouse, movies, enriched, k=k)
