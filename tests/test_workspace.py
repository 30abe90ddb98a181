"""Jobs over a landing folder that keeps growing meet the tables of their earlier runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators import history
from reelrank.plans import jobs
from reelrank.plans.workspace import WAREHOUSE_SETTING, Workspace
from reelrank.sources import responses


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def landing(spark, data_root, tmp_path):
    """A landing folder without the latest responses, and a function that lands them."""
    folder = str(tmp_path / "landing")
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    spark.read.parquet(str(data_root / "odd" / "catalog_records.parquet")).write.parquet(f"{folder}/catalog_records.parquet")
    rows = spark.read.parquet(str(data_root / "odd" / "api_responses.parquet"))
    early = F.col("landed_at") <= F.lit("2026-11-15").cast("timestamp")
    rows.where(early).write.parquet(f"{folder}/api_responses.parquet")
    yield folder, lambda: rows.where(~early | early.isNull()).write.mode("append").parquet(f"{folder}/api_responses.parquet")
    spark.conf.unset(WAREHOUSE_SETTING)


def test_merges_update_the_tables_of_earlier_runs(spark, landing):
    folder, land_rest = landing
    jobs.enrichment_upsert(spark, folder)
    jobs.enriched_history(spark, folder)
    before = Workspace(spark, folder).warehouse
    assert before.exists("analytics", "enrichment_current") and before.exists("analytics", "response_log")
    land_rest()
    current, versions = jobs.enrichment_upsert(spark, folder), jobs.enriched_history(spark, folder)
    ws = Workspace(spark, folder)
    assert ws.warehouse.root == before.root
    assert _bag(current) == _bag(responses.current_enrichment(ws.responses))
    assert _bag(versions) == _bag(history.versioned_history(responses.flatten_history(ws.responses)))


def test_reports_notice_new_responses(spark, landing, tmp_path):
    folder, land_rest = landing
    old = jobs.content_features(spark, folder)
    assert jobs.content_features(spark, folder).inputFiles() == old.inputFiles()
    land_rest()
    new = jobs.content_features(spark, folder)
    assert new.inputFiles() != old.inputFiles()
    assert _bag(new) == _bag(Workspace(spark, folder, str(tmp_path / "fresh")).models().content_features)


def test_small_files_with_large_rows_are_not_broadcast(spark, tmp_path):
    # The repeated title compresses to almost nothing, but its rows take 40 MB in memory.
    ws = Workspace(spark, str(tmp_path), str(tmp_path / "warehouse"))
    titles = spark.range(100_000).select("id", F.repeat(F.lit("title "), 70).alias("title"))
    left, right = ws.warehouse.replace(titles, "raw", "left"), ws.warehouse.replace(titles, "raw", "right")
    joined = left.join(right.withColumnRenamed("title", "other"), "id").where("title <= other")
    assert joined.count() == 100_000
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
