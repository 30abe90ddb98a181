"""Reading export files, appending to tables and the strict date parse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.functions.parsing import to_date_or_fail
from reelrank.plans import build
from reelrank.sources.export_files import read_export_files

HEADER = "id,original_language,original_title,overview,popularity,release_date,title,vote_average,vote_count"


def test_export_files_round_trip(spark, tmp_path, data_root):
    records = build.read_landing(spark, str(data_root / "odd"), "catalog_records")
    rows = records.orderBy("file_name", "record_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    folder = tmp_path / "export"
    folder.mkdir()
    for name, recs in by_file.items():
        assert [r.record_no for r in recs] == list(range(1, len(recs) + 1))
        (folder / name).write_text("\n".join(r.text for r in recs) + "\n", encoding="utf-8")
    back = read_export_files(spark, str(folder))
    got = sorted((r.file_name, r.record_no, r.text) for r in back.collect())
    assert got == sorted((r.file_name, r.record_no, r.text) for r in rows)


def test_export_file_with_quoted_breaks_and_crlf(spark, tmp_path, warehouse):
    body = HEADER + '\r\n1,en,A,"two\nlines",1.0,2000-01-01,A,5.0,1\r\n2,en,B,x,1.0,2000-01-01,B,5.0,1'
    (tmp_path / "e.csv").write_bytes(body.encode("utf-8"))
    records = read_export_files(spark, str(tmp_path / "e.csv"))
    texts = [r.text for r in records.orderBy("record_no").collect()]
    assert texts == [HEADER, '1,en,A,"two\nlines",1.0,2000-01-01,A,5.0,1', "2,en,B,x,1.0,2000-01-01,B,5.0,1"]
    load = build.load_catalog(warehouse, records)
    assert sorted(r.overview for r in load.movies.collect()) == ["two\nlines", "x"]


def test_append_adds_rows(spark, warehouse):
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    warehouse.append(df, "raw", "landed", max_records_per_file=1)
    both = warehouse.append(df, "raw", "landed", max_records_per_file=1)
    assert sorted(r.id for r in both.collect()) == [1, 1, 2, 2]


def test_strict_date_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2001-02-03",), (None,)], "s string")
    assert [r.d for r in good.select(to_date_or_fail(F.col("s")).alias("d")).collect()] == [dt.date(2001, 2, 3), None]
    bad = spark.createDataFrame([("2001-02-30",)], "s string")
    with pytest.raises(Exception):
        bad.select(to_date_or_fail(F.col("s"))).collect()
