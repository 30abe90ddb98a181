"""Field lengths, number forms and response bodies at the edges of what the parsers accept."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reelrank.functions import csv_fields, parsing, payload
from reelrank.sources.export_files import read_export_files


def test_fields_of_any_length(spark):
    plain, doubled = "x" * 100_000, '"' + '""' * 100_000 + '"'
    rows = spark.createDataFrame([(f'1,{plain},{doubled},"a,b",\u0001\u0002m',)], "text string")
    values = rows.select(csv_fields.field_values(F.col("text")).alias("v")).first()["v"]
    assert values == ["1", plain, '"' * 100_000, "a,b", "\u0001\u0002m"]


def test_files_with_long_records(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,title\n1," + "y" * 100_000 + '\n2,"a\nb"\n')
    records = read_export_files(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [r["text"] for r in records] == ["id,title", "1," + "y" * 100_000, '2,"a\nb"']


def test_numbers_and_dates_end_with_the_text(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "t string")
    t = F.col("t")
    assert [tuple(r) for r in rows.select(parsing.to_long_strict(t), parsing.to_double_strict(t)).collect()] == [(None, None), (12, 12.0)]
    date = spark.createDataFrame([("2020-01-02\n",)], "t string").select(parsing.to_date_strict(t)).first()[0]
    assert date is None


def test_bodies_are_one_json_value(spark):
    # Bodies made up for this test.
    bodies = ['{"id": 5}', '{"id": 5} junk', '{"id": 5}, {"id": 6}', '{"id": true}', '{"id": "x"}', "{}", None, '{"id": 5}] junk', '{"id": 4, "id": 5}', '{"id": 5},', " {} \n"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    parsed = payload.parse_body(F.col("body"))
    found = rows.select(payload.is_json_object(F.col("body"), parsed).alias("ok"), payload.body_id(parsed).alias("id")).collect()
    assert [bool(r["ok"]) for r in found] == [True, False, False, True, True, True, False, False, True, False, True]
    assert [r["id"] for r in found] == [5, None, None, None, None, None, None, None, 5, None, None]


def test_many_tasks_share_one_file(spark, tmp_path):
    # Made-up records with line breaks and stray quotes, cut into splits far shorter than some records.
    rng = random.Random(8)
    pieces = ["a", "b,", '"x\ny"', '"', "\n", "\r\n", '""', "é", "z" * 40]
    files = {f"f{i}.csv": "".join(rng.choice(pieces) for _ in range(n)) for i, n in enumerate([400, 90, 1, 0])}
    want = Counter()
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
        records, quoted = [""], False
        for c in body:
            quoted ^= c == '"'
            records[-1] += c
            if c == "\n" and not quoted:
                records[-1] = records[-1][:-1]
                records.append("")
        want.update((name, i + 1, r.removesuffix("\n").removesuffix("\r")) for i, r in enumerate(records if records[-1] else records[:-1]))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "64")
        found = read_export_files(spark, str(tmp_path))
        assert Counter(tuple(r) for r in found.collect()) == want
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
