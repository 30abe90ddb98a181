"""Loading the staged catalog CSV export.

The export arrives as one row per CSV record: ``file_name``, ``record_no``
(position in the file, from 1) and ``text`` (the record without its line
break, quoted line breaks included). Record 1 of each file is the header.

A data record loads when it has exactly nine fields and every non-NULL typed
field converts (see ``reelrank.functions.parsing``); otherwise the whole
record is rejected and kept, as stored, for the quarantine. Parsing is a
narrow per-record projection, so it runs where the records are read, with no
shuffle, however many files the export has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.csv_fields import field_values
from reelrank.functions.parsing import converts, to_date_strict, to_double_strict, to_long_strict
from reelrank.schemas import CATALOG_COLUMNS

HEADER_RECORD_NO = 1

# Reference SQL (DuckDB) over the landing table ``catalog_records``: every data
# record with its unquoted fields, typed columns and whether it loads.
PARSED_CATALOG_CTE = r"""
split AS (
    SELECT file_name, record_no, text,
           regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*(?:"|\z))*)', 1) AS raw
    FROM catalog_records
    WHERE record_no > 1
),
fields AS (
    SELECT file_name, record_no, text, len(raw) AS n,
           list_transform(raw, lambda f: CASE WHEN len(f) >= 2 AND regexp_full_match(f, '"[\s\S]*"')
                                              THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS unq
    FROM split
),
vals AS (
    SELECT file_name, record_no, text, n,
           list_transform(unq, lambda f: CASE WHEN f IN ('', 'NULL', 'null') THEN NULL ELSE f END) AS v
    FROM fields
),
typed AS (
    SELECT file_name, record_no, text, n, v,
           CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(v[5], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[5] AS DOUBLE) END AS popularity,
           CASE
               WHEN regexp_full_match(v[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(v[6], 4) <> '0000'
                   THEN CAST(TRY_STRPTIME(v[6], '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(v[6], '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND right(v[6], 4) <> '0000'
                   THEN CAST(TRY_STRPTIME(v[6], '%m/%d/%Y') AS DATE)
               WHEN regexp_full_match(v[6], '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') AND right(v[6], 4) <> '0000'
                   THEN CAST(TRY_STRPTIME(v[6], '%d-%b-%Y') AS DATE)
           END AS release_date,
           CASE WHEN regexp_full_match(v[8], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[8] AS DOUBLE) END AS vote_average,
           CASE WHEN regexp_full_match(v[9], '[+-]?[0-9]+') THEN TRY_CAST(v[9] AS BIGINT) END AS vote_count
    FROM vals
),
parsed AS (
    SELECT *,
           n = 9
           AND (v[1] IS NULL OR id IS NOT NULL)
           AND (v[5] IS NULL OR popularity IS NOT NULL)
           AND (v[6] IS NULL OR release_date IS NOT NULL)
           AND (v[8] IS NULL OR vote_average IS NOT NULL)
           AND (v[9] IS NULL OR vote_count IS NOT NULL) AS loaded
    FROM typed
)
"""

LOADED_ROWS_SELECT = """
SELECT id, v[2] AS original_language, v[3] AS original_title, v[4] AS overview, popularity,
       release_date, v[7] AS title, vote_average, vote_count
FROM parsed
WHERE loaded
"""

CATALOG_INGEST_SQL = "WITH" + PARSED_CATALOG_CTE + LOADED_ROWS_SELECT

CATALOG_REJECTS_SQL = "WITH" + PARSED_CATALOG_CTE + "SELECT file_name, record_no, text FROM parsed WHERE NOT loaded"

LOAD_REPORT_SQL = (
    "WITH"
    + PARSED_CATALOG_CTE
    + """
SELECT file_name, count(*) AS records, count(*) FILTER (WHERE loaded) AS loaded,
       count(*) FILTER (WHERE NOT loaded) AS rejected
FROM parsed
GROUP BY file_name
"""
)

LOAD_ROW_COUNT_SQL = "WITH" + PARSED_CATALOG_CTE + "SELECT count(*) AS movie_count FROM parsed WHERE loaded"

CATALOG_COLUMN_PROFILE_SQL = (
    "WITH"
    + PARSED_CATALOG_CTE
    + ", movies AS ("
    + LOADED_ROWS_SELECT
    + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
        f"count(DISTINCT {c}) AS distinct_values FROM movies"
        for c in CATALOG_COLUMNS
    )
)

REPEATED_RECORDS_SQL = """
SELECT text, count(*) AS copies, count(DISTINCT file_name) AS files
FROM catalog_records
WHERE record_no > 1
GROUP BY text
HAVING count(*) > 1
"""

_CONVERTERS = {
    "id": to_long_strict,
    "popularity": to_double_strict,
    "release_date": to_date_strict,
    "vote_average": to_double_strict,
    "vote_count": to_long_strict,
}


def parse_records(records: DataFrame) -> DataFrame:
    """Every data record with its typed fields and a ``loaded`` flag.

    Columns: file_name, record_no, text, the nine raw-table columns (NULL when
    the record is rejected) and ``loaded``.
    """
    data = records.where(F.col("record_no") > HEADER_RECORD_NO)
    with_fields = data.select("file_name", "record_no", "text", field_values(F.col("text")).alias("_f"))
    raw = {name: F.get(F.col("_f"), i) for i, name in enumerate(CATALOG_COLUMNS)}
    typed: dict[str, Column] = {
        name: _CONVERTERS[name](raw[name]) if name in _CONVERTERS else raw[name] for name in CATALOG_COLUMNS
    }
    ok = F.size("_f") == len(CATALOG_COLUMNS)
    for name in _CONVERTERS:
        ok = ok & converts(raw[name], typed[name])
    return with_fields.select(
        "file_name",
        "record_no",
        "text",
        *[F.when(ok, typed[name]).alias(name) for name in CATALOG_COLUMNS],
        ok.alias("loaded"),
    )


def loaded_movies(parsed: DataFrame) -> DataFrame:
    """Rows of the typed raw movie table, in header column order."""
    return parsed.where("loaded").select(*CATALOG_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records the load rejects, exactly as stored."""
    return parsed.where(~F.col("loaded")).select("file_name", "record_no", "text")


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file: data records, loaded records and rejected records."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("loaded")).alias("loaded"),
        F.count_if(~F.col("loaded")).alias("rejected"),
    )


def row_count(movies: DataFrame) -> DataFrame:
    """One row, ``movie_count``: the number of loaded rows. Asserts nothing."""
    return movies.agg(F.count("*").alias("movie_count"))


def requested_ids(movies: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog ids, as ``movie_id``; never collected."""
    return movies.select(F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull()).distinct()


def repeated_records(records: DataFrame) -> DataFrame:
    """Data record texts occurring more than once, byte for byte, with copies and files."""
    return (
        records.where(F.col("record_no") > HEADER_RECORD_NO)
        .groupBy("text")
        .agg(F.count("*").alias("copies"), F.count_distinct("file_name").alias("files"))
        .where(F.col("copies") > 1)
    )


def column_profile(movies: DataFrame) -> DataFrame:
    """Per raw column: non-NULL values, NULLs and distinct non-NULL values.

    One pass: all counts are computed by a single aggregate, then unpivoted.
    Distinct counts are exact.
    """
    aggs = []
    for name in CATALOG_COLUMNS:
        aggs += [
            F.count(name).alias(f"{name}__non_null"),
            F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
            F.count_distinct(name).alias(f"{name}__distinct"),
        ]
    wide = movies.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__non_null").alias("non_null"),
                F.col(f"{name}__nulls").alias("nulls"),
                F.col(f"{name}__distinct").alias("distinct_values"),
            )
            for name in CATALOG_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))
