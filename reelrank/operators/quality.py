"""Data-quality checks. A check returns its failing rows and passes when there are none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.models import FEATURES_CTE, SIMILAR_CONTENT_CTE

# Reference SQL (DuckDB) over the landing tables.
NOT_NULL_FAILURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + """
SELECT 'movie_id' AS check_column, movie_id, title, original_title, release_year FROM dim WHERE movie_id IS NULL
UNION ALL
SELECT 'title' AS check_column, movie_id, title, original_title, release_year FROM dim WHERE title IS NULL
"""
)
UNIQUE_FAILURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + """
SELECT movie_id, count(*) AS n_records FROM dim WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
"""
)
RELATIONSHIP_FAILURES_SQL = (
    "WITH"
    + SIMILAR_CONTENT_CTE
    + """,
dim_keys AS (SELECT DISTINCT movie_id FROM dim WHERE movie_id IS NOT NULL)
SELECT 'movie_id' AS column_name, movie_id AS missing_id, count(*) AS n_pairs
FROM pairs WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM dim_keys) GROUP BY movie_id
UNION ALL
SELECT 'similar_movie_id' AS column_name, similar_movie_id AS missing_id, count(*) AS n_pairs
FROM pairs WHERE similar_movie_id IS NOT NULL AND similar_movie_id NOT IN (SELECT movie_id FROM dim_keys)
GROUP BY similar_movie_id
"""
)

GENRE_NOT_NULL_SQL = (
    "WITH"
    + FEATURES_CTE
    + "SELECT count(*) AS rows_checked, count(*) FILTER (WHERE primary_genre IS NULL) AS failures FROM features"
)


def not_null_failures(dim: DataFrame, columns=("movie_id", "title")) -> DataFrame:
    """One row per dimension row and checked column that is NULL."""
    parts = [
        dim.where(F.col(c).isNull()).select(
            F.lit(c).alias("check_column"), "movie_id", "title", "original_title", "release_year"
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def unique_failures(dim: DataFrame, column: str = "movie_id") -> DataFrame:
    """Non-NULL values that occur in more than one row, with ``n_records``."""
    return (
        dim.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def genre_not_null(features: DataFrame) -> DataFrame:
    """One row: rows checked and rows with a NULL primary genre."""
    return features.agg(
        F.count("*").alias("rows_checked"), F.count_if(F.col("primary_genre").isNull()).alias("failures")
    )


def relationship_failures(pairs: DataFrame, dim: DataFrame, columns=("movie_id", "similar_movie_id")) -> DataFrame:
    """Pair ends whose non-NULL id has no dimension row, with the number of pairs concerned."""
    keys = dim.select(F.col("movie_id").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parts = []
    for c in columns:
        ends = pairs.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("missing_id")).agg(
            F.count("*").alias("n_pairs")
        )
        missing = ends.join(keys, ends["missing_id"] == keys["_key"], "left_anti")
        parts.append(missing.select(F.lit(c).alias("column_name"), "missing_id", "n_pairs"))
    return reduce(DataFrame.unionByName, parts)


def check_failures(dim: DataFrame, features: DataFrame, pairs: DataFrame) -> dict[str, DataFrame]:
    """Failing rows of every check, by check name."""
    nn = not_null_failures(dim)
    rel = relationship_failures(pairs, dim)
    return {
        "not_null_dim_movie_movie_id": nn.where(F.col("check_column") == "movie_id").drop("check_column"),
        "not_null_dim_movie_title": nn.where(F.col("check_column") == "title").drop("check_column"),
        "unique_dim_movie_movie_id": unique_failures(dim),
        "not_null_content_features_primary_genre": features.where(F.col("primary_genre").isNull()),
        "relationships_similar_content_movie_id": pairs.join(
            rel.where(F.col("column_name") == "movie_id").select(F.col("missing_id").alias("movie_id")), "movie_id", "left_semi"
        ),
        "relationships_similar_content_similar_movie_id": pairs.join(
            rel.where(F.col("column_name") == "similar_movie_id").select(
                F.col("missing_id").alias("similar_movie_id")
            ),
            "similar_movie_id",
            "left_semi",
        ),
    }


def check_summary(failures: dict[str, DataFrame]) -> DataFrame:
    """One row per check: check_name, failures (row count), passed."""
    parts = [
        df.agg(F.count("*").alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in failures.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)
