"""Incremental refresh of the similar-movie table by genre.

A movie's pairs depend only on the content-feature rows of its genre (all
rows of one id share a genre, since the genre comes from the id's
enrichment). When new responses land, only genres whose feature rows changed
as a multiset need new pairs.

The table is kept as versions: every pair row carries the version that wrote it,
and a small table lists the genres of each version. A genre's pairs are those of
its latest version. Refreshing adds rows for the changed genres and leaves all
other files alone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.similarity import DEFAULT_K, same_group_top_k
from reelrank.schemas import SIMILAR_CONTENT
from reelrank.sources.warehouse import Warehouse

PAIRS = ("analytics", "similar_by_genre")
GENRES = ("analytics", "similar_genre_versions")
FEATURES = ("analytics", "similar_features")
RANKING_COLUMNS = ["movie_id", "title", "primary_genre", "release_year", "vote_average", "popularity"]


def changed_groups(old: DataFrame, new: DataFrame, group: str = "primary_genre") -> DataFrame:
    """Groups whose rows differ between two feature tables, counted as multisets.

    Only the columns the ranking reads are compared. Rows are counted per
    (row values) in both tables by one grouped aggregate; a group changed when
    any of its row counts differs.
    """
    cols = [c for c in RANKING_COLUMNS if c != group]
    tagged = old.select(group, *cols, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(group, *cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counts = tagged.groupBy(group, *[F.col(c) for c in cols]).agg(F.sum("_old").alias("o"), F.sum("_new").alias("n"))
    return counts.where(F.col("o") != F.col("n")).select(group).distinct()


def start(warehouse: Warehouse, pairs: DataFrame, features: DataFrame) -> None:
    """Begin the versioned table with ``pairs``, which were built from ``features``."""
    version = F.lit(0).cast("long").alias("version")
    warehouse.replace(features.select(*RANKING_COLUMNS), *FEATURES)
    warehouse.replace(pairs.select("*", version), *PAIRS)
    warehouse.replace(features.select("primary_genre").distinct().select("*", version), *GENRES)


def is_started(warehouse: Warehouse) -> bool:
    return warehouse.exists(*GENRES)


def refresh_by_genre(warehouse: Warehouse, features: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Bring the started table up to ``features``, ranking only the genres that changed.

    A genre's new pairs count once the genre is listed, so a run stopped earlier
    changes nothing and the next one does its work again. A changed genre without
    pairs is listed too, which ends its earlier pairs.
    """
    changed = changed_groups(warehouse.read(*FEATURES), features).checkpoint()
    if not changed.isEmpty():
        version = F.lit(time.time_ns()).alias("version")
        warehouse.append(same_group_top_k(features, k=k, groups=changed).select("*", version), *PAIRS)
        warehouse.append(changed.select("*", version), *GENRES)
        warehouse.replace(features.select(*RANKING_COLUMNS), *FEATURES)
    return current_pairs(warehouse)


def current_pairs(warehouse: Warehouse) -> DataFrame:
    """Each genre's pairs of its latest version."""
    latest = warehouse.read(*GENRES).groupBy("primary_genre").agg(F.max("version").alias("version"))
    return warehouse.read(*PAIRS).join(latest, ["primary_genre", "version"], "left_semi").select(*SIMILAR_CONTENT.fieldNames())
