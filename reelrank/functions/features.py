"""Content features of a movie: primary genre and runtime bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_GENRE = "Unknown"
# Runtime bucket bounds in minutes: below SHORT_BELOW is short, up to
# MEDIUM_UP_TO inclusive is medium, above is long.
SHORT_BELOW = 80
MEDIUM_UP_TO = 120


def first_genre_name(genres: Column) -> Column:
    """Name of the first listed genre when it is a JSON string, else NULL.

    ``genres`` is VARIANT. Only an array whose first element is an object with
    a string under the exact key ``name`` gives a value.
    """
    name = F.try_variant_get(genres, "$[0].name", "variant")
    return F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string"))


def primary_genre(genres: Column, default: str = UNKNOWN_GENRE) -> Column:
    return F.coalesce(first_genre_name(genres), F.lit(default))


def runtime_bucket(runtime: Column, short_below: int = SHORT_BELOW, medium_up_to: int = MEDIUM_UP_TO) -> Column:
    return (
        F.when(runtime.isNull(), F.lit("unknown"))
        .when(runtime < short_below, F.lit("short"))
        .when(runtime.between(short_below, medium_up_to), F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def genre_shape(genres: Column) -> Column:
    """Why a genres value yields no primary genre; NULL when it yields one."""
    kind = F.schema_of_variant(genres)
    return (
        F.when(genres.isNull(), F.lit("no_enrichment"))
        .when(kind == "VOID", F.lit("genres_null"))
        .when(~kind.startswith("ARRAY"), F.lit("not_array"))
        .when(F.try_variant_get(genres, "$[0]", "variant").isNull(), F.lit("genres_empty"))
        .when(first_genre_name(genres).isNull(), F.lit("no_name"))
    )
