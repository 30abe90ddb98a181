"""Flattening metadata-service response bodies.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``, which
yields NULL for text that is not JSON, and fields are read with
``try_variant_get``: a missing key or JSON null gives NULL, numeric text such
as ``"126"`` converts, and values that do not convert give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.parsing import to_date_iso

# Top-level body keys read into the raw enrichment table, with their column
# names and Spark types.
PAYLOAD_FIELDS = (
    ("title", "title", "string"),
    ("runtime", "runtime", "bigint"),
    ("status", "status", "string"),
    ("popularity", "popularity", "double"),
    ("vote_average", "vote_average", "double"),
    ("vote_count", "vote_count", "bigint"),
    ("original_language", "original_lang", "string"),
)


def parse_body(body: Column) -> Column:
    """The body as VARIANT, NULL when it is not exactly one valid JSON value.

    The parser stops after the first value. So the body is read as the first
    element of a list whose second is a hash of the body: the hash comes back
    only if nothing else stands behind the value.
    """
    mark = F.xxhash64(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(listed, "$[1]", "bigint") == mark
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def whole_number(parsed: Column, path: str) -> Column:
    """The number at ``path``, NULL when absent or not numeric; true and false are not numbers."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.when(kind != "BOOLEAN", F.try_variant_get(parsed, path, "bigint"))


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when the body parsed and its top-level value is an object."""
    return parsed.isNotNull() & body.rlike(r"^\s*\{")


def body_field(parsed: Column, key: str, spark_type: str) -> Column:
    return F.try_variant_get(parsed, f"$.{key}", spark_type)


def genres_text(parsed: Column) -> Column:
    """The genres value as compact JSON text; the text ``null`` when missing or null."""
    return F.coalesce(F.to_json(F.try_variant_get(parsed, "$.genres", "variant")), F.lit("null"))


def flattened_columns(parsed: Column) -> list[Column]:
    """The typed enrichment columns, in table order, read from a parsed body."""
    cols = {alias: body_field(parsed, key, t).alias(alias) for key, alias, t in PAYLOAD_FIELDS}
    release = to_date_iso(body_field(parsed, "release_date", "string")).alias("release_date")
    return [
        cols["title"],
        cols["runtime"],
        cols["status"],
        cols["popularity"],
        cols["vote_average"],
        cols["vote_count"],
        release,
        cols["original_lang"],
        genres_text(parsed).alias("genres"),
    ]


def body_id(parsed: Column) -> Column:
    """The body's own top-level id as a whole number, NULL when absent or not numeric."""
    return whole_number(parsed, "$.id")


def outcome_label(status_code: Column, error: Column) -> Column:
    """How a request ended: the HTTP status as text, else the error class, else 'unknown'."""
    return F.coalesce(status_code.cast("string"), error, F.lit("unknown"))
