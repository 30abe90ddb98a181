"""Table schemas, in column order."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BOOLEAN": BooleanType(),
    "VARIANT": VariantType(),
}


def schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` with simple types."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)

RAW_MOVIES = schema(
    "id BIGINT, original_language STRING, original_title STRING, overview STRING, "
    "popularity DOUBLE, release_date DATE, title STRING, vote_average DOUBLE, vote_count BIGINT"
)
# The catalog export's header, which is also the raw movie table's column order.
CATALOG_COLUMNS = tuple(f.name for f in RAW_MOVIES.fields)

REJECTS = schema("file_name STRING, record_no BIGINT, text STRING")

RESPONSES = schema(
    "response_id BIGINT, run_date DATE, movie_id BIGINT, attempt INT, fetched_at TIMESTAMP, "
    "landed_at TIMESTAMP, status_code INT, error STRING, elapsed_ms INT, body STRING"
)

RAW_ENRICHED = schema(
    "id BIGINT, title STRING, runtime BIGINT, status STRING, popularity DOUBLE, "
    "vote_average DOUBLE, vote_count BIGINT, release_date DATE, original_lang STRING, "
    "genres STRING, raw_payload STRING"
)

ENRICHED_CURRENT = schema(
    "id BIGINT, title STRING, runtime BIGINT, status STRING, popularity DOUBLE, "
    "vote_average DOUBLE, vote_count BIGINT, release_date DATE, original_lang STRING, "
    "genres STRING, raw_payload STRING, fetched_at TIMESTAMP, response_id BIGINT"
)

SIMILAR_CONTENT = schema(
    "movie_id BIGINT, movie_title STRING, similar_movie_id BIGINT, similar_movie_title STRING, "
    "primary_genre STRING, year_diff INT, vote_average DOUBLE, popularity DOUBLE"
)

LOOKUP_REQUESTS = schema(
    "request_id BIGINT, requested_at TIMESTAMP, movie_id BIGINT, title_query STRING, "
    "genre_filter STRING, channel STRING, session_key STRING"
)

CATALOG_RECORDS = schema("file_name STRING, record_no BIGINT, text STRING")
