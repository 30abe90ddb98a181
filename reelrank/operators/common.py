"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table we broadcast to every executor without further thought.
DEFAULT_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``.

    Strings count with their length, array elements and columns with 16 bytes each.
    Measuring runs a job, so pass a DataFrame that is already stored or
    checkpointed. Above the limit the join shuffles both sides and adaptive
    execution splits skewed partitions.
    """
    sizes = []
    for name, kind in df.dtypes:
        if kind.startswith("array"):
            sizes.append(F.size(name) * 16)
        if kind in ("string", "array<string>"):
            sizes.append(F.octet_length(name if kind == "string" else F.array_join(name, "")))
    texts = [F.coalesce(size, F.lit(0)) for size in sizes]
    row_bytes = sum(texts, F.lit(16 * len(df.columns))).cast("long")
    return F.broadcast(df) if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes else df
