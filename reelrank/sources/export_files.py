"""Reading catalog CSV export files into one row per record.

Files are read line by line in splits, so many tasks share one large file. A
line break inside double quotes belongs to its record, and whether a line starts
inside quotes depends on every quote before it in the file. Each task counts
the quotes and lines of its own split; a pass over these few totals then tells
how every split begins. Only the lines of records that span several are
brought together.

The result has the landing-table shape, ``file_name``, ``record_no`` (from 1,
the header included) and ``text`` (without the line break), so the catalog load
treats files and recorded exports alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = ["_path", "_split"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines with their file, split and place in the split, and whether their number of quotes is odd."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("text"),
        (quotes % 2).alias("_odd"),
    )


def _starts(outside: Column) -> Column:
    return F.when(outside, 1).otherwise(0)


def _records_before(lines: DataFrame) -> DataFrame:
    """Per split: whether it begins inside quotes, and how many records start before it in its file."""
    # Lines that start a record, for a split that begins outside quotes and for one that begins inside.
    totals = lines.groupBy(*SPLIT).agg(
        (F.sum("_odd") % 2).alias("_odd"), F.sum(_starts(F.col("_inside") == 0)).alias("_plain"), F.sum(_starts(F.col("_inside") == 1)).alias("_quoted")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    known = totals.withColumn("_begins", F.coalesce(F.sum("_odd").over(earlier), F.lit(0)) % 2)
    started = F.when(F.col("_begins") == 0, F.col("_plain")).otherwise(F.col("_quoted"))
    return known.withColumn("_started", started).select(
        *SPLIT, "_begins", F.coalesce(F.sum("_started").over(earlier), F.lit(0)).alias("_before")
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of every CSV file under ``path`` (a file, folder or glob).

    A quote that is never closed makes the rest of its file one record.
    """
    order = Window.partitionBy(*SPLIT).orderBy("_at")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    lines = _lines(spark, path).withColumn("_inside", F.coalesce(F.sum("_odd").over(earlier), F.lit(0)) % 2)
    placed = lines.join(_records_before(lines), SPLIT)
    starts = F.col("_inside") == F.col("_begins")
    placed = placed.withColumn("_starts", starts).withColumn("record_no", F.col("_before") + F.sum(_starts(starts)).over(order))

    one_line = F.col("_starts") & (F.col("_odd") == 0)
    parts = F.sort_array(F.collect_list(F.struct("_split", "_at", "text")))
    joined = placed.where(~one_line).groupBy("_path", "file_name", "record_no").agg(parts.alias("_parts"))
    joined = joined.select("file_name", "record_no", F.array_join("_parts.text", "\n").alias("text"))
    records = placed.where(one_line).select("file_name", "record_no", "text").unionByName(joined)
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
