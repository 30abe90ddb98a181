"""Tables shared by the text operators: reading documents, storing steps, ranking rows."""

from __future__ import annotations

import gc
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    Later steps then start from the stored rows, also after an executor is
    lost, and values such as row ids stay what they were when written. Spark
    deletes shuffle files when the driver collects the plans that made them, so
    a collection after each step keeps those of finished steps from piling up.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/text-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    gc.collect()
    spark._jvm.System.gc()
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned and that nothing will read again."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside higher-order functions Spark evaluates a referenced expression again
    for each element; binding it to a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def running_total(
    df: DataFrame, group: list[str], order: str, value: Column, cells: int, total: str
) -> DataFrame:
    """``df`` with column ``total``: the sum of ``value`` over earlier rows of the group.

    Rows are ordered by the long column ``order``, a hash spread over all longs.
    A group is cut into ``cells`` (rounded up to a power of two) ranges of that hash. Each range is summed on
    its own and shifted by the sum of the ranges before it, so no task orders a
    whole group. ``df`` is read twice and must be stored.
    """
    bits = max(1, (cells - 1).bit_length())
    rows = df.withColumn("_cell", F.shiftright(order, 64 - bits)).withColumn("_value", value.cast("long"))
    keys = [*group, "_cell"]
    sums = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    shifts = shifts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_shift")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    out = out.join(shifts, same, "inner").withColumn(total, F.col("_shift") + F.col("_inside"))
    return out.select(*df.columns, total)
