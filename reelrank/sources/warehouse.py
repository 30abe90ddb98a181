"""Snapshot tables in a shared folder.

A table is a folder ``<root>/<namespace>/<name>/`` holding one sub-folder per
completed write. Writing never touches an earlier snapshot: it goes to a fresh
folder, and readers take the newest snapshot whose write committed (it has a
``_SUCCESS`` marker). A full refresh therefore replaces a table atomically, a
rerun after a failed write sees the last good contents, and concurrent readers
never see a half-written table. Old snapshots stay until an operator prunes
them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.session import shared_dir

SNAPSHOT_PREFIX = "snapshot-"


class Warehouse:
    """Named tables grouped in namespaces, stored as Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/reelrank-warehouse").rstrip("/")

    def table_dir(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def latest_snapshot(self, namespace: str, name: str) -> str | None:
        """Path of the newest committed snapshot, or None when there is none."""
        fs, jpath = self._fs(self.table_dir(namespace, name))
        if not fs.exists(jpath):
            return None
        names = sorted(
            (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
            reverse=True,
        )
        for snap in names:
            if not snap.startswith(SNAPSHOT_PREFIX):
                continue
            path = f"{self.table_dir(namespace, name)}/{snap}"
            sfs, marker = self._fs(f"{path}/_SUCCESS")
            if sfs.exists(marker):
                return path
        return None

    def exists(self, namespace: str, name: str) -> bool:
        return self.latest_snapshot(namespace, name) is not None

    def read(self, namespace: str, name: str) -> DataFrame:
        path = self.latest_snapshot(namespace, name)
        if path is None:
            raise FileNotFoundError(f"table {namespace}.{name} has no snapshot in {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, namespace: str, name: str, max_records_per_file: int | None = None) -> DataFrame:
        """Write ``df`` as the new contents of the table and return it read back.

        Reading back cuts the lineage, so later steps start from the stored rows
        instead of recomputing them.
        """
        stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(namespace, name)}/{SNAPSHOT_PREFIX}{stamp}"
        writer = df.write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, namespace: str, name: str, max_records_per_file: int | None = None) -> DataFrame:
        """Add ``df``'s rows to the table's newest snapshot (a new one when there is none).

        The write commits as one job; ``max_records_per_file`` bounds the size
        of each file it adds.
        """
        path = self.latest_snapshot(namespace, name)
        if path is None:
            return self.replace(df, namespace, name, max_records_per_file)
        writer = df.write.mode("append")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def create_if_missing(self, namespace: str, name: str, schema: StructType) -> DataFrame:
        """Create an empty typed table unless one exists; return its rows."""
        if not self.exists(namespace, name):
            return self.replace(self.spark.createDataFrame([], schema), namespace, name)
        return self.read(namespace, name)
