"""A workspace ties a landing-data folder to its own warehouse.

The warehouse has a fixed place: below the folder that the setting
``spark.reelrank.warehouse`` names (by default ``reelrank-warehouse`` in the shared
folder), in a folder named after the landing folder. Merging jobs therefore meet
the tables of their earlier runs. Each stored step records which landing files it
was built from, so report queries read the stored models and rebuild them once
files have landed or changed; the load and build jobs always run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans import build
from reelrank.session import JOIN_SETTINGS, REPEATED_KEYS, shared_dir
from reelrank.sources.warehouse import Warehouse

WAREHOUSE_SETTING = "spark.reelrank.warehouse"
# Landing tables that the stored steps are built from.
SOURCES = ("catalog_records", "api_responses")


def _landing_state(spark: SparkSession, data_dir: str) -> str:
    """Size, file count and modification time of each source table."""
    jvm = spark._jvm
    parts = []
    for name in SOURCES:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            parts.append(f"{name}:missing")
            continue
        summary = fs.getContentSummary(path)
        modified = fs.getFileStatus(path).getModificationTime()
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{modified}")
    return "|".join(parts)


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Where the tables built from ``data_dir`` are kept, now and in later runs."""
    home = spark.conf.get(WAREHOUSE_SETTING, None) or f"{shared_dir(spark)}/reelrank-warehouse"
    data_dir = data_dir.rstrip("/")
    return f"{home.rstrip('/')}/{data_dir.rsplit('/', 1)[-1]}-{hashlib.sha1(data_dir.encode()).hexdigest()[:8]}"


class Workspace:
    """Landing data of one folder plus the warehouse its jobs write to."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        for key, value in {REPEATED_KEYS: "true", **JOIN_SETTINGS}.items():
            spark.conf.set(key, value)
        self.data_dir = data_dir.rstrip("/")
        self.warehouse = Warehouse(spark, root or warehouse_root(spark, data_dir))
        self._cutoff = None

    def _is_current(self, step: str) -> bool:
        """True when the stored tables of ``step`` were built from the present landing files."""
        if not self.warehouse.exists("built_from", step):
            return False
        return self.warehouse.read("built_from", step).first()["landing"] == _landing_state(self.spark, self.data_dir)

    def _run(self, step: str, job):
        """Run ``job`` and record the landing files as they were when it started."""
        state = _landing_state(self.spark, self.data_dir)
        result = job()
        self.warehouse.replace(self.spark.createDataFrame([(state,)], "landing string").coalesce(1), "built_from", step)
        return result

    def landing(self, name: str) -> DataFrame:
        return build.read_landing(self.spark, self.data_dir, name)

    @property
    def records(self) -> DataFrame:
        return self.landing("catalog_records")

    @property
    def lookups(self) -> DataFrame:
        return self.landing("lookup_requests")

    def load_catalog(self) -> build.CatalogLoad:
        return self._run("catalog", lambda: build.load_catalog(self.warehouse, self.records))

    def raw_movies(self) -> DataFrame:
        """The stored catalog load, loading it first when missing or outdated."""
        return self.warehouse.read("raw", "movies") if self._is_current("catalog") else self.load_catalog().movies

    def enrich(self) -> DataFrame:
        movies = self.raw_movies()
        return self._run("enrichment", lambda: build.enrich(self.warehouse, movies, self.responses))

    def raw_enriched(self) -> DataFrame:
        return self.warehouse.read("raw", "enriched") if self._is_current("enrichment") else self.enrich()

    def transform(self, k: int = 10):
        movies, enriched = self.raw_movies(), self.raw_enriched()
        return self._run("models", lambda: build.transform(self.warehouse, movies, enriched, k=k))

    def models(self) -> build.ModelTables:
        """The stored models, built first when missing or outdated."""
        return build.model_tables(self.warehouse) if self._is_current("models") else self.transform()[0]

    def pairs(self) -> DataFrame:
        return self.models().similar_content

    def at_cutoff(self, cutoff) -> "Workspace":
        """A workspace whose enrichment sees only responses landed by ``cutoff``.

        It shares the catalog load and writes its tables below this
        workspace's warehouse.
        """
        stamp = cutoff.strftime("%Y%m%dT%H%M%S")
        other = Workspace(self.spark, self.data_dir, f"{self.warehouse.root}/landed-by-{stamp}")
        other._cutoff = cutoff
        return other

    @property
    def responses(self) -> DataFrame:
        """Recorded responses, limited to those landed by the cutoff when one is set."""
        rows = self.landing("api_responses")
        if self._cutoff is not None:
            rows = rows.where(F.col("landed_at") <= F.lit(self._cutoff).cast("timestamp"))
        return rows
