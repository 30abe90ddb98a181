"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Response bodies may repeat a key; the last value then counts, as in most JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

JOIN_SETTINGS = {
    # A compressed file can take a thirtieth of what its rows take in memory, so its size does not tell
    # whether a table is small. Joins broadcast only what was measured while the job runs, or what is marked.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # With this on, the incremental metadata history came out wrong once its joins were shuffled.
    "spark.sql.unionOutputPartitioning": "false",
}


def local_session(
    cores: int = 8, app_name: str = "reelrank", conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a local session with the settings the library assumes.

    UTC session time, adaptive execution with skew-join splitting, Arrow
    transfer for pandas UDFs and no web UI. ``conf`` adds or overrides settings.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(REPEATED_KEYS, "true")
    )
    for key, value in (JOIN_SETTINGS | (conf or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``; a job that needs durable scratch space
    and gets no explicit location writes below it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster "
            "or pass an explicit location"
        )
    return value.rstrip("/")
