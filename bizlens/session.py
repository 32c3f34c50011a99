"""Spark session settings the jobs are tuned for.

On a cluster the session normally exists already; ``configure`` only sets the
runtime SQL options the jobs rely on (UTC, adaptive execution, skew handling).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL options every job assumes.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs expect to an existing session."""
    for key, value in RUNTIME_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "bizlens", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI). ``checkpoint_dir`` is
    used as the checkpoint folder only when the Spark configuration names none."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RUNTIME_OPTIONS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir())
    if checkpoint_dir and not configured:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
