"""A SparkSession configured for the library's jobs.

On a cluster, pass your own session; this helper is for local runs and tests.
It keeps the web UI off, pins the session time zone to UTC (all times are
zone-less) and leaves adaptive execution on so shuffle partitions coalesce
and skewed joins split at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tollway") -> SparkSession:
    """Build or reuse a local session with ``cores`` threads."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
