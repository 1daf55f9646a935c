"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, Spark launches one file listing task per path, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A run exceeds the default codegen cache size of 100 classes, so many would be compiled twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, so generated code doesn't need remote class loading.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("cotista").config(
        map={**_DEFAULT_CONFIG, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
