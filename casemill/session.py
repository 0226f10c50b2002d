"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JSON bodies compress well and are expensive to parse, so split even small files across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A job has more distinct stages than fit in the default 100-entry codegen cache, and streaming queries rerun them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Sizing (memory, shuffle partitions) is left to the cluster configuration."""
    builder = SparkSession.builder.appName("casemill").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
