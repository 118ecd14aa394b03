"""Spark session setup for the CLI. The library itself always uses the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single session needs no isolation, and generated code compiles faster without it.
    "spark.sql.artifact.isolation.enabled": "false",
    # Also the minimum split size; 4 MB (the default) of compressed text takes a core a second.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults and those of spark-submit."""
    builder = SparkSession.builder.appName("lectern")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
