"""SparkSession builder and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from deskpulse.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Every micro-batch runs the same stages, and there are too many to fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("deskpulse")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
