"""SparkSession setup for the CLI and local use. The library also accepts any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.app.name": "clicktide",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache (100 classes) is too small for concurrent streaming jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get the active session or create one, merging ``settings`` over :data:`SESSION_DEFAULTS`."""
    builder = SparkSession.builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return builder.getOrCreate()
