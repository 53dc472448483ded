"""SparkSession setup for the CLI. Library code uses the session provided by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Joins on hot keys rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing each expression's Python call site makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "tierhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master, storage and metastore via ``spark-submit``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
