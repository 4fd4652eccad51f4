"""SparkSession factory with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with ``SETTINGS``; ``overrides`` take precedence.

    Jobs produce the same results in any session and never modify its configuration.
    """
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("answerlake").config(map=settings).getOrCreate()
