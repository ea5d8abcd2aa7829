"""Session construction with the settings every job in this package assumes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time (all event times are UTC
# instants), adaptive execution for runtime coalescing and skew splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lumenflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with ``BASE_CONF`` applied, plus any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
