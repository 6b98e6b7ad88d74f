"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Business timestamps are timezone-naive; this only affects how timezone-aware input is read.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key costs more than the extra shuffle that splitting it may need.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join if every build-side partition fits, to avoid sorting the fact tables.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh or micro-batch generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "vitrine", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with ``overrides`` applied to the default configuration."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_s3a_conf(endpoint: str, region: str | None = None) -> dict[str, str]:
    """Build the Spark configuration that points ``s3a://`` paths at an S3-compatible store.

    Access keys come from the connector's credential chain, so they never pass through this code.
    """
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
    if region:
        conf["spark.hadoop.fs.s3a.endpoint.region"] = region
    return conf
