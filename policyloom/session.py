"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings for sessions created by the library. They do not affect results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "policyloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the defaults that the library relies on, without overriding explicitly set values."""
    defaults = {
        # JSON allows duplicate keys; Spark would otherwise reject such a reply as malformed.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Spark would otherwise start a task per file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB instead of 64 MB, unless a size is already configured."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, spark.conf.get(key, "8m"))
