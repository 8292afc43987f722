"""Spark session settings tuned for these jobs. They affect performance only; results are the same in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
RUNTIME_SETTINGS = {
    # Split join partitions skewed by a hot key, such as the busiest location, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds for a 47-column projection.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# For steps that buffer a whole partition in memory, where rows take at least ten times their on-disk size.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Per-session class loaders cause generated code to be recompiled for tasks and for every stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # One run of the reports or the dashboard generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording a Python call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "stoplake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings come from ``spark-submit`` or ``overrides``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    set_defaults(spark)
    return spark


def set_defaults(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> list[str]:
    """Apply any settings not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> Iterator[None]:
    """Apply ``set_defaults`` for actions run inside the block, and restore the session configuration on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
