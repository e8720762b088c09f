"""Spark session settings for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Results do not depend on these settings; the jobs also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins and partitioned writes rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, avoiding a sort, when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A task that writes only a few date partitions uses concurrent writers instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "10",
    # One report compiles more classes than the default codegen cache holds. Backfills and
    # micro-batches rerun the same plans, but only get cache hits if they share a class loader.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For jobs that write several tables with as many rows as the log itself.
COMPACT_FILES = {"spark.sql.parquet.compression.codec": "zstd"}

_LOCAL_JVM_OPTIONS = (
    # Favor throughput over short GC pauses for batch workloads.
    "-XX:+UseParallelGC",
    # Reserve space for generated classes, whose growth would otherwise trigger full GCs.
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in local mode with `local_cores`, or on the master set by spark-submit."""
    conf = dict(DEFAULT_SETTINGS)
    if local_cores is not None:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "12g",
            "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    conf |= settings or {}
    return SparkSession.builder.appName("footfall").config(map=conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings without overriding any that the user has set.

    The session is shared across threads, so only use settings that are safe to change mid-query.
    """
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in added_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
