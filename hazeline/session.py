"""The Spark settings that the library depends on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# The jobs rely on these settings, so they are always applied.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "false",
    # AQE splits skewed join and output partitions, and bases broadcast decisions on runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _tuning_conf(spark: SparkSession) -> dict[str, str]:
    num_cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up when the session starts.
    parallelism = num_cores if is_local(spark) else max(200, 2 * num_cores)
    return {
        "spark.sql.shuffle.partitions": str(parallelism),
        # Hourly series compress so well that even one megabyte justifies several tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Bronze has many small files, so pack more of them into each scan and listing task.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        # By default, a partitioned write sorts each task's rows first, using about 20x their stored size. Concurrent
        # writers (one per partition) avoid the sort; a task that exceeds the limit sorts its remaining rows.
        _MAX_WRITERS_KEY: "32",
        # The JVM won't JIT-compile a larger method, and casting all sensor columns in one stage generates one.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply required settings and tuning defaults to a session, preserving any tuning set by the deployment."""
    tuning_defaults = {
        key: value
        for key, value in _tuning_conf(spark).items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (_REQUIRED_CONF | tuning_defaults).items():
        spark.conf.set(key, value)
    return spark


def open_file_limit(spark: SparkSession) -> int:
    """Return the number of open files at which a write task falls back to sorting its remaining rows."""
    return int(spark.conf.get(_MAX_WRITERS_KEY))


@contextmanager
def ordered_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable concurrent writers to preserve sort order for any number of output partitions.

    This changes a session-wide setting, so no other partitioned write may run concurrently.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
    spark.conf.set(_MAX_WRITERS_KEY, "0")
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_KEY, previous_limit)


def start_session(app_name: str = "hazeline") -> SparkSession:
    """Start or reuse a session. The master and resources come from `spark-submit`."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())
