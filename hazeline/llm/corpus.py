"""Shared utilities for corpus operators: session configuration, row keys and per-worker model caching."""

import gc
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from hazeline.parallel import task_count
from hazeline.session import configure

ROW_KEY_DDL = "row struct<doc_id: long, digest: long>"

BYTES_PER_TASK = 128 << 20
MAX_TASKS = 20_000

_TUNING_DEFAULTS = {
    # Texts are long, so cap the Arrow batches sent to Python workers by bytes as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Lets a sort-merge join read sorted, bucketed files without sorting them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Plan nodes that have size statistics, and the size Spark reports when a table has none.
_TABLE_RELATION_TYPES = (
    "LogicalRelation",
    "HiveTableRelation",
    "DataSourceV2ScanRelation",
)
_UNKNOWN_SIZE = (1 << 63) - 1

Built = TypeVar("Built")


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for long texts without overriding tuning options that are already set."""
    for key, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it finishes. Use for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for sorting `rows`, since Spark never splits explicitly requested partitions.

    Uses one partition per `BYTES_PER_TASK` of the source tables, capped at `MAX_TASKS`,
    but never fewer than the session's task count. No data is read.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() in _TABLE_RELATION_TYPES
    )
    stored_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return max(
        task_count(rows.sparkSession),
        min(MAX_TASKS, -(-stored_bytes // BYTES_PER_TASK)),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path on the submitting machine. `folder` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key(*content: Column) -> Column:
    """Build a join key from `doc_id` and a hash of `text` and any additional `content` columns.

    The hash lets results join back to the correct text even when ids are null or duplicated.
    """
    digest = xxhash64("text", *content)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("row")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join `results` to `docs` on the `row` key. Other result columns overwrite input columns of the same name."""
    aliases = {
        column: unique_column_name(docs, f"found_{column}")
        for column in results.columns
    }
    keyed = docs.withColumn(aliases["row"], row_key() if key is None else key)
    joined = keyed.join(results.toDF(*aliases.values()), aliases["row"], how)
    result_columns = {
        column: col(alias) for column, alias in aliases.items() if column != "row"
    }
    return (joined.withColumns(result_columns) if result_columns else joined).drop(
        *aliases.values()
    )


def cache_per_worker(
    spark: SparkSession, source: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Return a getter that evaluates `build(source)` once per Python worker and caches it across tasks.

    `source` is broadcast, so it must be a model or another object whose size does not grow with the data.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Workers are reused across jobs, so free the models left by earlier jobs before building this one.
            gc.collect()
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
