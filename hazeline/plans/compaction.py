"""Maintenance job that compacts the small files produced by frequent appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, greatest, lit

from hazeline.schemas import PM2_5
from hazeline.sources.tables import Table

SMALL_FILE_BYTES = 64 << 20

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the number of `files` and total `bytes` per partition, using only the file listing."""
    column = table.partition_column
    if table.partitions():
        schema = f"{_LISTING_SCHEMA}, {column} {table.schema[column].dataType.simpleString()}"
        files_df = table.spark.read.format("binaryFile").schema(schema).load(table.path)
    else:
        files_df = table.read().withColumn("length", lit(0))
    return files_df.groupBy(column).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, file_bytes: int = SMALL_FILE_BYTES) -> list[str]:
    """Rewrite the partitions that have more files than their size requires, and return their names.

    Rows are unchanged, and already compact partitions are skipped. New files are fully written before
    any old file is deleted, so after an interruption the table's next write completes the swap.
    """
    table.recover()
    target_count = greatest(ceil(col("bytes") / file_bytes), lit(1))
    fragmented_df = (
        get_partition_file_stats(table)
        .filter(col("files") > target_count)
        .select(table.partition_name(), target_count)
    )
    files_per_partition = dict(fragmented_df.collect())
    if files_per_partition:
        table.rewrite(files_per_partition)
    return sorted(files_per_partition)


def describe_readings(readings: DataFrame) -> DataFrame:
    """Compute per-date control totals for the silver sensor table. Maintenance must not change them."""
    return readings.groupBy("date").agg(
        count("*").alias("readings"),
        count_distinct("name").alias("devices"),
        count(PM2_5).alias("pm25_values"),
        F.min("time_nano").alias("first_nano"),
        F.max("time_nano").alias("last_nano"),
    )
