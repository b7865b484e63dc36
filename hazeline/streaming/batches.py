"""Helpers for processing a stream in micro-batches and merging them into a table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, pmod, xxhash64

from hazeline.scratch import materialize_with_metrics
from hazeline.sources.tables import DataFrameFactory, Table

# Part of the on-disk layout. It does not limit parallelism: a large bucket is written as multiple files.
NUM_DEVICE_BUCKETS = 4
# Number of batches between compactions of a merge-on-read table.
BATCHES_PER_MERGE = 16


def run_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    table: Table,
    name: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of new input, with a batch name prefixed by `name`.

    Without `trigger_interval`, return once all currently available input has been processed. With an
    interval such as `"1 minute"`, run indefinitely. After a restart, the incomplete batch is replayed
    with the same rows and name. The checkpoint is stored inside `table` to keep the two in sync.
    """
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(
            lambda rows, batch_id: process_batch(rows, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", str(table.journal / "streams" / name))
        .outputMode(output_mode)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_batch(
    table: Table,
    batch_name: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert `changes_df` exactly once per batch name, rewriting only the affected partitions.

    `merge_fn` receives the union of those partitions' existing rows and the changes, and returns their new rows.
    """
    materialized = materialize_with_metrics(
        changes_df, "changes", partitions=collect_set(table.partition_name())
    )
    affected_partitions = materialized.figures["partitions"]
    table.replace_once(
        batch_name,
        lambda: merge_fn(
            table.read(affected_partitions).unionByName(materialized.rows)
        ),
    )
    materialized.release()


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(Table):
    """A table that stores row versions or deltas, so that each batch writes only its changes.

    `merge` resolves stored rows into current rows. Merging a subset first must not change the final result.
    """

    merge: Callable[[DataFrame], DataFrame]

    def current(self) -> DataFrame:
        """Return the current merged snapshot of the table."""
        return self.merge(self.read())

    def log_once(self, batch_name: str, changes_factory: DataFrameFactory) -> None:
        """Append `changes_factory()` once per batch name, compacting periodically based on the name's trailing batch ID."""
        self.append_once(batch_name, changes_factory)
        batch_id = batch_name.rpartition("-")[2]
        if batch_id.isdigit() and (int(batch_id) + 1) % BATCHES_PER_MERGE == 0:
            self.replace_once(f"{batch_name}-merged", self.current)


def with_device_bucket(rows: DataFrame) -> DataFrame:
    """Add the hash-based `bucket` partition column for tables keyed by device instead of by time."""
    return rows.withColumn(
        "bucket", pmod(xxhash64("name"), NUM_DEVICE_BUCKETS).cast("int")
    )
