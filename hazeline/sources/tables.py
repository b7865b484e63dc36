"""Partitioned Parquet tables with idempotent writes and crash recovery.

A table is a plain directory of `column=value` partitions that any Parquet reader can open. Spark can
already safely retry an overwrite computed from other inputs, but not an append or an overwrite
computed from the table itself. Those writes are identified by a batch name and run in two phases:
rows are staged in the table's hidden `_journal` directory, then published from there. A failure
before staging completes leaves the table unchanged; after that, `recover` finishes the write.

Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hazeline.parallel import parallel_for_each
from hazeline.session import open_file_limit
from hazeline.sources.paths import RETIRED_DIR, StoragePath

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DataFrameFactory = Callable[[], DataFrame]
OnStagedCallback = Callable[[DataFrame], None]


def build_partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Build a writer that produces one file per small partition and splits large partitions across tasks."""
    return df.hint("rebalance", partition_column).write.partitionBy(partition_column)


def fits_open_file_limit(partition_values_df: DataFrame) -> bool:
    """Return whether a task can keep one file open per distinct partition value in `partition_values_df`.

    If not, use `build_partitioned_writer`, which limits each task's input to Spark's advisory partition size.
    Without rebalancing, a task would sort its entire input, which takes about 20 times its size on disk.
    """
    return partition_values_df.distinct().count() < open_file_limit(
        partition_values_df.sparkSession
    )


def with_dynamic_partition_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to overwrite only the partitions it writes to, and only after all tasks succeed."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, partitioned by a date or integer column.

    Partitions are identified by their value as a string, as it appears in the directory name.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str = "date"

    @property
    def journal(self) -> StoragePath:
        """The table's metadata directory, which readers ignore."""
        return self._root / "_journal"

    def partitions(self) -> list[str]:
        """List the table's partitions."""
        return self._partitions_under(self._root)

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return coalesce(col(self.partition_column).cast("string"), lit(NULL_PARTITION))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others. A new table reads as empty."""
        existing_partitions = set(self.partitions())
        return self._read_under(
            self._root,
            (
                existing_partitions
                if partitions is None
                else existing_partitions.intersection(partitions)
            ),
        )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows. Not idempotent: repeated calls write duplicates. Empty input records no batch."""
        self._write_once(
            f"append-{uuid.uuid4().hex}",
            lambda: df,
            clustered=clustered,
            record_if_empty=False,
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all other files unchanged."""
        self.recover()
        with_dynamic_partition_overwrite(self._writer(df)).parquet(self.path)

    def append_once(
        self,
        batch_name: str,
        df_factory: DataFrameFactory,
        clustered: bool = False,
        on_staged: OnStagedCallback | None = None,
    ) -> None:
        """Append the result of `df_factory()`, unless a batch with this name has already been written.

        Set `clustered` to skip the shuffle for rows already clustered by partition, such as large time-ordered files.
        `on_staged` can read the rows from the staged files instead of recomputing them. It runs before
        the batch is committed, so it may run again on retry.
        """
        self._write_once(
            batch_name, df_factory, clustered=clustered, on_staged=on_staged
        )

    def replace_once(
        self,
        batch_name: str,
        df_factory: DataFrameFactory,
        partitions: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df_factory()`, unless a batch with this name has already been written.

        `df_factory` may read the table: it is called only after earlier writes have completed.
        Any partition in `partitions` that receives no rows is soft-deleted.
        """
        self._write_once(batch_name, df_factory, replacing=set(partitions))

    def retire(self, partitions: Iterable[str]) -> None:
        """Soft-delete partitions by moving their files to the table's `_retired` directory."""
        retired_dir = self._root / RETIRED_DIR / uuid.uuid4().hex
        existing_partitions = set(partitions).intersection(self.partitions())
        parallel_for_each(
            lambda partition: self._folder(self._root, partition).move_to(
                self._folder(retired_dir, partition)
            ),
            existing_partitions,
        )

    def rewrite(self, files: dict[str, int]) -> None:
        """Compact partitions. `files` maps each partition to its maximum number of output files."""
        batch_name = f"rewrite-{uuid.uuid4().hex}"
        self._write_once(
            batch_name,
            lambda: self.read(files),
            replacing=set(),
            clustered=True,
            files=files,
        )

    def batches(self) -> list[str]:
        """List the names of completed batches."""
        return (self.journal / "done").names()

    def changed_by(self, batch_name: str) -> list[str]:
        """Return the partitions whose rows were changed by a completed batch."""
        entry = json.loads((self.journal / "done" / batch_name).read_text())
        return (
            []
            if entry["files"]
            else entry["added"] + entry["replaced"] + entry.get("emptied", [])
        )

    def recover(self) -> None:
        """Finish publishing any batches that were committed but not completed."""
        for batch_name in (self.journal / "ready").names():
            self._publish(batch_name)

    @property
    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _folder(self, root: StoragePath, partition: str) -> StoragePath:
        return root / f"{self.partition_column}={partition}"

    def _partitions_under(self, root: StoragePath) -> list[str]:
        prefix = f"{self.partition_column}="
        return [
            name.removeprefix(prefix)
            for name in root.names()
            if name.startswith(prefix)
        ]

    def _read_under(self, root: StoragePath, partitions: Iterable[str]) -> DataFrame:
        partition_paths = [
            str(self._folder(root, partition)) for partition in sorted(partitions)
        ]
        reader = self.spark.read.schema(self.schema)
        df = (
            reader.option("basePath", str(root)).parquet(*partition_paths)
            if partition_paths
            else reader.parquet()
        )
        return df.select(*self.schema.names)

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        typed_df = df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        column = self.partition_column
        return (
            typed_df.write.partitionBy(column)
            if clustered
            else build_partitioned_writer(typed_df, column)
        )

    def _writer_into_files(
        self, staged_df: DataFrame, files: dict[str, int]
    ) -> DataFrameWriter:
        """Build a writer that distributes each partition's rows evenly over its target file count, with one task per file."""
        *task_offsets, num_tasks = accumulate(files.values(), initial=0)
        file_counts_df = self.spark.createDataFrame(
            pa.table(
                {
                    "_partition": list(files),
                    "_files": list(files.values()),
                    "_first_task": task_offsets,
                }
            )
        )
        # The broadcast side has one row per partition.
        joined_df = staged_df.withColumn(
            "_row", xxhash64("_metadata.file_name", "_metadata.row_index")
        ).join(broadcast(file_counts_df), self.partition_name() == col("_partition"))
        # Assign task IDs explicitly: hash partitioning would give some tasks several files and others none.
        repartitioned_df = joined_df.repartitionById(
            num_tasks, (col("_first_task") + pmod("_row", "_files")).cast("int")
        )
        return self._writer(repartitioned_df, clustered=True)

    def _write_once(
        self,
        batch_name: str,
        df_factory: DataFrameFactory,
        replacing: set[str] | None = None,
        clustered: bool = False,
        files: dict[str, int] | None = None,
        record_if_empty: bool = True,
        on_staged: OnStagedCallback | None = None,
    ) -> None:
        self.recover()
        if (self.journal / "done" / batch_name).exists():
            return
        attempt_id = f"{batch_name}-{uuid.uuid4().hex}"
        staging_dir = self.journal / "staging" / attempt_id
        self._writer(df_factory(), clustered).parquet(str(staging_dir))
        staged_partitions = set(self._partitions_under(staging_dir))
        if on_staged:
            on_staged(self._read_under(staging_dir, staged_partitions))
        replaced_partitions = (
            set()
            if replacing is None
            else staged_partitions.intersection(self.partitions())
        )
        changes = {
            "added": staged_partitions - replaced_partitions,
            "replaced": replaced_partitions,
            "emptied": (replacing or set()) - staged_partitions,
        }
        if staged_partitions or record_if_empty:
            commit_marker = staging_dir / "_entry"
            commit_marker.write_text(
                json.dumps(
                    {"staging": attempt_id, "files": files, **changes}, default=sorted
                )
            )
            # This rename commits the batch.
            commit_marker.move_to(self.journal / "ready" / batch_name)
            self._publish(batch_name)
        staging_dir.remove()

    def _publish(self, batch_name: str) -> None:
        """Publish a committed batch to the table. Every step is idempotent."""
        commit_marker = self.journal / "ready" / batch_name
        entry = json.loads(commit_marker.read_text())
        staging_dir = self.journal / "staging" / entry["staging"]
        if entry["replaced"]:
            staged_df = self._read_under(staging_dir, entry["replaced"])
            writer = (
                self._writer_into_files(staged_df, entry["files"])
                if entry["files"]
                else self._writer(staged_df)
            )
            with_dynamic_partition_overwrite(writer).parquet(self.path)
        parallel_for_each(
            lambda partition: self._folder(staging_dir, partition).move_files_to(
                self._folder(self._root, partition)
            ),
            entry["added"],
        )
        if entry.get("emptied"):
            self.retire(entry["emptied"])
        commit_marker.move_to(self.journal / "done" / batch_name)
