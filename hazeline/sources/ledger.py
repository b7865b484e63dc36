"""Track which objects have been loaded, for stores too large to list on a single machine.

Spark's file stream source keeps every file name in driver memory. Devices upload a few kilobytes
at a time, so that does not scale to a large network. The ledger stores object keys in a table and
finds new ones with an anti join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from hazeline.schemas import INT, STRING, schema_of
from hazeline.sources.tables import Table


class LoadLedger:
    """Assigns each object key to a single load ID. The ledger is stored inside the target table's folder."""

    def __init__(self, table: Table):
        self._table = table
        path = str(table.journal / "ledger")
        self._entries = Table(
            table.spark, path, schema_of(object_key=STRING, load=INT), "load"
        )

    def load_new(
        self, keys_df: DataFrame, load_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Assign untracked keys to a new load, then run every load not yet committed to the target table.

        `load_batch` receives a load's keys and the batch name it must use when writing to the table.
        """
        self._table.recover()
        committed_batches = set(self._table.batches())
        if any(
            batch_name.startswith("file-stream") for batch_name in committed_batches
        ):
            raise ValueError(
                "A file stream loaded this table, so its files are in no ledger and would be read twice."
            )
        load_ids = self._loads()
        new_keys_df = (
            keys_df.join(self._entries.read(), "object_key", "left_anti")
            if load_ids
            else keys_df
        )
        self._entries.append(
            new_keys_df.withColumn("load", lit(max(load_ids, default=0) + 1)),
            clustered=True,
        )
        for load_id in self._loads():
            if (batch_name := f"ledger-{load_id}") not in committed_batches:
                load_batch(
                    self._entries.read([str(load_id)]).select("object_key"), batch_name
                )

    def forget(self, keys_df: DataFrame, batch_name: str) -> None:
        """Allow keys from committed loads to be reloaded. Entries are nulled, not deleted, to preserve load IDs."""
        reset_keys_df = keys_df.select(
            "object_key", col("object_key").alias("forgotten")
        )

        def nullify_keys() -> DataFrame:
            entries_df = self._entries.read()
            affected_df = entries_df.join(
                entries_df.join(reset_keys_df, "object_key").select("load").distinct(),
                "load",
            )
            return affected_df.join(reset_keys_df, "object_key", "left").withColumn(
                "object_key", nullif(*reset_keys_df.columns)
            )

        self._entries.replace_once(batch_name, nullify_keys)

    def _loads(self) -> list[int]:
        self._entries.recover()
        return sorted(map(int, self._entries.partitions()))
