"""Auxiliary sensor tables: a quarantine for rows rejected from silver, and readings with corrections applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from hazeline.operators.corrections import (
    MERGED_READINGS,
    to_versioned_readings,
    latest_versions,
)
from hazeline.operators.silver import find_sensor_rejects
from hazeline.schemas import BRONZE_SENSOR, DATE, STRING, TIMESTAMP, extend_schema
from hazeline.sources.tables import Table
from hazeline.streaming.batches import upsert_batch

QUARANTINE = extend_schema(
    BRONZE_SENSOR,
    landed_date=DATE,
    object_key=STRING,
    landed_at=TIMESTAMP,
    reasons=STRING,
)


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table, partitioned by landing date because a rejected row may have no valid timestamp."""
    return Table(spark, path, QUARANTINE, "landed_date")


def quarantine_rejects(table: Table, raw_df: DataFrame, batch_id: str) -> None:
    """Append the full rows rejected from silver, with their rejection reasons. Idempotent per `batch_id`."""
    table.append_once(
        batch_id,
        lambda: find_sensor_rejects(raw_df).withColumn(
            "landed_date", to_date("landed_at")
        ),
    )


def merged_table(spark: SparkSession, path: str) -> Table:
    """Return the table that holds the latest version of each reading, keyed by device and timestamp."""
    return Table(spark, path, MERGED_READINGS)


def merge_corrections(table: Table, readings: DataFrame, batch_id: str) -> None:
    """Upsert new and resent readings. Replaying a batch is a no-op."""
    upsert_batch(table, batch_id, to_versioned_readings(readings), latest_versions)
