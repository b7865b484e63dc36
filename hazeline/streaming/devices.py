"""Streaming device registry and sessionization that tolerate out-of-order readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, to_date, unix_micros, when

from hazeline.functions.times import HOUR_MICROS, truncate_to_hour
from hazeline.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PM2_5,
    STRING,
    TIMESTAMP,
    schema_of,
)
from hazeline.scratch import materialize_with_metrics
from hazeline.streaming.batches import (
    MergeOnReadTable,
    upsert_batch,
    run_micro_batches,
    with_device_bucket,
)

_REGISTRY_SCHEMA = schema_of(
    name=STRING,
    readings=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    location_name=STRING,
    last_pm2_5=DOUBLE,
    bucket=INT,
)
_SESSIONS_SCHEMA = schema_of(
    name=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    readings=LONG,
    date=DATE,
)


def register_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the device registry table. Each batch appends the entries it changed."""
    return MergeOnReadTable(
        spark, path, _REGISTRY_SCHEMA, "bucket", merge=_deduplicate_registry_entries
    )


def sessions_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the device sessions table. Sessions are stored split at midnight so a batch touches only its own dates."""
    return MergeOnReadTable(spark, path, _SESSIONS_SCHEMA, merge=_merge_sessions)


def _deduplicate_registry_entries(entries: DataFrame) -> DataFrame:
    value_columns = [name for name in _REGISTRY_SCHEMA.names if name != "name"]
    return (
        entries.groupBy("name")
        .agg(max_by(struct(*value_columns), "readings").alias("entry"))
        .select("name", "entry.*")
    )


def stream_register(
    readings: DataFrame, register: MergeOnReadTable, every: str | None = None
) -> None:
    """Maintain each device's first and last reading times, current location and latest PM2.5 value.

    Readings timestamped after their `landed_at` (clock skew) are ignored. The state is one row per
    device and does not grow over time, so it is kept in Spark's state store.
    """
    pm2_5_measurement = when(col(PM2_5).isNotNull(), struct("time_nano", PM2_5))
    entries = (
        readings.filter(col("reading_time") <= col("landed_at"))
        .groupBy("name")
        .agg(
            count("*").alias("readings"),
            F.min("reading_time").alias("first_seen"),
            F.max("reading_time").alias("last_seen"),
            F.max(struct("time_nano", "location_name"))["location_name"].alias(
                "location_name"
            ),
            F.max(pm2_5_measurement)[PM2_5].alias("last_pm2_5"),
        )
    )

    def upsert_entries(batch_df: DataFrame, batch_id: str) -> None:
        # The state store only advances if the batch is computed, so materialize it even if it was written before a restart.
        changes = materialize_with_metrics(with_device_bucket(batch_df), "changes")
        register.log_once(batch_id, lambda: changes.rows)
        changes.release()

    run_micro_batches(
        entries, upsert_entries, register, "readings", every, output_mode="update"
    )


def _merge_sessions(spans: DataFrame, *within: str) -> DataFrame:
    """Merge spans that overlap or are at most an hour apart. The input has at most two spans per device-hour."""
    device_window = Window.partitionBy("name", *within).orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        unix_micros("session_start") - unix_micros(max_previous_end) <= HOUR_MICROS
    )
    return (
        spans.withColumn("starts", when(continues_session, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(device_window))
        .groupBy("name", *within, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )


def stream_sessions(
    readings: DataFrame, sessions: MergeOnReadTable, every: str | None = None
) -> None:
    """Sessionize each device's readings, starting a new session after a gap of more than an hour.

    A late reading can extend a stored session or merge two sessions.
    """

    def upsert_sessions(batch_df: DataFrame, batch_id: str) -> None:
        # Pre-aggregate by hour: readings in the same clock hour always belong to the same session.
        spans = batch_df.groupBy(
            "name", truncate_to_hour("reading_time").alias("hour")
        ).agg(
            F.min("reading_time").alias("session_start"),
            F.max("reading_time").alias("session_end"),
            count("*").alias("readings"),
        )
        dated_spans = spans.withColumn("date", to_date("hour")).drop("hour")
        upsert_batch(
            sessions, batch_id, dated_spans, lambda df: _merge_sessions(df, "date")
        )

    run_micro_batches(readings, upsert_sessions, sessions, "readings", every)
