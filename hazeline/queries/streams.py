"""Backfill the streaming jobs by replaying an archive through them. Each query returns its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hazeline.operators.silver import to_sensor_silver
from hazeline.plans.curation import quarantine_table
from hazeline.plans.lake import Lake
from hazeline.schemas import PM2_5, SILVER_GAS, SILVER_SENSOR, STRING, extend_schema
from hazeline.scratch import create_scratch_folder
from hazeline.sources.archive import Archive
from hazeline.sources.replay import FeedReplay, replay_feeds
from hazeline.sources.tables import Table
from hazeline.streaming import alerts, devices, layers, statistics


def _replay(
    spark: SparkSession, data_dir: str, table: str, arrival: str = "landed_at"
) -> FeedReplay:
    return FeedReplay(Archive(spark, data_dir).table(table), arrival)


def _replay_readings(spark: SparkSession, data_dir: str, *columns: str) -> FeedReplay:
    def prepare_readings(raw_df: DataFrame) -> DataFrame:
        return to_sensor_silver(raw_df, keep=["landed_at"]).select(
            "landed_at", *columns
        )

    return FeedReplay(
        Archive(spark, data_dir).table("sensor_readings"),
        "landed_at",
        prepare=prepare_readings,
    )


def stream_sensor_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sensor readings into silver and count the accepted and dead-lettered rows per file."""
    silver_table = Table(
        spark,
        create_scratch_folder(spark, "silver"),
        extend_schema(SILVER_SENSOR, object_key=STRING),
    )
    dead_letter_table = quarantine_table(
        spark, create_scratch_folder(spark, "dead-letters")
    )
    replay_feeds(
        lambda raw_df: layers.stream_readings(raw_df, silver_table, dead_letter_table),
        _replay(spark, data_dir, "sensor_readings"),
    )
    return (
        silver_table.read()
        .select("object_key", "reading_time")
        .unionByName(
            dead_letter_table.read().select("object_key"), allowMissingColumns=True
        )
        .groupBy("object_key")
        .agg(
            count("reading_time").alias("kept"),
            count_if(col("reading_time").isNull()).alias("rejected"),
            F.min("reading_time").alias("first_time"),
            F.max("reading_time").alias("last_time"),
        )
    )


def stream_gas_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated observations into the silver gas table."""
    silver_table = Table(spark, create_scratch_folder(spark, "silver"), SILVER_GAS)
    replay_feeds(
        lambda snapshots_df: layers.stream_deduplicated_observations(
            snapshots_df, silver_table
        ),
        _replay(spark, data_dir, "gas_snapshots"),
    )
    return silver_table.read()


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the gold table from the sensor and gas streams."""
    lake = Lake.temporary(spark)
    replay_feeds(
        lambda raw_df, snapshots_df: layers.stream_gold(lake, raw_df, snapshots_df),
        _replay(spark, data_dir, "sensor_readings"),
        _replay(spark, data_dir, "gas_snapshots"),
    )
    return lake.gold.read()


def stream_trailing_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 statistics per location over sliding 24-hour windows."""
    windows_table = statistics.windows_table(
        spark, create_scratch_folder(spark, "windows")
    )
    feed = _replay_readings(spark, data_dir, "location_name", "reading_time", PM2_5)
    replay_feeds(
        lambda readings_df: statistics.stream_windows(readings_df, windows_table), feed
    )
    return windows_table.read().drop("sum_pm2_5", "date")


def stream_gas_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily gas service failures per site, by cause."""
    health_table = statistics.get_poll_health_table(
        spark, create_scratch_folder(spark, "poll-health")
    )
    feed = _replay(spark, data_dir, "gas_responses", "polled_at")
    replay_feeds(
        lambda responses_df: statistics.stream_poll_health(responses_df, health_table),
        feed,
    )
    return health_table.read()


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device registry: first-seen and last-seen times, current location and latest PM2.5."""
    registry_table = devices.register_table(
        spark, create_scratch_folder(spark, "register")
    )
    feed = _replay_readings(
        spark, data_dir, "name", "location_name", "time_nano", "reading_time", PM2_5
    )
    replay_feeds(
        lambda readings_df: devices.stream_register(readings_df, registry_table), feed
    )
    return registry_table.current().drop("bucket")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings into periods of continuous reporting."""
    sessions_table = devices.sessions_table(
        spark, create_scratch_folder(spark, "sessions")
    )
    feed = _replay_readings(spark, data_dir, "name", "reading_time")
    replay_feeds(
        lambda readings_df: devices.stream_sessions(readings_df, sessions_table), feed
    )
    return sessions_table.current()


def stream_pm25_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open and closed PM2.5 alerts raised by the stream."""
    store = alerts.AlertStore(spark, create_scratch_folder(spark, "alerts"))
    feed = _replay_readings(
        spark, data_dir, "name", "location_name", "time_nano", "reading_time", PM2_5
    )
    replay_feeds(lambda readings_df: alerts.stream_alerts(readings_df, store), feed)
    return store.alerts()
