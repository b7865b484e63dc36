"""Queries that build the lake's layers from an archive and read from them."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions.aqi import GAS_SCALES, PM_SCALES
from hazeline.functions.times import timestamp_literal
from hazeline.operators.csv_records import filter_csv_files, parse_records_by_header
from hazeline.operators.gold import (
    fill_missing_with_cap,
    compute_hourly_aqi,
    deduplicate_gas_by_hour,
    with_indices,
)
from hazeline.operators.silver import conform_schema, to_sensor_silver
from hazeline.operators.summary import newest_aqi, find_latest_device, newest_gas
from hazeline.plans.adhoc import serve_request
from hazeline.plans.crawl import build_lake_from_archive
from hazeline.plans.curation import (
    merge_corrections,
    merged_table,
    quarantine_rejects,
    quarantine_table,
)
from hazeline.plans.fetch import land_gas_snapshots, read_current_snapshots
from hazeline.plans.lake import Lake
from hazeline.plans.refresh import GOLD_TABLE, append_feeds, build_gold, refresh_gold
from hazeline.schemas import (
    DEVICE_HOUR,
    GASES,
    INDEX_COLUMNS,
    REQUIRED_SENSOR_COLUMNS,
    TYPED_SENSOR,
)
from hazeline.scratch import materialize, create_scratch_folder
from hazeline.sources.archive import Archive
from hazeline.sources.gas_service import replayed_service

# Default cutoff: rows that landed at or after this time are treated as late-arriving data.
LATE_FROM = datetime(2025, 2, 1, tzinfo=UTC)


def sensor_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the operator's CSV files into typed records, mapping columns by each file's own header."""
    files = filter_csv_files(Archive(spark, data_dir).table("source_objects")).select(
        "object_key", "body"
    )
    return conform_schema(
        parse_records_by_header(files), TYPED_SENSOR, keep=["object_key", "record_no"]
    )


def _build_lake_from_recorded_polls(spark: SparkSession, data_dir: str) -> Lake:
    responses = Archive(spark, data_dir).table("gas_responses")
    lake = Lake.temporary(spark)
    land_gas_snapshots(lake, responses, replayed_service)
    return lake


def gas_snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded polls and return the resulting bronze gas snapshots."""
    return read_current_snapshots(_build_lake_from_recorded_polls(spark, data_dir))


def gas_poll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded polls that produced no snapshot, with their failure reasons."""
    return _build_lake_from_recorded_polls(spark, data_dir).failed_polls.read()


def sensor_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sensor rows quarantined by silver validation, with source file and rejection reasons."""
    raw_df = Archive(spark, data_dir).table("sensor_readings")
    quarantine = quarantine_table(spark, create_scratch_folder(spark, "quarantine"))
    quarantine_rejects(quarantine, raw_df, "archive")
    return quarantine.read().select(
        "object_key", "landed_at", *REQUIRED_SENSOR_COLUMNS, "reasons"
    )


def reading_corrections_merge(
    spark: SparkSession, data_dir: str, late_from: datetime = LATE_FROM
) -> DataFrame:
    """Merge late-arriving readings into the initial load and return one current row per device and timestamp."""
    readings = Archive(spark, data_dir).readings("landed_at")
    is_late = col("landed_at") >= timestamp_literal(late_from)
    target_table = merged_table(spark, create_scratch_folder(spark, "merged"))
    merge_corrections(target_table, readings.filter(~is_late), "earlier")
    merge_corrections(target_table, readings.filter(is_late), "later")
    return target_table.read().drop("date")


def pm_hourly_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly particulate means and their two sub-indices per device."""
    return fill_missing_with_cap(
        with_indices(Archive(spark, data_dir).device_hours(), PM_SCALES), PM_SCALES
    )


def gas_hourly_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gas observation per hour with its four sub-indices."""
    indices_df = with_indices(
        deduplicate_gas_by_hour(Archive(spark, data_dir).observations()), GAS_SCALES
    )
    return fill_missing_with_cap(indices_df, GAS_SCALES).select(
        "hour_timestamp", *GASES, *INDEX_COLUMNS[2:]
    )


def gold_aqi_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from both silver tables and return the registered table of hourly AQI per device."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    append_feeds(
        lake,
        archive.table("sensor_readings"),
        archive.table("gas_snapshots"),
        "archive",
    )
    build_gold(lake)
    return lake.catalog.table(GOLD_TABLE)


def gold_aqi_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly AQI, skipping missing measurements instead of defaulting them to the AQI cap."""
    return Archive(spark, data_dir).gold(missing="skip")


def gold_late_data_refresh(
    spark: SparkSession, data_dir: str, late_from: datetime = LATE_FROM
) -> DataFrame:
    """Refresh gold with late data and return each row with its previous AQI and whether its partition was rebuilt."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    raw_df = archive.table("sensor_readings")
    snapshots = archive.table("gas_snapshots")
    is_late = col("landed_at") >= timestamp_literal(late_from)
    append_feeds(lake, raw_df.filter(~is_late), snapshots.filter(~is_late), "earlier")
    refresh_gold(lake)
    previous_df = materialize(
        lake.gold.read().selectExpr(*DEVICE_HOUR, "final_aqi AS previous_aqi"),
        "previous",
    )
    append_feeds(lake, raw_df.filter(is_late), snapshots.filter(is_late), "later")
    is_rewritten = (
        lake.gold.partition_name().isin(refresh_gold(lake)).alias("rewritten")
    )
    comparison_df = lake.gold.read().join(previous_df, list(DEVICE_HOUR), "left")
    return comparison_df.select(
        *DEVICE_HOUR,
        "avg_pm2_5",
        "final_aqi",
        "dominant_pollutant",
        "previous_aqi",
        is_rewritten
    )


def latest_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI, health category and dominant pollutant of the latest gold row."""
    archive = Archive(spark, data_dir)
    latest_device_df = archive.table("sensor_readings").filter(
        col("name") == find_latest_device(archive.readings())
    )
    return newest_aqi(
        compute_hourly_aqi(to_sensor_silver(latest_device_df), archive.observations())
    )


def latest_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest concentrations of the four gases."""
    return newest_gas(Archive(spark, data_dir).observations())


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = "SELECT * FROM {table} WHERE date = '{date}'",
    day: date = LATE_FROM.date(),
    table: str = GOLD_TABLE,
    database: str = Lake.database,
    time_limit: float | None = None,
) -> DataFrame:
    """Run read-only SQL on the archive's four lake tables and return values as strings. Defaults to one day of gold."""
    with Lake.temporary_as(spark, database) as lake:
        build_lake_from_archive(lake, Archive(spark, data_dir))
        return serve_request(
            spark, database, table, query, lake.folder("results"), day, time_limit
        ).rows
