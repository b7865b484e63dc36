"""Operational queries for monitoring feed quality and device health."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import devices, feeds, gases, network, sketches
from hazeline.operators.corrections import merge_reading_versions
from hazeline.operators.linear import MAX_TASK_LINKS
from hazeline.operators.csv_records import filter_csv_files
from hazeline.plans.fetch import filter_eligible_objects
from hazeline.plans.lake import Lake
from hazeline.scratch import create_scratch_folder
from hazeline.sources.archive import AS_OF, OPERATOR_PREFIX, SERVICE_START, Archive
from hazeline.sources.tables import Table


def import_reconciliation(
    spark: SparkSession, data_dir: str, source_prefix: str = OPERATOR_PREFIX
) -> DataFrame:
    """Reconcile source files with bronze, reporting which are ingested, missing, stranded, changed or withdrawn."""
    archive = Archive(spark, data_dir)
    eligible_df = filter_eligible_objects(
        archive.table("source_objects"), source_prefix, Lake.bronze_sensor_prefix
    )
    return feeds.reconcile(eligible_df, archive.table("landed_objects"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header layouts of the sensor files with their missing and extra columns."""
    return feeds.summarize_headers(
        filter_csv_files(Archive(spark, data_dir).table("source_objects"))
    )


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, malformed and extreme values in each raw sensor column, by ingestion date."""
    return feeds.profile_columns(Archive(spark, data_dir).table("sensor_readings"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw values in each measurement column."""
    return feeds.find_frequent_values(Archive(spark, data_dir).table("sensor_readings"))


def resent_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor files that duplicate an earlier file under a different object key."""
    return feeds.find_duplicate_files(Archive(spark, data_dir).table("sensor_readings"))


def gas_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SERVICE_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find periods in which a missing gas measurement raised the whole network's AQI to the cap."""
    return gases.find_feed_gaps(Archive(spark, data_dir).observations(), start, as_of)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion lag of readings per location."""
    return feeds.compute_ingestion_lag(Archive(spark, data_dir).readings("landed_at"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices and distinct readings per day and trailing week from stored daily sketches."""
    sketch_table = Table(
        spark, create_scratch_folder(spark, "sketches"), sketches.DAILY_SKETCHES_SCHEMA
    )
    sketch_table.overwrite_partitions(
        sketches.build_daily_sketches(Archive(spark, data_dir).readings())
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def device_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's location history as time intervals."""
    return devices.location_stays(
        merge_reading_versions(Archive(spark, data_dir).readings("landed_at"))
    )


def device_outages(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SERVICE_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find periods in which a device sent no readings for more than an hour."""
    return devices.outages(Archive(spark, data_dir).readings(), start, as_of)


def device_daily_completeness(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SERVICE_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check data completeness per device and day against a 75% threshold, for days that ended by `as_of`."""
    last_day = as_of.date() - timedelta(days=1)
    return devices.daily_completeness(
        Archive(spark, data_dir).readings(), start.date(), last_day
    )


def device_clock_errors(
    spark: SparkSession, data_dir: str, start: datetime = SERVICE_START
) -> DataFrame:
    """Find devices whose clocks were unset or ran ahead."""
    return devices.clock_errors(Archive(spark, data_dir).readings("landed_at"), start)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical PM2.5 readings per device."""
    return devices.stuck_runs(
        merge_reading_versions(Archive(spark, data_dir).readings("landed_at"))
    )


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated PM2.5 readings that deviate sharply from the preceding and following readings."""
    return devices.spikes(
        merge_reading_versions(Archive(spark, data_dir).readings("landed_at"))
    )


def colocated_device_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's bias relative to the other devices at its location."""
    return devices.colocated_bias(Archive(spark, data_dir).device_hours())


def network_bias_fit(
    spark: SparkSession, data_dir: str, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Fit device gains jointly across the whole network."""
    return network.fit_device_gains(
        Archive(spark, data_dir).device_hours(), max_task_links=max_task_links
    )
