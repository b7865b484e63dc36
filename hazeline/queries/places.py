"""Geospatial queries: neighbours, nearest gas sites, maps and regional events."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import gases, geography, network
from hazeline.operators.corrections import merge_reading_versions
from hazeline.operators.linear import MAX_TASK_LINKS
from hazeline.operators.spatial import (
    compute_location_positions,
    find_neighbours_within,
)
from hazeline.sources.archive import Archive


def location_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's position, paired with every other location within two kilometres."""
    return find_neighbours_within(
        compute_location_positions(Archive(spark, data_dir).readings())
    )


def location_gas_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas site assigned to each location and the distance to it."""
    archive = Archive(spark, data_dir)
    return geography.assign_sites(
        compute_location_positions(archive.readings()), archive.observations()
    )


def gold_aqi_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly AQI using observations from each location's nearest gas site."""
    archive = Archive(spark, data_dir)
    sites = location_gas_sites(spark, data_dir)
    return geography.compute_nearest_site_aqi(
        archive.device_hours(), archive.observations(), sites
    )


def gold_aqi_best_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly AQI without outage artefacts: use the nearest gas site, fill short gaps and skip remaining nulls."""
    archive = Archive(spark, data_dir)
    sites = location_gas_sites(spark, data_dir)
    filled_df = gases.fill_hourly_observations(archive.observations())
    return geography.compute_nearest_site_aqi(
        archive.device_hours(), filled_df, sites, missing="skip"
    )


def reading_gas_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the latest observation from its nearest gas site."""
    archive = Archive(spark, data_dir)
    sites = location_gas_sites(spark, data_dir)
    return geography.with_latest_gas(
        merge_reading_versions(archive.readings("landed_at")),
        archive.observations(),
        sites,
    )


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a location was far more polluted than its neighbours."""
    archive = Archive(spark, data_dir)
    return geography.find_spatial_outliers(
        archive.location_hours(), compute_location_positions(archive.readings())
    )


def aqi_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily AQI by grid cell at three zoom levels."""
    archive = Archive(spark, data_dir)
    return geography.aggregate_aqi_by_grid_cell(
        archive.gold(), compute_location_positions(archive.readings())
    )


def pm25_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a regular grid for heat maps."""
    archive = Archive(spark, data_dir)
    return geography.interpolate_pm25_grid(
        archive.location_hours(), compute_location_positions(archive.readings())
    )


def smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spatially or temporally adjacent polluted location-hours into regional events."""
    archive = Archive(spark, data_dir)
    return network.find_regional_events(
        archive.location_hours(), compute_location_positions(archive.readings())
    )


def monitor_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's nearest reference monitor by hop count in the neighbour graph."""
    archive = Archive(spark, data_dir)
    return network.compute_hops_to_monitors(
        compute_location_positions(archive.readings()), archive.table("monitor_hours")
    )


def silent_location_infill(
    spark: SparkSession, data_dir: str, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Impute daily PM2.5 at locations with insufficient data, using their neighbours' measurements."""
    archive = Archive(spark, data_dir)
    return network.impute_from_neighbours(
        archive.location_hours(),
        compute_location_positions(archive.readings()),
        max_task_links,
    )
