"""Air quality time series queries: AQI statistics, particulates and gases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import air_quality, gases, particulates, sketches
from hazeline.operators.silver import parse_valid_readings
from hazeline.operators.summary import summarize
from hazeline.sources.archive import AS_OF, Archive


def current_aqi_board(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each location's current AQI, day-over-day change and staleness flag."""
    return air_quality.build_aqi_dashboard(Archive(spark, data_dir).gold(), as_of)


def aqi_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AQI statistics and hours per health category by location and day, with subtotals."""
    return air_quality.build_daily_rollup(Archive(spark, data_dir).gold())


def worst_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most polluted locations with their previous day's rank."""
    return air_quality.rank_worst_locations(
        summarize(Archive(spark, data_dir).gold(), by=["date"])
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of unhealthy air at each location."""
    return air_quality.find_pollution_episodes(
        Archive(spark, data_dir).gold(missing="skip")
    )


def capped_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each location's reported pollution comes from missing data defaulting to the AQI cap."""
    return air_quality.audit_capped_aqi(Archive(spark, data_dir).gold(missing="skip"))


def index_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the full AQI history under each of the archive's alternative breakpoint tables."""
    archive = Archive(spark, data_dir)
    return air_quality.recompute_aqi_by_scheme(
        archive.gold(), archive.table("index_bands")
    )


def location_hourly_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hourly particulate series, weighting all devices equally."""
    return Archive(spark, data_dir).location_hours()


def pm_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour particulate means and their indices per device and hour."""
    return particulates.compute_rolling_24h_means(
        Archive(spark, data_dir).device_hours()
    )


def pm25_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 NowCast per location and hour."""
    return particulates.compute_nowcast(Archive(spark, data_dir).location_hours())


def pm_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days on which each location's particulate mean exceeded the limit."""
    return particulates.summarize_exceedances(Archive(spark, data_dir).location_hours())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's typical PM2.5 profile by time of day."""
    return particulates.compute_diurnal_profile(
        Archive(spark, data_dir).location_hours()
    )


def location_pm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's daily PM2.5 trend, robust to outlier days."""
    return particulates.compute_trends(Archive(spark, data_dir).location_hours())


def pm_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 by humidity and temperature, which are available only in the raw layer."""
    return particulates.compute_weather_profile(
        parse_valid_readings(Archive(spark, data_dir).table("sensor_readings"))
    )


def approx_pm_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of each location's particulate readings."""
    return sketches.compute_particulate_percentiles(Archive(spark, data_dir).readings())


def gas_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gas site's hourly series with short gaps filled."""
    return gases.fill_gaps(Archive(spark, data_dir).observations())


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily maximum eight-hour ozone mean per gas site."""
    return gases.compute_daily_max_ozone(Archive(spark, data_dir).observations())


def pm_gas_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each location's PM2.5 with same-hour and lagged values of each gas."""
    archive = Archive(spark, data_dir)
    return gases.compute_pm_gas_correlations(
        archive.location_hours(), archive.observations()
    )
