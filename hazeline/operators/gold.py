"""Silver to gold: compute the hourly Air Quality Index for each device."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, to_date, year

from hazeline.functions import aqi
from hazeline.functions.aqi import GAS_SCALES, PM_SCALES, SCALES, MissingPolicy, Scale
from hazeline.functions.exact import exact_mean
from hazeline.functions.times import truncate_to_hour
from hazeline.schemas import GASES, GOLD_AQI, LOCATION_HOUR, PM1_0, PM2_5, PM10_0

# The sensor channel that measures each particle size.
CHANNELS = {"pm1_0": PM1_0, "pm2_5": PM2_5, "pm10_0": PM10_0}

# The year range of a 64-bit nanosecond timestamp, which bounds all reading times.
_READING_YEARS = (1677, 2262)


def compute_hourly_means(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean particulates and any `extra_aggs` per location, device and hour.

    Hours without readings produce no row.
    """
    return readings.groupBy(
        "location_name",
        "name",
        truncate_to_hour("reading_time").alias("hour_timestamp"),
    ).agg(
        count("*").alias("readings"),
        *(exact_mean(column).alias(f"avg_{size}") for size, column in CHANNELS.items()),
        *extra_aggs,
    )


def compute_location_means(device_hours: DataFrame) -> DataFrame:
    """Aggregate particulates per location and hour, weighting all devices equally."""
    return device_hours.groupBy(*LOCATION_HOUR).agg(
        count("*").alias("devices"),
        exact_mean("avg_pm2_5").alias("pm2_5"),
        exact_mean("avg_pm10_0").alias("pm10"),
        F.min("avg_pm2_5").alias("min_pm2_5"),
        F.max("avg_pm2_5").alias("max_pm2_5"),
    )


def gas_precedence() -> Column:
    """Return the sort key for gas observations: timestamp, then gas values, with nulls lowest."""
    return struct("timestamp", *GASES)


def deduplicate_gas_by_hour(
    observations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the gas values of the observation with the highest `gas_precedence` per hour and `by` group, without averaging."""
    return (
        observations.filter(col("timestamp").isNotNull())
        .groupBy(*by, truncate_to_hour("timestamp").alias("hour_timestamp"))
        .agg(F.max(gas_precedence()).alias("chosen"))
        .select(*by, "hour_timestamp", *(f"chosen.{gas}" for gas in GASES))
    )


def with_indices(df: DataFrame, scales: Sequence[Scale]) -> DataFrame:
    """Add the sub-index of each scale, null where its concentration is missing."""
    return df.withColumns(
        {scale.index: aqi.sub_index(scale, scale.concentration) for scale in scales}
    )


def fill_missing_with_cap(df: DataFrame, scales: Sequence[Scale] = SCALES) -> DataFrame:
    """Fill each missing sub-index with its scale's cap."""
    return df.fillna({scale.index: float(scale.cap) for scale in scales})


def join_gas(device_hours: DataFrame, gas_hours: DataFrame) -> DataFrame:
    """Left join gas data on the hour alone, regardless of location.

    `gas_hours` is broadcast because it has at most one row per hour, regardless of network size:
    8,784 a year, and about five million over the full range of reading years.
    """
    gas_in_range = gas_hours.filter(year("hour_timestamp").between(*_READING_YEARS))
    return device_hours.join(broadcast(gas_in_range), "hour_timestamp", "left")


def with_aqi(df: DataFrame, missing: MissingPolicy = "cap") -> DataFrame:
    """Add the AQI, its health category and its dominant pollutant to rows with six sub-indices."""
    if missing not in ("cap", "skip"):
        raise ValueError(f"missing must be 'cap' or 'skip', not {missing!r}.")
    sub_indices = fill_missing_with_cap(df) if missing == "cap" else df
    return sub_indices.withColumn("final_aqi", aqi.final_aqi()).withColumns(
        {
            "aqi_health_category": aqi.health_category("final_aqi"),
            "dominant_pollutant": aqi.dominant_pollutant("final_aqi"),
        }
    )


def compute_hourly_aqi(
    readings: DataFrame, observations: DataFrame, missing: MissingPolicy = "cap"
) -> DataFrame:
    """Build the gold table from both silver tables, with one shuffle of pre-aggregated readings.

    By default a missing measurement scores as its cap, so an hour without gas data has an AQI of 201.
    With `missing="skip"` it is ignored instead. Gas sub-indices are computed before the join, so once
    per hour instead of once per device.
    """
    return compute_aqi_from_means(compute_hourly_means(readings), observations, missing)


def compute_aqi_from_means(
    means: DataFrame, observations: DataFrame, missing: MissingPolicy = "cap"
) -> DataFrame:
    """Build gold rows from hourly device means and gas observations."""
    device_hours = with_indices(means, PM_SCALES)
    gas_hours = with_indices(deduplicate_gas_by_hour(observations), GAS_SCALES)
    return (
        with_aqi(join_gas(device_hours, gas_hours), missing)
        .withColumn("date", to_date("hour_timestamp"))
        .select(*GOLD_AQI.names)
    )
