"""Particulate time series analytics: rolling means, daily exceedances, diurnal profiles and trends.

Windows run over hourly or daily aggregates, so partition size is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    median,
    size,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    unix_date,
    weekday,
    when,
)

from hazeline.analytics.devices import MIN_HOURS_PER_DAY
from hazeline.functions.aqi import PM10, PM25, sub_index
from hazeline.functions.exact import exact_mean, to_hundredths
from hazeline.functions.times import hourly_window, with_hour_number
from hazeline.schemas import DEVICE_HOUR, HUMIDITY, LOCATION_HOUR, PM2_5, TEMPERATURE

# Concentrations above which the sub-index exceeds 100.
PM25_LIMIT = PM25.bands[1].c_hi
PM10_LIMIT = PM10.bands[1].c_hi


def compute_rolling_24h_means(device_hours: DataFrame) -> DataFrame:
    """Compute trailing 24-hour means and sub-indices per device-hour; null if too few hours have data."""
    window_24h = hourly_window("location_name", "name").rangeBetween(-23, 0)
    counts, means, indices = {}, {}, {}
    for pollutant, scale in {"pm25": PM25, "pm10": PM10}.items():
        hour_count = count(scale.concentration).over(window_24h)
        mean = (
            F.round(
                try_divide(
                    F.sum(to_hundredths(scale.concentration)).over(window_24h),
                    hour_count,
                )
            )
            / 100
        )
        counts[f"{pollutant}_hours"] = hour_count.cast("int")
        means[f"{pollutant}_24h"] = when(hour_count >= MIN_HOURS_PER_DAY, mean)
        indices[f"{pollutant}_index_24h"] = sub_index(scale, f"{pollutant}_24h")
    rolling_df = (
        with_hour_number(device_hours).withColumns(counts | means).withColumns(indices)
    )
    return rolling_df.select(*DEVICE_HOUR, *counts, *means, *indices)


def compute_nowcast(location_hours: DataFrame) -> DataFrame:
    """Compute the PM2.5 NowCast, a 12-hour mean that weights recent hours more as variability increases."""
    location_window = hourly_window("location_name")
    window_12h = location_window.rangeBetween(-11, 0)
    min_value = F.min("usable").over(window_12h)
    max_value = F.max("usable").over(window_12h)
    weight = when(max_value == 0, 1.0).otherwise(
        greatest(min_value / max_value, lit(0.5))
    )
    history_entry = when(col("usable").isNotNull(), struct("hour", "usable"))

    def weighted_sum_sql(term: str) -> str:
        return f"aggregate(history, 0D, (total, past) -> total + {term} * pow(weight, hour - past.hour))"

    return (
        with_hour_number(location_hours)
        .withColumn("usable", when(col("pm2_5") >= 0, col("pm2_5")))
        .withColumns(
            {
                "history": collect_list(history_entry).over(window_12h),
                "weight": when(
                    count("usable").over(location_window.rangeBetween(-2, 0)) >= 2,
                    weight,
                ),
            }
        )
        .select(
            *LOCATION_HOUR,
            size("history").alias("hours_used"),
            "weight",
            expr(
                f"try_divide({weighted_sum_sql('past.usable')}, {weighted_sum_sql('1')})"
            ).alias("nowcast"),
        )
    )


def valid_days(
    hourly_df: DataFrame,
    value_col: str = "pm2_5",
    group_cols: Sequence[str] = ("location_name",),
) -> DataFrame:
    """Compute the daily mean of `value_col` for dates with enough non-null hourly values."""
    return (
        hourly_df.groupBy(*group_cols, to_date("hour_timestamp").alias("date"))
        .agg(count(value_col).alias("hours"), exact_mean(value_col).alias(value_col))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .drop("hours")
    )


def summarize_exceedances(location_hours: DataFrame) -> DataFrame:
    """Return the exceedance day count, longest streak and worst day per location and pollutant."""
    group_cols = ["location_name", "pollutant"]
    unpivoted_df = location_hours.selectExpr(
        *LOCATION_HOUR,
        f"stack(2, '{PM25.label}', pm2_5, '{PM10.label}', pm10) AS (pollutant, value)",
    )
    limit = when(col("pollutant") == PM25.label, PM25_LIMIT).otherwise(PM10_LIMIT)
    # Gaps and islands: the date minus the running exceedance count is constant within a streak.
    streak_id = unix_date("date") - count_if("exceeds").over(
        Window.partitionBy(*group_cols).orderBy("date")
    )
    return (
        valid_days(unpivoted_df, "value", group_cols)
        .withColumn("exceeds", col("value") > limit)
        .withColumn("streak", streak_id)
        .groupBy(*group_cols, "streak")
        .agg(
            count("*").alias("days"),
            count_if("exceeds").alias("exceeding"),
            F.min(struct(-col("value"), "date", "value")).alias("worst"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("days").alias("valid_days"),
            F.sum("exceeding").alias("exceedance_days"),
            F.max("exceeding").alias("longest_streak"),
            F.min("worst")["value"].alias("worst_value"),
            F.min("worst")["date"].alias("worst_date"),
        )
    )


def compute_diurnal_profile(location_hours: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by location, weekend flag and hour of day. Each group has at most one value per day."""
    return (
        location_hours.filter(col("pm2_5").isNotNull())
        .groupBy(
            "location_name",
            (weekday("hour_timestamp") >= 5).alias("weekend"),
            hour("hour_timestamp").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("hours"),
            exact_mean("pm2_5").alias("mean_pm2_5"),
            median("pm2_5").alias("median_pm2_5"),
            F.max("pm2_5").alias("max_pm2_5"),
        )
    )


def compute_trends(location_hours: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope (median pairwise slope) of daily PM2.5 for each location.

    Pairwise slopes stay in one array per location and are never shuffled. The date range bounds the array
    size: about 66,000 for a year. Each slope is a ratio of integers, so the sort order is exact.
    """
    point = struct(
        unix_date("date").alias("day"), to_hundredths("pm2_5").alias("cents")
    )
    slope_sql = "(later.cents - one.cents) / (later.day - one.day)"
    forward_slopes_sql = (
        f"transform(slice(series, place + 2, int(days)), later -> {slope_sql})"
    )
    return (
        valid_days(location_hours)
        .groupBy("location_name")
        .agg(count("*").alias("days"), sort_array(collect_list(point)).alias("series"))
        .filter(col("days") >= 2)
        .withColumn(
            "slopes",
            expr(
                f"sort_array(flatten(transform(series, (one, place) -> {forward_slopes_sql})))"
            ),
        )
        .selectExpr(
            "location_name",
            "days",
            "(slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 200 AS slope_per_day",
            "aggregate(slopes, 0L, (pairs, slope) -> pairs + int(slope > 0)) AS rising_pairs",
            "aggregate(slopes, 0L, (pairs, slope) -> pairs + int(slope < 0)) AS falling_pairs",
        )
    )


def compute_weather_profile(readings: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by humidity and temperature bin, using readings with all three values in range."""
    pm2_5 = col(PM2_5)
    humidity = col(HUMIDITY)
    temperature = col(TEMPERATURE)
    return (
        readings.filter(
            pm2_5.between(0, 1000)
            & humidity.between(0, 100)
            & temperature.between(-50, 60)
        )
        .groupBy(
            least(floor(humidity / 10) * 10, lit(90))
            .cast("int")
            .alias("humidity_from"),
            (floor(temperature / 5) * 5).cast("int").alias("temperature_from"),
        )
        .agg(
            count("*").alias("readings"),
            count_distinct("name").alias("devices"),
            avg(pm2_5).alias("mean_pm2_5"),
            stddev_samp(pm2_5).alias("stddev_pm2_5"),
        )
    )
