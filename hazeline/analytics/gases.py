"""Gas time series per polled site, and correlations between gases and particulates."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from hazeline.functions.times import (
    hourly_window,
    from_epoch_hour,
    to_epoch_hour,
    truncate_to_hour,
    timestamp_literal,
    with_hour_number,
)
from hazeline.operators.gold import join_gas, deduplicate_gas_by_hour
from hazeline.schemas import GASES

_POINT_COLUMNS = ("latitude", "longitude")


def deduplicate_hourly_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate to one observation per site and hour, dropping rows with missing coordinates."""
    return deduplicate_gas_by_hour(
        observations.dropna(subset=_POINT_COLUMNS), by=_POINT_COLUMNS
    )


def fill_gaps(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly series per site and gas, with short gaps linearly interpolated and flagged as `filled`."""
    series_window = hourly_window(*_POINT_COLUMNS, "gas")
    hour = col("hour")
    hours_to_next = col("hours_to_next")
    step = col("step")
    last_step = when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(0)
    interpolated = (
        col("value") + (col("next_value") - col("value")) * step / hours_to_next
    )
    return (
        with_hour_number(deduplicate_hourly_observations(observations))
        .unpivot([*_POINT_COLUMNS, "hour"], list(GASES), "gas", "value")
        .filter(col("value").isNotNull())
        .withColumns(
            {
                "hours_to_next": lead(hour).over(series_window) - hour,
                "next_value": lead("value").over(series_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            *_POINT_COLUMNS,
            "gas",
            from_epoch_hour(hour + step).alias("hour_timestamp"),
            when(step > 0, interpolated).otherwise(col("value")).alias("value"),
            (step > 0).alias("filled"),
        )
    )


def compute_daily_max_ozone(
    observations: DataFrame, window_hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute each site's daily maximum 8-hour rolling ozone mean. Windows are assigned to their start date."""
    window = F.window("hour_timestamp", f"{window_hours} hours", "1 hour")
    # The decimal type holds 28 integer digits. Average the higher-order part of each double separately to avoid overflow.
    decimal_mean_sql = "round(avg(CAST(ozone % 1e27 AS DECIMAL(34, 6))), 2)"
    mean = expr(f"double({decimal_mean_sql}) + avg(ozone - ozone % 1e27)")
    return (
        deduplicate_hourly_observations(observations)
        .filter(col("ozone").isNotNull())
        .groupBy(*_POINT_COLUMNS, window["start"].alias("window_start"))
        .agg(count("*").alias("hours"), mean.alias("mean"))
        .filter(col("hours") >= min_hours)
        .groupBy(*_POINT_COLUMNS, to_date("window_start").alias("date"))
        .agg(
            count("*").cast("int").alias("valid_windows"),
            F.max("mean").alias("max_ozone_8h"),
            F.min(struct(-col("mean"), "window_start"))["window_start"].alias(
                "window_start"
            ),
        )
    )


def compute_pm_gas_correlations(
    location_hours: DataFrame,
    observations: DataFrame,
    lags: Sequence[int] = (0, 1, 3, 6),
    min_pairs: int = 12,
) -> DataFrame:
    """Compute the Pearson correlation of each location's PM2.5 with each lagged gas. Lags are in hours, not rows."""
    gas_structs = array(
        *(
            struct(lit(gas).alias("gas"), "lag_hours", col(gas).alias("concentration"))
            for gas in GASES
        )
    )
    # Collect every gas and lag into one array to keep a single row per hour.
    lagged_gases = (
        deduplicate_gas_by_hour(observations)
        .withColumn("lag_hours", explode(lit(list(lags))))
        .groupBy(
            from_epoch_hour(to_epoch_hour() + col("lag_hours")).alias("hour_timestamp")
        )
        .agg(flatten(collect_list(gas_structs)).alias("earlier"))
    )
    has_variance = expr(
        "min(pm2_5) < max(pm2_5) AND min(concentration) < max(concentration)"
    )
    # The built-in `corr` fails with a division by zero when either column is constant.
    correlation_sql = "try_divide(covar_pop(pm2_5, concentration), stddev_pop(pm2_5) * stddev_pop(concentration))"
    coefficient = expr(f"greatest(-1D, least(1D, {correlation_sql}))")
    return (
        join_gas(location_hours.filter(col("pm2_5").isNotNull()), lagged_gases)
        .select("location_name", "pm2_5", inline("earlier"))
        .filter(col("concentration").isNotNull())
        .groupBy("location_name", "gas", "lag_hours")
        .agg(
            count("*").alias("pairs"),
            when(has_variance, coefficient).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def find_feed_gaps(
    observations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find runs of hours from `start` to `end` in which a gas is missing, causing gold to score it at its cap."""
    hours = sequence(
        truncate_to_hour(timestamp_literal(start)),
        timestamp_literal(end - timedelta(microseconds=1)),
        expr("INTERVAL 1 HOUR"),
    )
    calendar = observations.sparkSession.range(1).select(
        explode(hours).alias("hour_timestamp")
    )
    return (
        with_hour_number(join_gas(calendar, deduplicate_gas_by_hour(observations)))
        .unpivot(["hour", "hour_timestamp"], list(GASES), "gas", "value")
        .filter(col("value").isNull())
        .withColumn("gap", col("hour") - row_number().over(hourly_window("gas")))
        .groupBy("gas", "gap")
        .agg(
            F.min("hour_timestamp").alias("start_hour"),
            F.max("hour_timestamp").alias("end_hour"),
            count("*").alias("hours"),
        )
        .drop("gap")
    )


def fill_hourly_observations(observations: DataFrame) -> DataFrame:
    """Apply `fill_gaps` and pivot back to wide format: one row per site and hour, with a column for each gas."""
    grouped = fill_gaps(observations).groupBy(
        *_POINT_COLUMNS, col("hour_timestamp").alias("timestamp")
    )
    return grouped.agg(
        *(F.max(when(col("gas") == gas, col("value"))).alias(gas) for gas in GASES)
    )
