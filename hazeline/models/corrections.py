"""PM2.5 calibration against reference monitors, and imputation from the other particulate channels."""

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    ln,
    when,
)

from hazeline.functions.parsing import null_if_non_finite
from hazeline.models.fitting import (
    Features,
    clip,
    fit_and_save,
    predict,
    ridge_regression,
)
from hazeline.operators.gold import compute_hourly_means
from hazeline.schemas import DEVICE_HOUR, HUMIDITY, LOCATION_HOUR
from hazeline.scratch import materialize

# Avoids log(0) for zero readings. The offset is far below the devices' resolution.
_LOG_OFFSET = 0.01


def _log_concentration(column: str) -> Column:
    return when(col(column) >= 0, ln(col(column) + _LOG_OFFSET))


def build_calibration_hours(readings: DataFrame, monitor_hours: DataFrame) -> DataFrame:
    """Aggregate weather-enriched readings into device-hours with `humidity` and the monitor's `reference` value.

    Missing device humidity falls back to the location mean, then to the network mean.
    """
    valid_humidity = when(col(HUMIDITY).between(0, 100), col(HUMIDITY))
    device_hours = materialize(
        compute_hourly_means(readings, avg(valid_humidity).alias("own_humidity"))
        .filter(col("avg_pm2_5") >= 0)
        .select(*DEVICE_HOUR, "avg_pm2_5", "own_humidity"),
        "hours",
    )
    references = (
        monitor_hours.filter(null_if_non_finite("pm2_5") >= 0)
        .groupBy(*LOCATION_HOUR)
        .agg(expr("avg(DISTINCT pm2_5)").alias("reference"))
    )
    location_means = device_hours.groupBy(*LOCATION_HOUR).agg(
        avg("own_humidity").alias("local_humidity")
    )
    # Small enough to broadcast: one row per hour.
    network = broadcast(
        device_hours.groupBy("hour_timestamp").agg(
            avg("own_humidity").alias("network_humidity")
        )
    )
    location_hours = location_means.join(references, list(LOCATION_HOUR), "left").join(
        network, "hour_timestamp"
    )
    humidity = coalesce("own_humidity", "local_humidity", "network_humidity")
    return device_hours.join(
        materialize(location_hours, "surroundings"), list(LOCATION_HOUR)
    ).select(*DEVICE_HOUR, "avg_pm2_5", "reference", humidity.alias("humidity"))


def _calibration_features() -> Features:
    # Hygroscopic particle growth accelerates near saturation, which a cubic polynomial can capture.
    scaled_humidity = (col("humidity") - 60) / 40
    return {f"dampness_{power}": F.pow(scaled_humidity, power) for power in (1, 2, 3)}


def train_calibration(
    df: DataFrame,
    until: date,
    path: str,
    log_ratio_range: tuple[float, float] = (-1.5, 0.7),
) -> None:
    """Fit the monitor-to-device log ratio on the `build_calibration_hours` rows before `until`.

    Rows outside `log_ratio_range` indicate a device fault rather than bias and are excluded from training.
    """
    log_ratio = _log_concentration("reference") - _log_concentration("avg_pm2_5")
    label = when(log_ratio.between(*log_ratio_range), log_ratio)
    fit_and_save(
        ridge_regression(),
        df.filter(col("hour_timestamp") < until),
        _calibration_features(),
        label,
        path,
    )


def calibrate(df: DataFrame, since: date, path: str) -> DataFrame:
    """Return `calibrated` PM2.5 for each `build_calibration_hours` row from `since` onward."""
    recent = df.filter(col("hour_timestamp") >= since)
    scored = predict(LinearRegressionModel.load(path), recent, _calibration_features())
    calibrated = col("avg_pm2_5") * exp(clip(col("prediction"), -3.0, 3.0))
    return scored.select(
        *DEVICE_HOUR, "avg_pm2_5", "reference", calibrated.alias("calibrated")
    )


def _with_channel_anchor(device_hours: DataFrame) -> DataFrame:
    """Add `anchor`: the mean of log PM1.0 and log PM10, or whichever is available.

    This is the imputation baseline, since PM2.5 lies between the two channels.
    """
    fine, coarse = col("fine"), col("coarse")
    return (
        device_hours.filter(
            col("avg_pm1_0").isNotNull() | col("avg_pm10_0").isNotNull()
        )
        .withColumns(
            {
                "fine": _log_concentration("avg_pm1_0"),
                "coarse": _log_concentration("avg_pm10_0"),
            }
        )
        .withColumn("anchor", coalesce((fine + coarse) / 2, fine, coarse))
    )


def _imputation_features() -> Features:
    fine, coarse = col("fine"), col("coarse")
    return {
        "fine_only": coarse.isNull(),
        "coarse_only": fine.isNull(),
        "spread": clip(coarse - fine, 0.0, 3.0),
    }


def train_imputation(
    device_hours: DataFrame, until: date, path: str, max_coarse_ratio: float = 20
) -> None:
    """Fit the offset of log PM2.5 from the other channels' `anchor` on the device-hours before `until`.

    Each row is augmented with copies that mask one channel, so the model can handle single-channel input.
    Rows whose channels are out of order, or whose PM10 is at least `max_coarse_ratio` times their PM1.0,
    indicate a fault and are excluded from training.
    """
    masked = col("hidden")
    augmented = (
        device_hours.filter(col("hour_timestamp") < until)
        .filter(
            col("avg_pm2_5").between(col("avg_pm1_0"), col("avg_pm10_0"))
            & (col("avg_pm1_0") > 0)
        )
        .filter(col("avg_pm10_0") < max_coarse_ratio * col("avg_pm1_0"))
        .withColumn("hidden", explode(lit(["", "avg_pm1_0", "avg_pm10_0"])))
        .withColumns(
            {
                channel: when(masked != channel, col(channel))
                for channel in ("avg_pm1_0", "avg_pm10_0")
            }
        )
    )
    label = _log_concentration("avg_pm2_5") - col("anchor")
    fit_and_save(
        ridge_regression(),
        _with_channel_anchor(augmented),
        _imputation_features(),
        label,
        path,
    )


def impute_pm25(device_hours: DataFrame, path: str) -> DataFrame:
    """Return a PM2.5 `estimate` for each device-hour with PM1.0 or PM10. `imputed` flags rows missing PM2.5."""
    scored = predict(
        LinearRegressionModel.load(path),
        _with_channel_anchor(device_hours),
        _imputation_features(),
    )
    estimate = greatest(exp(col("anchor") + col("prediction")) - _LOG_OFFSET, lit(0.0))
    return scored.select(
        *DEVICE_HOUR,
        "avg_pm2_5",
        estimate.alias("estimate"),
        col("avg_pm2_5").isNull().alias("imputed"),
    )
