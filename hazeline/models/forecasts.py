"""Per-location forecasts: PM2.5 six hours ahead, and next-day warning probability.

Every feature window ends at or before the current row's time, which prevents look-ahead leakage.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    cos,
    count,
    expm1,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    sin,
    unix_date,
)

from hazeline.functions.aqi import WARNING_THRESHOLD
from hazeline.functions.times import hourly_window, with_hour_number
from hazeline.models.fitting import (
    Features,
    clip,
    fit_and_save,
    predict,
    ridge_regression,
)
from hazeline.schemas import LOCATION_HOUR

HORIZON_HOURS = 6
_WEEK_HOURS = 7 * 24


def _build_labelled_hours(location_hours: DataFrame) -> DataFrame:
    horizon_window = hourly_window("location_name").rangeBetween(
        HORIZON_HOURS, HORIZON_HOURS
    )
    return (
        with_hour_number(
            location_hours.filter(col("pm2_5") >= 0).select(*LOCATION_HOUR, "pm2_5")
        )
        .withColumns({"hour_of_day": hour("hour_timestamp"), "level": log1p("pm2_5")})
        .withColumn("actual", F.max("pm2_5").over(horizon_window))
        .withColumn("change", clip(log1p("actual") - col("level"), -2.0, 2.0))
    )


def _hourly_features() -> Features:
    level = col("level")
    location_window = hourly_window("location_name")
    same_hour_window = hourly_window("location_name", "hour_of_day").rangeBetween(
        -2 * _WEEK_HOURS, -24
    )
    # Down-weight the location's daily seasonality when it is estimated from only a few days.
    seasonal_weight = count("change").over(same_hour_window) / (
        count("change").over(same_hour_window) + 1
    )
    weekly_mean = avg(level).over(location_window.rangeBetween(1 - _WEEK_HOURS, 0))
    angle = col("hour_of_day") * (math.tau / 24)
    return {
        "to_3h_mean": avg(level).over(location_window.rangeBetween(-2, 0)) - level,
        "to_day_mean": avg(level).over(location_window.rangeBetween(-23, 0)) - level,
        "to_week_mean": weekly_mean - level,
        "usual_change": seasonal_weight * avg("change").over(same_hour_window),
        "usual_offset": seasonal_weight
        * (avg(level).over(same_hour_window) - weekly_mean),
        **{
            f"{trig_fn.__name__}_{harmonic}": (1 - seasonal_weight)
            * trig_fn(harmonic * angle)
            for trig_fn in (sin, cos)
            for harmonic in (1, 2)
        },
    }


def train_pm25_forecast(location_hours: DataFrame, until: date, path: str) -> None:
    """Fit the change in log PM2.5 over the forecast horizon on the hours before `until`."""
    train_df = _build_labelled_hours(
        location_hours.filter(col("hour_timestamp") < until)
    )
    fit_and_save(ridge_regression(), train_df, _hourly_features(), col("change"), path)


def forecast_pm25(location_hours: DataFrame, since: date, path: str) -> DataFrame:
    """Return the `forecast` issued at each hour from `since` onward, with the `actual` value where available."""
    scored = predict(
        LinearRegressionModel.load(path),
        _build_labelled_hours(location_hours),
        _hourly_features(),
    )
    forecast = greatest(
        expm1(col("level") + clip(col("prediction"), -30.0, 3.0)), lit(0.0)
    )
    return scored.filter(col("hour_timestamp") >= since).select(
        *LOCATION_HOUR, "pm2_5", "actual", forecast.alias("forecast")
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("location_name").orderBy(unix_date("date"))


def _build_labelled_days(summaries: DataFrame) -> DataFrame:
    level = ln(clip(col("avg_pm25_index"), 5.0, 200.0))
    # Small enough to broadcast: one row per date.
    network = broadcast(
        summaries.groupBy("date").agg(avg(level).alias("network_level"))
    )
    daily = summaries.join(network, "date").withColumns(
        {
            "warning_today": col("avg_final_aqi") > WARNING_THRESHOLD,
            "excess": level - col("network_level"),
        }
    )
    return daily.withColumn(
        "warning_tomorrow",
        F.max("warning_today").over(_daily_window().rangeBetween(1, 1)),
    )


def _daily_features() -> Features:
    """Return features for a location's offset from the network mean.

    This offset persists over time, unlike network-wide effects such as weather and gas data outages.
    """
    return {
        "excess_today": col("excess"),
        "usual_excess": avg("excess").over(_daily_window().rangeBetween(-13, 0)),
    }


def train_warning_forecast(summaries: DataFrame, until: date, path: str) -> None:
    """Train a next-day warning classifier on the daily summaries before `until`."""
    train_df = _build_labelled_days(summaries.filter(col("date") < until))
    classifier = LogisticRegression(family="binomial", regParam=0.02, tol=1e-4)
    fit_and_save(classifier, train_df, _daily_features(), col("warning_tomorrow"), path)


def forecast_warnings(summaries: DataFrame, since: date, path: str) -> DataFrame:
    """Predict the next-day warning `probability` for each daily summary from `since` onward."""
    scored = predict(
        LogisticRegressionModel.load(path),
        _build_labelled_days(summaries),
        _daily_features(),
    )
    return scored.filter(col("date") >= since).selectExpr(
        "location_name",
        "date",
        "warning_today",
        "warning_tomorrow",
        "prediction AS probability",
    )
