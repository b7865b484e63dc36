"""Machine learning queries. Each model is trained on an archive, saved, reloaded and applied to unseen data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics.geography import get_hourly_gases_by_location
from hazeline.models import corrections, faults, forecasts, patterns
from hazeline.operators.silver import parse_valid_readings
from hazeline.operators.summary import summarize
from hazeline.queries.places import location_gas_sites
from hazeline.schemas import LOCATION_HOUR
from hazeline.scratch import materialize, create_scratch_folder
from hazeline.sources.archive import TRAIN_UNTIL, Archive


def _new_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'models')}/model"


def pm25_six_hour_forecast(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each location's PM2.5 six hours ahead, for every hour after the training period."""
    hourly_df = materialize(
        Archive(spark, data_dir).location_hours().select(*LOCATION_HOUR, "pm2_5"),
        "hours",
    )
    model_path = _new_model_path(spark)
    forecasts.train_pm25_forecast(hourly_df, train_until, model_path)
    return forecasts.forecast_pm25(hourly_df, train_until, model_path)


def warning_next_day_forecast(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability of a warning at each location, for every day after the training period."""
    summaries = materialize(
        summarize(Archive(spark, data_dir).gold(), by=["date"]), "summaries"
    )
    model_path = _new_model_path(spark)
    forecasts.train_warning_forecast(summaries, train_until, model_path)
    return forecasts.forecast_warnings(
        summaries, train_until - timedelta(days=1), model_path
    )


def sensor_calibration_model(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Correct hourly PM2.5 for humidity and bias using a model trained against the reference monitors."""
    archive = Archive(spark, data_dir)
    readings = parse_valid_readings(archive.table("sensor_readings"))
    hourly_df = corrections.build_calibration_hours(
        readings, archive.table("monitor_hours")
    )
    model_path = _new_model_path(spark)
    corrections.train_calibration(hourly_df, train_until, model_path)
    return corrections.calibrate(hourly_df, train_until, model_path)


def pm25_gap_imputation(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Estimate PM2.5 from each device's other channels to impute missing values."""
    hourly_df = materialize(Archive(spark, data_dir).device_hours(), "hours")
    model_path = _new_model_path(spark)
    corrections.train_imputation(hourly_df, train_until, model_path)
    return corrections.impute_pm25(hourly_df, model_path)


def device_fault_classifier(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the fault probability per device and day, using technicians' inspection results as labels."""
    archive = Archive(spark, data_dir)
    fault_metrics = faults.compute_daily_fault_metrics(
        parse_valid_readings(archive.table("sensor_readings"))
    )
    labelled_df = faults.with_fault_labels(
        fault_metrics, archive.table("device_checks")
    )
    model_path = _new_model_path(spark)
    faults.train_fault_classifier(labelled_df, train_until, model_path)
    return faults.classify_faults(labelled_df, train_until, model_path)


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores per device and day from the particulate and weather channels."""
    readings = parse_valid_readings(Archive(spark, data_dir).table("sensor_readings"))
    return faults.compute_anomaly_scores(faults.compute_daily_fault_metrics(readings))


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by the shape of their diurnal PM2.5 profile."""
    return patterns.cluster_locations(
        Archive(spark, data_dir).location_hours(), _new_model_path(spark)
    )


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three source signatures to particulates and gases, and return each location's share of them."""
    archive = Archive(spark, data_dir)
    gases = get_hourly_gases_by_location(
        archive.observations(), location_gas_sites(spark, data_dir)
    )
    mixtures = patterns.build_hourly_mixtures(archive.device_hours(), gases)
    model_path = _new_model_path(spark)
    patterns.train_source_signatures(mixtures, model_path)
    return patterns.compute_source_shares(mixtures, model_path)
