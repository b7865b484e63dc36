"""Device fault detection: a classifier trained on technician labels, and unsupervised anomaly scoring."""

from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    hour,
    lit,
    percentile_approx,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from hazeline.models.fitting import Features, fit_and_save, predict
from hazeline.schemas import HUMIDITY, PM1_0, PM2_5, PM10_0, PRESSURE, TEMPERATURE
from hazeline.scratch import materialize

# Source column and valid range for each weather channel.
_WEATHER_RANGES = {
    "temperature": (TEMPERATURE, -50, 60),
    "pressure": (PRESSURE, 800, 1100),
    "humidity": (HUMIDITY, 0, 100),
}

# Fault metrics per device-day, each mapped to its smallest meaningful deviation.
SYMPTOMS = {
    "missing_share": 0.05,
    "flat_share": 0.05,
    "roughness": 0.02,
    "variability": 0.05,
    "fine_ratio_shift": 0.05,
    "coarse_ratio_shift": 0.05,
    "level_shift": 0.1,
    "shift_from_peers": 0.1,
    "volume_shift": 0.5,
    "temperature_shift": 2.0,
    "pressure_shift": 3.0,
    "humidity_shift": 5.0,
}


def _compute_daily_device_features(readings: DataFrame) -> DataFrame:
    def log_sql(channel: str) -> str:
        return f"IF({channel} >= 0, log1p({channel}), NULL)"

    device_hours = readings.groupBy("name", "date", hour("reading_time")).agg(
        count("*").alias("readings"),
        F.min(xxhash64("location_name")).alias("place"),
        expr(f"least(count({PM1_0}), count({PM2_5}), count({PM10_0})) AS complete"),
        expr(f"avg({log_sql(PM2_5)}) AS level"),
        expr(
            f"IF(min(time_nano) < max(time_nano), max({log_sql(PM2_5)}) - min({log_sql(PM2_5)}), NULL) AS swing"
        ),
        expr(f"avg({log_sql(PM1_0)} - {log_sql(PM2_5)}) AS fine_ratio"),
        expr(f"avg({log_sql(PM10_0)} - {log_sql(PM2_5)}) AS coarse_ratio"),
        *(
            expr(
                f"avg({column}) FILTER (WHERE {column} BETWEEN {low} AND {high}) AS {name}"
            )
            for name, (column, low, high) in _WEATHER_RANGES.items()
        ),
    )
    return device_hours.groupBy("name", "date").agg(
        F.min("place").alias("place"),
        expr("ln(sum(readings)) AS volume"),
        expr("1 - sum(complete) / sum(readings) AS missing_share"),
        expr("avg(double(swing = 0)) AS flat_share"),
        expr("avg(IF(swing > 2, 2, swing)) AS roughness"),
        expr("stddev_pop(level) AS variability"),
        *(
            avg(name).alias(name)
            for name in ("level", "fine_ratio", "coarse_ratio", *_WEATHER_RANGES)
        ),
    )


def compute_daily_fault_metrics(readings: DataFrame) -> DataFrame:
    """Compute the `SYMPTOMS` metrics per device and date from weather-enriched readings.

    Shifts are relative to the device's own median. Level and weather shifts first subtract the daily
    network mean, so neither a polluted site nor a network-wide smog episode looks like a fault.
    """
    daily = materialize(_compute_daily_device_features(readings), "days")
    network_cols = ("level", *_WEATHER_RANGES)
    # Small enough to broadcast: one row per date.
    network = broadcast(
        daily.groupBy("date").agg(
            *(avg(name).alias(f"network_{name}") for name in network_cols)
        )
    )

    def subtract_device_median(value: Column) -> Column:
        return value - F.median(value).over(Window.partitionBy("name"))

    shifts = daily.join(network, "date").withColumns(
        {
            f"{name}_shift": subtract_device_median(col(name) - col(f"network_{name}"))
            for name in network_cols
        }
        | {
            f"{name}_shift": subtract_device_median(col(name))
            for name in ("fine_ratio", "coarse_ratio", "volume")
        }
    )
    shifts = materialize(shifts, "shifts")
    peer_totals = shifts.groupBy("place", "date").agg(
        F.sum("level_shift").alias("place_total"),
        count("level_shift").alias("place_devices"),
    )
    own_shift = col("level_shift")
    peer_mean = try_divide(col("place_total") - own_shift, col("place_devices") - 1)
    joined = shifts.join(materialize(peer_totals, "peers"), ["place", "date"])
    return joined.withColumn(
        "shift_from_peers", own_shift - zeroifnull(peer_mean)
    ).select("name", "date", *SYMPTOMS)


def with_fault_labels(metrics: DataFrame, checks: DataFrame) -> DataFrame:
    """Add `faulty`: true if any check for the device-day found a fault, else false if any passed, else null."""
    labels = checks.groupBy("name", col("check_date").alias("date")).agg(
        F.max("faulty").alias("faulty")
    )
    return metrics.join(labels, ["name", "date"], "left")


def _features() -> Features:
    particulate_metrics = [
        name for name in SYMPTOMS if name.removesuffix("_shift") not in _WEATHER_RANGES
    ]
    return {name: F.abs(name) for name in particulate_metrics}


def train_fault_classifier(labelled: DataFrame, until: date, path: str) -> None:
    """Train a random forest on labels before `until`. Trees work well since each fault affects a different metric."""
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=5, minInstancesPerNode=2, seed=1
    )
    train_df = labelled.filter(col("date") < until)
    fit_and_save(
        classifier, train_df, _features(), col("faulty"), path, key=["name", "date"]
    )


def classify_faults(labelled: DataFrame, since: date, path: str) -> DataFrame:
    """Predict the fault `probability` for each device-day from `since` onward."""
    scored = predict(
        RandomForestClassificationModel.load(path),
        labelled.filter(col("date") >= since),
        _features(),
    )
    return scored.selectExpr("name", "date", "faulty", "prediction AS probability")


def compute_anomaly_scores(metrics: DataFrame) -> DataFrame:
    """Compute an unsupervised anomaly `score` and `main_symptom` for each device-day.

    Each metric is converted to an absolute robust z-score using its median and IQR over all device-days.
    `score` is the Euclidean norm of these z-scores, and `main_symptom` names the largest.
    """
    quartiles = metrics.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in SYMPTOMS)
    ).first()
    z_scores = {}
    for name, min_scale in SYMPTOMS.items():
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        # The IQR of a normal distribution is 1.349 standard deviations.
        z_scores[name] = zeroifnull(
            F.abs(col(name) - median) / max((q3 - q1) / 1.349, min_scale)
        )
    top_metric = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("symptom"))
            for name in SYMPTOMS
        )
    )
    return metrics.withColumns(z_scores).select(
        "name",
        "date",
        expr(f"sqrt({' + '.join(f'{name} * {name}' for name in SYMPTOMS)})").alias(
            "score"
        ),
        top_metric["symptom"].alias("main_symptom"),
    )
