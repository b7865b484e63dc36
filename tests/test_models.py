"""Tests that models are accurate on holdout data, free of data leakage, and robust to edge-case rows."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from hazeline.models import patterns
from hazeline.queries import learning
from hazeline.schemas import PM2_5, TEMPERATURE
from tests.archives import (
    hours_after_start,
    make_df,
    gas_row,
    to_epoch_nanos,
    generate_edge_case_tables,
    make_sensor_row,
    write_archive,
)
from tests.compare import run_sql_definition, normalize_table

HOLDOUT_START = datetime(2025, 1, 30)


def run(query, spark, data_dir):
    return normalize_table(query(spark, data_dir).toArrow()).to_pandas()


def compute_roc_auc(labels, scores):
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    ranks = scores[has_label].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_finite_in_range(values, most=np.inf):
    assert len(values) > 0
    assert np.isfinite(values).all() and values.between(0, most).all()


def test_six_hour_forecast_beats_persistence_baseline(spark, medium_archive):
    result = run(learning.pm25_six_hour_forecast, spark, medium_archive)
    hourly_pm = pd.DataFrame(
        run_sql_definition(medium_archive, "location_hourly_pm")
    ).query("pm2_5 >= 0")
    pm25 = hourly_pm.set_index(["location_name", "hour_timestamp"])["pm2_5"]
    actuals = pm25.reindex(
        zip(
            result["location_name"],
            result["hour_timestamp"] + pd.Timedelta(hours=6),
            strict=True,
        )
    )
    assert len(result) == (hourly_pm["hour_timestamp"] >= HOLDOUT_START).sum()
    np.testing.assert_array_equal(result["actual"], actuals)
    errors = (
        np.log1p(result[["forecast", "pm2_5"]])
        .sub(np.log1p(result["actual"]), axis=0)
        .abs()
        .mean()
    )
    assert errors["forecast"] <= 0.95 * errors["pm2_5"]


def test_next_day_warning_forecast_meets_auc_threshold(spark, large_archive):
    result = run(learning.warning_next_day_forecast, spark, large_archive)
    assert compute_roc_auc(result["warning_tomorrow"], result["probability"]) >= 0.75


def test_calibration_reduces_error_against_reference_monitors(spark, medium_archive):
    result = run(learning.sensor_calibration_model, spark, medium_archive)
    errors = (
        result[["calibrated", "avg_pm2_5"]]
        .sub(result["reference"], axis=0)
        .abs()
        .median()
    )
    assert result["hour_timestamp"].min() >= HOLDOUT_START
    assert errors["calibrated"] <= 0.75 * errors["avg_pm2_5"]


def test_imputation_median_error_is_within_ten_percent(spark, medium_archive):
    result = run(learning.pm25_gap_imputation, spark, medium_archive)
    holdout = result[
        (result["hour_timestamp"] >= HOLDOUT_START) & (result["avg_pm2_5"] > 0)
    ]
    assert (holdout["estimate"] / holdout["avg_pm2_5"] - 1).abs().median() <= 0.1
    assert result["imputed"].any() and result["imputed"].equals(
        result["avg_pm2_5"].isna()
    )


def test_supervised_and_unsupervised_models_detect_faults(spark, medium_archive):
    result = run(learning.device_fault_classifier, spark, medium_archive)
    assert compute_roc_auc(result["faulty"], result["probability"]) >= 0.85
    result = result.merge(run(learning.device_anomaly_scores, spark, medium_archive))
    assert compute_roc_auc(result["faulty"], result["score"]) >= 0.85


def test_faulty_temperature_sensor_has_highest_anomaly_score(spark, tmp_path):
    readings = [
        make_sensor_row(
            step / 2,
            10 + step % 5,
            name=name,
            **{TEMPERATURE: 45 if (name, step // 48) == ("c", 2) else 4},
        )
        for name in "abcdef"
        for step in range(5 * 48)
    ]
    scores = run(
        learning.device_anomaly_scores,
        spark,
        write_archive(tmp_path, sensor_readings=readings),
    )
    top_anomaly = scores.loc[scores["score"].idxmax()]
    assert (
        len(scores),
        top_anomaly["name"],
        top_anomaly["date"],
        top_anomaly["main_symptom"],
    ) == (30, "c", hours_after_start(48).date(), "temperature_shift")


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write two edge-case archives with altered holdout labels. The "readings" one also alters the last day's PM2.5."""
    tables = generate_edge_case_tables()
    for row in tables["sensor_readings"]:
        if (
            to_epoch_nanos(hours_after_start(96))
            <= (row["time_nano"] or "")
            < to_epoch_nanos(hours_after_start(120))
            and row[PM2_5] is not None
        ):
            row[PM2_5] = "77"
    for row in tables["monitor_hours"]:
        row["pm2_5"] = (
            500 if row["hour_timestamp"] >= hours_after_start(24) else row["pm2_5"]
        )
    for row in tables["device_checks"]:
        row["faulty"] = (
            True if row["check_date"] >= hours_after_start(24).date() else row["faulty"]
        )
    tables_with_original_readings = tables | {
        "sensor_readings": generate_edge_case_tables()["sensor_readings"]
    }
    return {
        "readings": write_archive(tmp_path_factory.mktemp("readings"), **tables),
        "labels": write_archive(
            tmp_path_factory.mktemp("labels"), **tables_with_original_readings
        ),
    }


@pytest.mark.parametrize(
    ("query", "changed", "output", "unaffected"),
    [
        (
            learning.pm25_six_hour_forecast,
            "readings",
            "forecast",
            "hour_timestamp < '2025-02-02'",
        ),
        (
            learning.warning_next_day_forecast,
            "readings",
            "probability",
            "date.astype('str') < '2025-02-02'",
        ),
        (learning.pm25_gap_imputation, "readings", "estimate", "name == name"),
        (learning.sensor_calibration_model, "labels", "calibrated", "name == name"),
        (learning.device_fault_classifier, "labels", "probability", "name == name"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, odd_archive, other_future, query, changed, output, unaffected
):
    baseline, perturbed = (
        run(query, spark, data_dir) for data_dir in (odd_archive, other_future[changed])
    )
    assert_finite_in_range(
        baseline[output], most=1 if output == "probability" else np.inf
    )
    sort_keys = [
        column
        for column in ("location_name", "name", "hour_timestamp", "date")
        if column in baseline
    ]
    baseline, perturbed = (
        result.query(unaffected).sort_values(sort_keys)[output]
        for result in (baseline, perturbed)
    )
    np.testing.assert_allclose(baseline, perturbed, rtol=1e-6)


@pytest.mark.parametrize("archive", ["medium_archive", "odd_archive"])
def test_clusters_converge_with_low_inertia(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    hourly_pm = pd.DataFrame(run_sql_definition(data_dir, "location_hourly_pm")).query(
        "pm2_5 >= 0"
    )
    mean_log_pm25 = (
        np.log1p(hourly_pm["pm2_5"])
        .groupby([hourly_pm["location_name"], hourly_pm["hour_timestamp"].dt.hour])
        .mean()
    )
    profiles = (
        mean_log_pm25.unstack()
        .dropna()
        .apply(lambda profile: profile - profile.mean(), axis=1)
    )
    result = (
        run(learning.location_profile_clusters, spark, data_dir)
        .set_index("location_name")
        .sort_index()
    )
    centroids = profiles.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    np.testing.assert_allclose(result["distance"], distances.min(axis=1), atol=1e-9)
    assert (result["distance"] ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_produce_fewer_clusters(spark, tmp_path):
    readings = [
        make_sensor_row(
            hour, 10 + hour * (location_id % 2), location_name=str(location_id)
        )
        for location_id in range(6)
        for hour in range(24)
    ]
    result = run(
        learning.location_profile_clusters,
        spark,
        write_archive(tmp_path, sensor_readings=readings),
    )
    assert sorted(result["cluster"].value_counts()) == [3, 3]
    assert result["distance"].max() < 1e-9


def test_recovers_synthetic_source_signatures(spark, tmp_path):
    rng = np.random.default_rng(1)
    signatures = np.array(
        [[9, 3, 0, 300, 0, 0, 8], [0, 1, 9, 0, 40, 0, 0], [0, 0, 0, 20, 0, 70, 0]]
    )
    rows = [
        (
            str(dominant_source),
            *(
                (
                    rng.exponential(size=3)
                    * np.where(np.arange(3) == dominant_source, 1, 0.02)
                )
                @ signatures
            ),
        )
        for dominant_source in range(3)
        for _ in range(200)
    ]
    mixtures_df = make_df(
        spark,
        ", ".join(
            ["location_name string", *(f"{name} double" for name in patterns.SPECIES)]
        ),
        rows,
    )
    patterns.train_source_signatures(mixtures_df, f"{tmp_path}/model")
    shares = patterns.compute_source_shares(mixtures_df, f"{tmp_path}/model").toPandas()
    top_sources = shares.loc[shares.groupby("location_name")["share"].idxmax()]
    assert top_sources["source"].nunique() == 3 and top_sources["share"].min() > 0.85
    scaled_signatures = signatures / signatures.sum(axis=0)
    np.testing.assert_allclose(
        top_sources[list(patterns.SPECIES)],
        scaled_signatures / scaled_signatures.sum(axis=1, keepdims=True),
        atol=0.08,
    )


def test_source_shares_sum_to_one_on_edge_case_data(spark, odd_archive):
    result = run(learning.pollution_source_factors, spark, odd_archive)
    assert_finite_in_range(result["share"], most=1)
    np.testing.assert_allclose(result.groupby("location_name")["share"].sum(), 1)
    np.testing.assert_allclose(result[list(patterns.SPECIES)].sum(axis=1), 1)


def test_source_factors_include_hours_with_missing_species(spark, tmp_path):
    readings = [make_sensor_row(hour, 10 + hour) for hour in range(9)]
    readings += [make_sensor_row(9, 4000, pms7003measurement_pm100atmo=5000)]
    readings += [make_sensor_row(0, None, location_name="Adrift", location_latitude=99)]
    data_dir = write_archive(
        tmp_path,
        sensor_readings=readings,
        gas_snapshots=[gas_row(0), gas_row(1, ozone=1e9)],
    )
    per_location = run(learning.pollution_source_factors, spark, data_dir).groupby(
        "location_name"
    )
    assert per_location["hours"].max().to_dict() == {"Park": 10, "Adrift": 1}
    np.testing.assert_allclose(per_location["share"].sum(), 1)


def test_fitting_without_labels_warns(spark, empty_archive):
    with pytest.warns(UserWarning, match="no labelled rows"):
        learning.pm25_gap_imputation(spark, empty_archive)
