"""Small test cases with expected values calculated by hand, independently of the SQL definitions."""

from hazeline.queries import air, places, reports
from tests.archives import hours_after_start, gas_row, make_sensor_row, write_archive
from tests.compare import assert_same_rows


def write_hourly_pm_archive(tmp_path, pm25_by_hour, **tables):
    readings = [make_sensor_row(hour, value) for hour, value in pm25_by_hour.items()]
    return write_archive(tmp_path, sensor_readings=readings, **tables)


def write_hourly_ozone_archive(tmp_path, ozone_by_hour):
    return write_archive(
        tmp_path,
        gas_snapshots=[
            gas_row(hour, ozone=value) for hour, value in ozone_by_hour.items()
        ],
    )


def expand_daily_to_hourly(values_by_day, hours=18):
    return {
        24 * day + hour: value
        for day, value in values_by_day.items()
        for hour in range(hours)
    }


def test_nowcast_weights_readings_by_elapsed_hours(spark, tmp_path):
    result = air.pm25_nowcast(
        spark, write_hourly_pm_archive(tmp_path, {0: 10, 1: 40, 3: 30, 13: 24, 14: 20})
    )
    assert_same_rows(
        result.drop("location_name"),
        [
            (hours_after_start(0), 1, None, None),
            (hours_after_start(1), 2, 0.5, (40 + 10 / 2) / 1.5),
            (hours_after_start(3), 3, 0.5, (30 + 40 / 4 + 10 / 8) / 1.375),
            (hours_after_start(13), 2, None, None),
            (
                hours_after_start(14),
                3,
                2 / 3,
                (20 + 16 + 30 * (2 / 3) ** 11) / (5 / 3 + (2 / 3) ** 11),
            ),
        ],
    )


def test_episode_spans_midnight_but_ends_at_missing_hour(spark, tmp_path):
    pm25_by_hour = {21: 35.4, 22: 35.5, 23: 55.4, 24: 55.4, 26: 90, 27: 90}
    result = air.pollution_episodes(
        spark, write_hourly_pm_archive(tmp_path, pm25_by_hour)
    )
    assert_same_rows(
        result,
        [
            (
                "Park",
                hours_after_start(22),
                hours_after_start(24),
                3,
                150,
                hours_after_start(23),
                "PM2.5",
            )
        ],
    )


def test_invalid_day_breaks_exceedance_streak(spark, tmp_path):
    pm25_by_hour = expand_daily_to_hourly(
        {0: 50, 1: 36, 3: 50, 4: 35.4}
    ) | expand_daily_to_hourly({2: 99}, hours=17)
    first_day = hours_after_start(0).date()
    expected = [
        ("Park", "PM2.5", 4, 3, 2, 50, first_day),
        ("Park", "PM10", 5, 0, 0, 27, first_day),
    ]
    with_pm10_only_hour = pm25_by_hour | {24 * 2 + 17: None}
    assert_same_rows(
        air.pm_exceedance_days(
            spark, write_hourly_pm_archive(tmp_path, with_pm10_only_hour)
        ),
        expected,
    )


def test_trend_is_robust_to_single_outlier_day(spark, tmp_path):
    # The pairwise slopes are -76, 0, 1, 4/3, 80/3 and 40.
    result = air.location_pm_trend(
        spark,
        write_hourly_pm_archive(
            tmp_path, expand_daily_to_hourly({0: 10, 1: 10, 3: 90, 4: 14})
        ),
    )
    assert_same_rows(result, [("Park", 4, 7 / 6, 4, 1)])


def test_gap_fill_interpolates_only_gaps_up_to_six_hours(spark, tmp_path):
    result = air.gas_gap_fill(
        spark, write_hourly_ozone_archive(tmp_path, {0: 10, 3: None, 7: 80, 15: 0})
    )
    interpolated_rows = [
        (hours_after_start(hour), 10 + 10 * hour, 0 < hour < 7) for hour in range(8)
    ]
    ozone_df = result.filter("gas = 'ozone'").select(
        "hour_timestamp", "value", "filled"
    )
    assert_same_rows(ozone_df, [*interpolated_rows, (hours_after_start(15), 0, False)])


def test_ozone_window_requires_six_values_and_is_assigned_to_start_date(
    spark, tmp_path
):
    # The 22:00 and 23:00 windows contain the first six values, the 00:00 window all seven, and 01:00 the last six.
    ozone_by_hour = dict(
        zip(
            (24, 25, 26, 27, 28, 29, 31), (10, 10, 10, 10, 10, 10.03, 7e12), strict=True
        )
    )
    result = air.ozone_8h_daily_max(
        spark, write_hourly_ozone_archive(tmp_path, ozone_by_hour)
    ).drop("latitude", "longitude")
    expected = [
        (hours_after_start(0).date(), 2, 10.01, hours_after_start(22)),
        (hours_after_start(24).date(), 2, 1_166_666_666_675.01, hours_after_start(25)),
    ]
    assert_same_rows(result, expected, tolerance=0)


def test_best_estimate_fills_short_gas_gaps_and_skips_long_gaps(spark, tmp_path):
    snapshots = [gas_row(0, ozone=200), gas_row(2, ozone=400)]
    result = places.gold_aqi_best_estimate(
        spark,
        write_hourly_pm_archive(tmp_path, {1: 20, 12: 20}, gas_snapshots=snapshots),
    )
    expected = [
        (hours_after_start(1), 300, 201, "O3"),
        (hours_after_start(12), None, 68, "PM2.5"),
    ]
    assert_same_rows(
        result.select("hour_timestamp", "ozone", "final_aqi", "dominant_pollutant"),
        expected,
    )


def test_network_mean_weights_locations_equally(spark, tmp_path):
    readings = [make_sensor_row(0, 20, name=name) for name in "abc"] + [
        make_sensor_row(0, 55.4, location_name="Mill")
    ]
    data_dir = write_archive(
        tmp_path, sensor_readings=readings, gas_snapshots=[gas_row(0)]
    )
    expected = [
        ("Park", 2, 68, 109, -41, -41, *[0] * 5),
        ("Mill", 2, 150, 109, 41, 41, *[0] * 5),
    ]
    assert_same_rows(
        reports.location_network_comparison(spark, data_dir, hours_after_start(24)),
        expected,
    )
