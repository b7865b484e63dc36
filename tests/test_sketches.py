"""Test that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from hazeline.queries.air import approx_pm_percentiles
from hazeline.queries.operations import approx_active_devices, approx_frequent_values
from hazeline.schemas import PARTICULATES, WEATHER
from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    run_duckdb_query,
    collect_rows,
)


@pytest.fixture(params=["medium_archive", "odd_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, archive):
    groups = defaultdict(list)
    for reading in run_sql_definition(archive, "readings"):
        for pollutant, column in {
            "PM1.0": "pm1_0",
            "PM2.5": "pm2_5",
            "PM10": "pm10_0",
        }.items():
            if reading[column] is not None:
                groups[reading["location_name"], pollutant].append(reading[column])
    for row in collect_rows(approx_pm_percentiles(spark, archive)):
        values = sorted(groups.pop((row["location_name"], row["pollutant"])))
        assert row["value_count"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p98": 0.98}.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            rank_tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, archive):
    readings = [
        (row["date"], row["name"], row["time_nano"])
        for row in run_sql_definition(archive, "readings")
    ]
    estimates = collect_rows(approx_active_devices(spark, archive))
    assert {row["date"]: row["readings"] for row in estimates} == Counter(
        day for day, *_ in readings
    )
    for row in estimates:
        for suffix, window_days in {"": 1, "_7d": 7}.items():
            distinct_keys = {
                (device, time)
                for day, device, time in readings
                if 0 <= (row["date"] - day).days < window_days
            }
            assert row[f"distinct_readings{suffix}"] == pytest.approx(
                len(distinct_keys), rel=0.05, abs=2
            )
            assert row[f"devices{suffix}"] == pytest.approx(
                len({device for device, _ in distinct_keys}), rel=0.05, abs=2
            )


def test_frequent_values_match_exact_counts_at_half_percent_support(spark, archive):
    raw_readings = run_duckdb_query(archive, "FROM sensor_readings")
    expected = []
    for column in PARTICULATES + WEATHER:
        counts = Counter(raw_readings[column].drop_null().to_pylist())
        total = counts.total()
        expected += [
            (column, value, total, count)
            for value, count in counts.items()
            if 200 * count >= total
        ]
    assert_same_rows(approx_frequent_values(spark, archive), expected)
