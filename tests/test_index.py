"""Tests for the AQI calculation and summaries, using expected values calculated by hand."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import hour

from hazeline.functions import aqi
from hazeline.functions.exact import exact_mean
from hazeline.functions.parsing import parse_as, parse_minute_time
from hazeline.operators.gold import compute_hourly_aqi
from hazeline.operators.silver import conform_schema, to_gas_silver, to_sensor_silver
from hazeline.operators.summary import (
    filter_by_date,
    summarize,
    summarize_by_frequency,
    filter_trailing_hours,
)
from hazeline.schemas import (
    DOUBLE,
    GOLD_AQI,
    INDEX_COLUMNS,
    LONG,
    PM1_0,
    PM10_0,
    TYPED_SENSOR,
)
from tests.archives import hours_after_start, make_df, gas_row, make_sensor_row
from tests.compare import assert_same_rows

# Expected sub-index by concentration (in band units), covering band boundaries, gaps between bands, and caps.
BAND_CASES = {
    aqi.PM25: {
        -1.2: -5,
        0: 0,
        12: 50,
        12.05: 51,
        20: 68,
        35.4: 100,
        35.45: 101,
        55.4: 150,
        55.41: 200,
    },
    aqi.PM10: {
        27: 25,
        54: 50,
        54.5: 51,
        100: 73,
        154: 100,
        155: 101,
        254: 150,
        254.01: 200,
    },
    aqi.NO2: {53: 50, 53.1: 50, 80: 79, 100: 100, 100.1: 150},
    aqi.O3: {
        54: 50,
        54.1: 48,
        70: 100,
        70.1: 98,
        85: 150,
        85.1: 149,
        105: 200,
        105.1: 201,
    },
    aqi.SO2: {35: 50, 35.1: 50, 50: 69, 75: 100, 76: 101, 185: 150, 185.1: 200},
    aqi.CO: {2.2: 25, 4.4: 50, 7: 76, 9.4: 100, 9.5: 150},
}


def assert_expression_cases(spark, input_type, expression, cases):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", expression).collect()) == cases


@pytest.mark.parametrize("scale", BAND_CASES, ids=lambda scale: scale.label)
def test_sub_indices_at_band_boundaries(spark, scale):
    unconverted_scale = aqi.Scale(
        scale.label, "value", scale.index, scale.bands, scale.cap
    )
    assert_expression_cases(
        spark,
        "double",
        aqi.sub_index(unconverted_scale, "value"),
        BAND_CASES[scale] | {None: None},
    )


def test_health_category_upper_bounds_are_inclusive(spark):
    cases = {None: None, -5: "Good", 50: "Good", 50.01: "Moderate", 100: "Moderate"}
    cases |= {150: "Unhealthy for Sensitive Groups", 151: "Unhealthy"}
    assert_expression_cases(spark, "double", aqi.health_category("value"), cases)


def test_double_parsing_accepts_only_finite_decimals(spark):
    malformed = (
        "",
        "NaN",
        "inf",
        "12,5",
        "1d",
        "2F ",
        "0x1p3",
        "1e999",
        "1 2",
        "\x001",
        "1\n2",
        "١",
    )
    valid = {" 7.5\t": 7.5, "1.25E1": 12.5, "+5": 5, "-.5": -0.5, "5.": 5, "1e-999": 0}
    assert_expression_cases(
        spark, "string", parse_as("value", DOUBLE), dict.fromkeys(malformed) | valid
    )


def test_long_parsing_accepts_only_64_bit_integers(spark):
    malformed = ("", "12.9", "12.0", "1e18", "9223372036854775808", "+", "1L", "1\x01")
    valid = {" -12 ": -12, "+007": 7, "9223372036854775807": 2**63 - 1}
    assert_expression_cases(
        spark, "string", parse_as("value", LONG), dict.fromkeys(malformed) | valid
    )


def test_gas_timestamps_require_strict_iso_minute_format(spark):
    malformed = ("2025-01-31T23:00:00", "2025-01-31 23:00", "2025-01-31T23:00\n")
    malformed += ("2025-02-30T10:00", "2025-01-31T24:00")
    cases = dict.fromkeys(malformed) | {"2024-02-29T23:59": "2024-02-29 23:59:00"}
    assert_expression_cases(
        spark, "string", parse_minute_time("value").cast("string"), cases
    )


def test_exact_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = [
        [1.005],
        [-1.005],
        [0.01, 0.02],
        [1.0, -0.99],
        [0.0049995],
        [999999999999.995] * 12 + [0.01],
        [1e12, 3],
    ]
    for size in (1, 2, 3, 4) * 125:
        groups.append(
            [round(rng.uniform(-9, 9), rng.choice((2, 3, 9))) for _ in range(size)]
        )

    def compute_decimal_mean(values):
        decimals = [
            Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for value in values
            if value < 1e12
        ]
        return float(
            (sum(decimals) / len(decimals)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    means_df = (
        make_df(spark, "key int, value double", rows)
        .repartition(5)
        .groupBy("key")
        .agg(exact_mean("value"))
    )
    assert dict(means_df.collect()) == dict(
        enumerate(map(compute_decimal_mean, groups))
    )


def test_conform_schema_adds_missing_and_drops_extra_columns(spark):
    raw_df = make_df(
        spark, "extra int, NAME string, time_nano long", [(1, "wrongly cased", 5)]
    )
    assert_same_rows(conform_schema(raw_df, TYPED_SENSOR), [(5, *[None] * 10)])


def test_nanosecond_timestamps_are_truncated_to_microseconds(spark):
    raw_df = make_df(
        spark,
        "sensor_readings",
        [
            make_sensor_row(0, time_nano="86399999999999"),
            make_sensor_row(0, time_nano="-999"),
        ],
    )
    result = to_sensor_silver(raw_df).selectExpr("string(reading_time)", "string(date)")
    assert_same_rows(
        result,
        [
            ("1970-01-01 23:59:59.999999", "1970-01-01"),
            ("1970-01-01 00:00:00", "1970-01-01"),
        ],
    )


@pytest.mark.parametrize(
    ("missing", "hour_without_gas"),
    [
        ("cap", (150, 200, 201, 150, 201, "Unhealthy", "O3")),
        ("skip", (None, None, None, None, 25, "Good", "PM2.5")),
    ],
)
def test_transforms_raw_rows_to_gold(spark, missing, hour_without_gas):
    raw_rows = [
        make_sensor_row(10.1, 18, **{PM1_0: 5, PM10_0: 26}),
        make_sensor_row(10.6, 22, **{PM1_0: 7, PM10_0: 28}),
        make_sensor_row(11.1, 6, **{PM1_0: "bad"}),
        make_sensor_row(11.1, 1, location_name=""),
        make_sensor_row(11.1, 1, time_nano="bad"),
    ]
    snapshots = [gas_row(10), gas_row(10, ingested_at="later"), gas_row(14)]
    readings_df = to_sensor_silver(make_df(spark, "sensor_readings", raw_rows))
    gold_df = compute_hourly_aqi(
        readings_df, to_gas_silver(make_df(spark, "gas_snapshots", snapshots)), missing
    )
    assert_same_rows(
        gold_df.select(
            hour("hour_timestamp"), *GOLD_AQI.names[3:6], *GOLD_AQI.names[10:19]
        ),
        [
            (10, 6, 20, 27, 68, 25, 10, 3, 28, 3, 68, "Moderate", "PM2.5"),
            (11, None, 6, 27, 25, 25, *hour_without_gas),
        ],
    )


def make_gold_df(spark, rows):
    def make_gold_row(hours, name, final_aqi, pollutant):
        return dict.fromkeys((*INDEX_COLUMNS, "final_aqi"), final_aqi) | {
            "location_name": "Park",
            "name": name,
            "hour_timestamp": hours_after_start(hours),
            "date": hours_after_start(hours).date(),
            "dominant_pollutant": pollutant,
        }

    return make_df(spark, GOLD_AQI, [make_gold_row(*row) for row in rows])


def test_identical_device_values_are_deduplicated_unless_summarized_by_frequency(spark):
    duplicate_rows = [(1, "a", 40, "PM10"), (1, "b", 40, "PM10")]
    gold_df = make_gold_df(
        spark,
        [
            *duplicate_rows,
            (2, "a", 60, "PM2.5"),
            (3, "a", 70, "PM2.5"),
            (4, "a", 80, "PM2.5"),
        ],
    )
    assert_same_rows(
        summarize(gold_df).select("avg_final_aqi", "dominant_pollutant"),
        [(62.5, "PM10")],
    )
    assert_same_rows(
        summarize_by_frequency(gold_df).select("avg_final_aqi", "dominant_pollutant"),
        [(58, "PM2.5")],
    )


def test_trailing_window_includes_lower_bound_and_future_rows(spark):
    gold_df = make_gold_df(
        spark,
        [
            (5, "before", 1, "CO"),
            (6, "start", 1, "CO"),
            (24 * 365 * 200, "future", 1, "CO"),
        ],
    )
    assert_same_rows(
        filter_trailing_hours(gold_df, hours_after_start(30)).select("name"),
        [("start",), ("future",)],
    )
    assert_same_rows(filter_trailing_hours(gold_df).select("name"), [("future",)])
    assert filter_by_date(gold_df, hours_after_start(0).date()).count() == 2
