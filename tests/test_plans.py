"""Test the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from hazeline.operators.corrections import merge_reading_versions
from hazeline.operators.summary import summarize, filter_trailing_hours
from hazeline.plans.refresh import append_feeds, build_gold
from hazeline.queries import air, operations, places, reports
from hazeline.queries.lake import gold_aqi_skip_missing, sensor_csv_by_header
from hazeline.sources.archive import AS_OF, Archive
from tests.archives import make_df, gas_row, make_sensor_row


def get_formatted_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


def test_gold_shuffles_each_feed_once_and_broadcasts_hourly_gas(spark, small_archive):
    gold_df = Archive(spark, small_archive).gold()
    operators = get_plan_operators(gold_df)
    assert (operators.count("Exchange"), operators.count("BroadcastHashJoin")) == (2, 1)
    assert not re.search(
        r"ReadSchema:.*(temperature|object_key|ingested_at)",
        get_formatted_plan(gold_df),
    )


@pytest.mark.parametrize(
    "query",
    [
        sensor_csv_by_header,
        gold_aqi_skip_missing,
        reports.aqi_warnings,
        reports.sql_request_screening,
        operations.device_daily_completeness,
        air.index_restatement,
        air.location_pm_trend,
        air.pm_gas_correlation,
        places.location_neighbours,
        places.reading_gas_asof,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_archive, query
):
    plan = get_formatted_plan(query(spark, small_archive))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|SinglePartition",
        plan,
    )


def test_raw_numeric_columns_are_cast_once(spark, small_archive):
    cast_columns = re.findall(
        r"try_cast\((\w+)#\d+ as (?:bigint|double)",
        get_formatted_plan(Archive(spark, small_archive).readings()),
    )
    assert len(cast_columns) == len(set(cast_columns)) == 6


def test_merging_corrections_shuffles_and_sorts_once(spark, small_archive):
    operators = get_plan_operators(
        merge_reading_versions(Archive(spark, small_archive).readings("landed_at"))
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_daily_ranking_applies_top_n_limit_before_shuffle(spark, small_archive):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_formatted_plan(air.worst_locations_daily(spark, small_archive)),
    )


def test_summary_prunes_old_partitions_and_has_no_window_operator(spark, lake):
    sensor_df = make_df(spark, "sensor_readings", [make_sensor_row(1)])
    gas_df = make_df(spark, "gas_snapshots", [gas_row(1)])
    append_feeds(lake, sensor_df, gas_df, "first")
    build_gold(lake)
    plan = get_formatted_plan(summarize(filter_trailing_hours(lake.gold.read(), AS_OF)))
    assert re.search(r"PartitionFilters: .*date#\d+ >= 2025-02-02", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(hour_timestamp", plan)
    assert "Window" not in plan
