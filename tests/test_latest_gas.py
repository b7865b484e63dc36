"""Tests that the as-of join gives readings their site's latest gas values with minimal shuffling. All data is synthetic."""

import re

import pytest

from hazeline.analytics.geography import with_latest_gas
from hazeline.operators.corrections import merge_reading_versions
from hazeline.queries.definitions import get_definition_sql
from hazeline.queries.places import location_gas_sites, reading_gas_asof
from hazeline.sources.archive import Archive
from tests.archives import (
    hours_after_start,
    gas_row,
    to_epoch_nanos,
    make_sensor_row,
    write_archive,
)
from tests.compare import assert_same_rows, run_duckdb_query
from tests.test_plans import get_plan_operators, get_formatted_plan
from tests.usage import capture_tasks

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def edge_archive(tmp_path):
    boundary_nanos = [
        int(to_epoch_nanos(hours_after_start(hours))) + offset
        for hours in (1, 1.5, 4.5)
        for offset in (-1, 0, 999, 1000)
    ]
    readings = [
        *(
            make_sensor_row(0, time_nano=nanos)
            for nanos in (*boundary_nanos, None, -1, -1000, 2**63 - 1)
        ),
        *[make_sensor_row(2, None, name="repeated")] * 2,
        make_sensor_row(2, name="moved"),
        make_sensor_row(
            2,
            name="moved",
            location_name="Hill",
            location_latitude=50,
            landed_at=hours_after_start(9),
        ),
        make_sensor_row(
            2,
            name="no site",
            location_name="Nowhere",
            location_latitude=0,
            location_longitude=0,
        ),
        make_sensor_row(
            2, name="on the meridian", location_name="Pier", location_longitude=0
        ),
        make_sensor_row(2, name=None),
    ]
    snapshots = [
        *[gas_row(1)] * 2,
        gas_row(1, ozone=61.0),
        gas_row(1.5, ozone=None),
        gas_row(0, time="1970-01-01T00:00"),
        gas_row(2, time=None),
        *(
            gas_row(2, latitude=latitude, ozone=latitude)
            for latitude in (None, 50.0, -70.0)
        ),
        gas_row(1, longitude=0.0),
        gas_row(2, longitude=-0.0),
    ]
    return write_archive(tmp_path, sensor_readings=readings, gas_snapshots=snapshots)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("archive", ["edge_archive", "odd_archive", "empty_archive"])
def test_shuffle_joins_handle_nulls_duplicates_and_edge_cases(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    assert_same_rows(
        reading_gas_asof(spark, data_dir),
        run_duckdb_query(data_dir, get_definition_sql("reading_gas_asof")),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_uses_shuffled_hash_join_without_shuffling_reading_time(spark, edge_archive):
    result = reading_gas_asof(spark, edge_archive)
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", get_formatted_plan(result))
    assert exchange_inputs and not any(
        "reading_time" in columns for columns in exchange_inputs
    )
    assert get_plan_operators(result).count("ShuffledHashJoin") == 1


def test_readings_are_shuffled_once_when_lookups_are_broadcast(spark, edge_archive):
    result = reading_gas_asof(spark, edge_archive)
    assert get_plan_operators(result).count("Exchange") == 1
    assert_same_rows(
        result, run_duckdb_query(edge_archive, get_definition_sql("reading_gas_asof"))
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_validity_intervals_are_not_broadcast_based_on_compressed_size(spark, tmp_path):
    data_dir = write_archive(
        tmp_path,
        sensor_readings=[make_sensor_row(2)],
        gas_snapshots=list(map(gas_row, range(2000))),
    )
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "100k")
    assert (
        get_plan_operators(reading_gas_asof(spark, data_dir)).count("ShuffledHashJoin")
        == 1
    )


def test_observations_from_unmatched_sites_are_not_shuffled(spark, tmp_path):
    unmatched_rows = [gas_row(hour, latitude=-70.0) for hour in range(100)]
    data_dir = write_archive(
        tmp_path,
        sensor_readings=[make_sensor_row(2)],
        gas_snapshots=[gas_row(1), *unmatched_rows],
    )
    archive = Archive(spark, data_dir)
    sites_df = location_gas_sites(spark, data_dir)
    merged_df = merge_reading_versions(archive.readings("landed_at"))
    tasks = capture_tasks(
        spark,
        lambda: with_latest_gas(merged_df, archive.observations(), sites_df).collect(),
    )
    assert sum(task.rows_received for task in tasks) < len(unmatched_rows)
