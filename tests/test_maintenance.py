"""Tests for repairing the lake after the operator changes source files, and for expiring old date partitions."""

import pytest
from pyspark.sql.functions import hour

from hazeline.plans import repair
from hazeline.plans.crawl import crawl
from hazeline.plans.fetch import import_sensor_files
from hazeline.plans.refresh import (
    GOLD_TABLE,
    build_gold,
    compute_control_totals,
    refresh_lake,
)
from hazeline.plans.repair import repair_lake
from hazeline.plans.retention import expire_silver, compute_retention_totals
from hazeline.schemas import PM2_5
from hazeline.sources.objects import FolderStore, TableStore
from hazeline.sources.tables import NULL_PARTITION, Table
from tests.archives import (
    hours_after_start,
    to_csv_text,
    make_df,
    write_file,
    make_sensor_row,
    make_snapshot_json,
)
from tests.compare import assert_same_rows, list_data_files
from tests.stops import stopped_at

FIRST_DAY, SECOND_DAY, THIRD_DAY = (
    hours_after_start(hours).date() for hours in (0, 24, 48)
)


def make_operator_store(spark, **files):
    rows = [
        (f"29-01-2025/{name}.csv", hours_after_start(0), to_csv_text(readings))
        for name, readings in files.items()
    ]
    return TableStore(make_df(spark, "source_objects", rows))


def test_repair_retracts_only_changed_data_despite_repeated_interruptions(spark, lake):
    shared_row = make_sensor_row(10, 20)
    withdrawn_row = make_sensor_row(30, 9)
    original_source = make_operator_store(
        spark,
        same=[shared_row, make_sensor_row(50)],
        changed=[shared_row, shared_row],
        withdrawn=[withdrawn_row],
    )
    updated_source = make_operator_store(
        spark,
        same=[shared_row, make_sensor_row(50)],
        changed=[make_sensor_row(10, 40)],
        new=[make_sensor_row(11)],
    )
    import_sensor_files(lake, original_source, "")
    refresh_lake(lake)
    crawl(lake)
    third_day_files = list_data_files(f"{lake.silver_sensor.path}/date={THIRD_DAY}")

    for failure_point in (
        (FolderStore, "put_new"),
        (Table, "retire"),
        (repair, "refresh_gold"),
    ):
        with stopped_at(*failure_point):
            repair_lake(lake, updated_source, "")
    assert repair_lake(lake, updated_source, "") == [str(FIRST_DAY), str(SECOND_DAY)]
    assert_same_rows(
        lake.catalog.table("silver_sensor").select(PM2_5), [(20,), (40,), (10,)]
    )
    assert_same_rows(
        lake.catalog.table(GOLD_TABLE).select("date", "avg_pm2_5"),
        [(FIRST_DAY, 30), (THIRD_DAY, 10)],
    )
    assert sorted(list_data_files(lake.bronze_sensor)) == [
        "29-01-2025/changed.csv",
        "29-01-2025/same.csv",
    ]
    assert (
        list_data_files(f"{lake.silver_sensor.path}/date={THIRD_DAY}")
        == third_day_files
    )

    files_after_repair = list_data_files(lake.root)
    assert repair_lake(lake, updated_source, "") == []
    assert list_data_files(lake.root) == files_after_repair
    import_sensor_files(lake, original_source, "")
    assert refresh_lake(lake) == [str(SECOND_DAY)]


def test_repair_rejects_empty_source_unless_allowed(spark, lake, tmp_path):
    import_sensor_files(
        lake, make_operator_store(spark, only=[make_sensor_row(10, 20)]), ""
    )
    unmounted_source = FolderStore(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="all 1 would be withdrawn"):
        repair_lake(lake, unmounted_source, "")
    assert (list(list_data_files(lake.bronze_sensor)), lake.gold.read().count()) == (
        ["29-01-2025/only.csv"],
        1,
    )
    assert repair_lake(lake, unmounted_source, "", allow_empty_source=True) == [
        str(FIRST_DAY)
    ]
    assert lake.silver_sensor.partitions() == lake.gold.partitions() == []


def test_expired_dates_keep_gold_partitions_and_quarantine_late_rows(spark, lake):
    write_file(
        lake.bronze_sensor,
        "a.csv",
        to_csv_text(
            [make_sensor_row(10, 20), make_sensor_row(10, 20), make_sensor_row(34, 20)]
        ),
    )
    write_file(
        lake.bronze_gas,
        "a.json",
        f"{make_snapshot_json(10)}\n{make_snapshot_json(10, time=None)}",
    )
    with stopped_at(Table, "retire"):
        expire_silver(lake, SECOND_DAY)
    assert expire_silver(lake, SECOND_DAY) == [str(FIRST_DAY)]
    assert (lake.silver_sensor.partitions(), lake.silver_gas.partitions()) == (
        [str(SECOND_DAY)],
        [NULL_PARTITION],
    )
    finalized_gold_files = list_data_files(f"{lake.gold.path}/date={FIRST_DAY}")

    write_file(
        lake.bronze_sensor,
        "late.csv",
        to_csv_text([make_sensor_row(11, 99), make_sensor_row(35, 20)]),
    )
    write_file(
        lake.bronze_gas,
        "late.json",
        f"{make_snapshot_json(10, ozone=300)}\n{make_snapshot_json(34)}",
    )
    assert expire_silver(lake, FIRST_DAY) == []
    build_gold(lake, [str(FIRST_DAY)])
    assert list_data_files(f"{lake.gold.path}/date={FIRST_DAY}") == finalized_gold_files
    assert_same_rows(
        lake.late_sensor.read().select(hour("reading_time"), PM2_5), [(11, 99)]
    )
    expected_totals = [
        (FIRST_DAY, 2, 1, 1, 1, 0, 0, 1, 68),
        (SECOND_DAY, 0, 0, 0, 0, 2, 1, 2, 68 + 201),
    ]
    assert_same_rows(compute_retention_totals(lake), expected_totals)
    assert compute_control_totals(lake).count() == 2
