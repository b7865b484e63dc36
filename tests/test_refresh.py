"""Test the refresh pipeline from bronze files to the registered gold table."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, hour

from hazeline.operators.csv_records import filter_csv_files
from hazeline.operators.gold import compute_hourly_aqi
from hazeline.operators.silver import to_sensor_silver
from hazeline.plans import refresh
from hazeline.plans.crawl import crawl, describe_tables
from hazeline.plans.fetch import land_gas_snapshots
from hazeline.plans.lake import Lake
from hazeline.plans.refresh import (
    GOLD_TABLE,
    fetch_and_refresh,
    compute_control_totals,
    load_gas_silver,
    refresh_lake,
)
from hazeline.schemas import GASES, PM2_5, SENSOR_HEADER
from hazeline.sources import bronze
from hazeline.sources.bronze import read_gas_json, read_sensor_csv
from hazeline.sources.gas_service import POLL_COLUMNS, recorded_service
from hazeline.sources.objects import FolderStore, TableStore
from hazeline.sources.paths import StoragePath
from tests.archives import (
    hours_after_start,
    to_csv_text,
    make_df,
    make_poll_row,
    write_file,
    make_sensor_row,
    make_snapshot_json,
)
from tests.compare import assert_same_rows, list_data_files
from tests.stops import stopped_at

FIRST_DAY = hours_after_start(0).date()
SECOND_DAY = hours_after_start(24).date()


def read_hourly_aqi(lake):
    return lake.catalog.table(GOLD_TABLE).select(
        "date", hour("hour_timestamp"), "final_aqi"
    )


def test_csv_columns_are_resolved_by_per_file_header(spark, tmp_path):
    write_file(tmp_path, "29-01-2025/a.csv", to_csv_text([make_sensor_row(0, 1)]))
    write_file(
        tmp_path,
        "29-01-2025/roof units/b.csv",
        to_csv_text([make_sensor_row(0, 2)], ("seq", *SENSOR_HEADER[::-1])),
    )
    write_file(
        tmp_path,
        "30-01-2025/c.csv",
        to_csv_text([make_sensor_row(0, 3)], SENSOR_HEADER[:5]),
    )
    write_file(tmp_path, "30-01-2025/note.txt", "not\ndata")
    store = FolderStore(spark, str(tmp_path))
    df = read_sensor_csv(store, filter_csv_files(store.keys("")))
    assert_same_rows(df.select("name", PM2_5), [("s1", "1"), ("s1", "2"), ("s1", None)])
    with pytest.raises(Exception, match="does not have the standard header"):
        read_sensor_csv(
            store, filter_csv_files(store.keys("")), uniform_headers=True
        ).collect()


@pytest.mark.parametrize("uniform_headers", [False, True])
def test_reads_sensor_file_larger_than_chunk_size(
    spark, tmp_path, monkeypatch, uniform_headers
):
    monkeypatch.setattr(bronze, "PIECE_BYTES", 500)
    csv_text = to_csv_text(
        [make_sensor_row(0, value, location_name='Café, "é"') for value in range(99)],
        lineterminator="\r\n",
    )
    write_file(
        tmp_path,
        "large.csv",
        f"\N{ZERO WIDTH NO-BREAK SPACE}\n{csv_text}1,2,3,short\n{'7,' * 12}long",
    )
    for name, text in {
        "empty.csv": "",
        "blank.csv": "\r\n\n",
        "header.csv": to_csv_text([]).strip(),
    }.items():
        write_file(tmp_path, name, text)
    store = FolderStore(spark, str(tmp_path))
    df = read_sensor_csv(store, store.keys(""), uniform_headers).select(
        "location_name", PM2_5
    )
    assert_same_rows(
        df,
        [
            *(('Café, "é"', str(value)) for value in range(99)),
            ("short", None),
            ("7", "7"),
        ],
    )


@pytest.mark.parametrize("padding", [0, 5 << 20], ids=["small files", "large files"])
def test_gas_reader_detects_json_layout_and_isolates_malformed_lines(
    spark, tmp_path, padding
):
    def add_padding(snapshot):
        return snapshot.replace(":", ":" + " " * padding, 1)

    write_file(
        tmp_path,
        "7/29-01-2025/indented.json",
        add_padding(make_snapshot_json(0, indent=4, ozone=1)),
    )
    write_file(
        tmp_path,
        "two.json",
        f"{make_snapshot_json(0, indent=0, ozone=2)}\n\n{make_snapshot_json(0, indent=2, ozone=3)}",
    )
    well_formed = [
        make_snapshot_json(0, ozone=ozone, time="}\n{", latitude="north")
        for ozone in (4, 5, 6)
    ]
    # Intentionally malformed JSON lines.
    malformed = ['{"ozone": 7, "time": "20', "<html>", '{"ozone":']
    lines = [
        malformed[0],
        add_padding(well_formed[0]),
        malformed[1],
        well_formed[1],
        well_formed[2],
        malformed[2],
    ]
    write_file(tmp_path, "lines.json", "\r\n".join(lines) + "\n")
    store = FolderStore(spark, str(tmp_path))
    result_df = read_gas_json(store, store.keys("")).selectExpr(
        "broken", "IF(broken IS NULL, ozone, NULL) AS ozone"
    )
    assert_same_rows(
        result_df,
        [
            *((None, ozone) for ozone in range(1, 7)),
            *((line, None) for line in malformed),
        ],
    )


def test_quarantines_malformed_gas_line_and_excludes_superseded_snapshot_from_gold(
    spark, lake
):
    for poll_id, ozone in ((1, 300), (2, 10)):
        current = {
            "time": "2025-01-29T10:00",
            **dict.fromkeys(GASES, 1),
            "ozone": ozone,
        }
        responses_df = make_df(
            spark,
            "gas_responses",
            [make_poll_row(poll_id, 10 + poll_id / 3600, {"current": current})],
        )
        land_gas_snapshots(
            lake, responses_df.select(*POLL_COLUMNS), recorded_service(responses_df)
        )
    write_file(
        lake.bronze_gas,
        "v1.0/10:00%20h.json",
        '{"time": "2025-01-29T10:00", "ozone": 999',
    )
    write_file(
        lake.bronze_sensor, "29-01-2025/a.csv", to_csv_text([make_sensor_row(10, 5)])
    )
    refresh_lake(lake)
    assert_same_rows(lake.gold.read().select("ozone", "final_aqi"), [(10, 25)])
    assert_same_rows(
        lake.broken_gas.read().select("file"), [("bronze/gas/v1.0/10:00%20h.json",)]
    )
    assert lake.silver_gas.read().count() == 1


def test_repeated_polls_are_deduplicated_only_within_a_run(lake):
    for name in ("a.json", "b.json"):
        write_file(
            lake.bronze_gas, name, make_snapshot_json(0, indent=2, ingested_at=name)
        )
    load_gas_silver(lake)
    write_file(
        lake.bronze_gas,
        "c.json",
        make_snapshot_json(0) + "\n" + make_snapshot_json(0, time=None),
    )
    load_gas_silver(lake)
    assert_same_rows(
        lake.silver_gas.read().select("date"), [(FIRST_DAY,), (FIRST_DAY,), (None,)]
    )
    assert len(list_data_files(lake.silver_gas.path)) == 3


def test_header_modes_share_processed_file_ledger(lake):
    write_file(
        lake.bronze_sensor, "29-01-2025/a.csv", to_csv_text([make_sensor_row(10)])
    )
    refresh.load_sensor_silver(lake)
    write_file(
        lake.bronze_sensor,
        "29-01-2025/roof/north/b.csv",
        to_csv_text([make_sensor_row(11)]),
    )
    refresh.load_sensor_silver(replace(lake, uniform_headers=True))
    assert_same_rows(
        lake.silver_sensor.read().select(hour("reading_time")), [(10,), (11,)]
    )


@pytest.mark.parametrize("uniform_headers", [False, True])
def test_late_arriving_files_rebuild_only_affected_partitions(spark, uniform_headers):
    lake = Lake.temporary(spark, uniform_headers=uniform_headers)
    assert refresh_lake(lake) == []
    write_file(
        lake.bronze_sensor,
        "29-01-2025/a.csv",
        to_csv_text([make_sensor_row(10, 20), make_sensor_row(34, 20)]),
    )
    write_file(lake.bronze_gas, "a.json", make_snapshot_json(34))
    assert refresh_lake(lake) == [str(FIRST_DAY), str(SECOND_DAY)]
    assert_same_rows(
        read_hourly_aqi(lake), [(FIRST_DAY, 10, 201), (SECOND_DAY, 10, 68)]
    )

    files_before = list_data_files(lake.root)
    assert refresh_lake(lake) == []
    assert list_data_files(lake.root) == files_before

    second_day_files = list_data_files(f"{lake.gold.path}/date={SECOND_DAY}")
    os.utime(
        write_file(lake.bronze_gas, "years late.json", make_snapshot_json(10)),
        (1e9, 1e9),
    )
    assert refresh_lake(lake) == [str(FIRST_DAY)]
    assert_same_rows(read_hourly_aqi(lake), [(FIRST_DAY, 10, 68), (SECOND_DAY, 10, 68)])
    assert list_data_files(f"{lake.gold.path}/date={SECOND_DAY}") == second_day_files
    assert_same_rows(
        lake.gold.read(),
        compute_hourly_aqi(lake.silver_sensor.read(), lake.silver_gas.read()).toArrow(),
    )


@pytest.mark.parametrize(
    "stop",
    [
        (refresh, "append_gas_rows"),
        (refresh, "append_sensor_rows"),
        (
            StoragePath,
            "move_to",
            lambda _, target: "sensor/_journal/done" in str(target),
        ),
        (refresh, "build_gold"),
    ],
    ids=[
        "in the gas load",
        "in the sensor load",
        "after a silver write",
        "before gold",
    ],
)
def test_interrupted_run_resumes_without_data_loss_or_duplicates(spark, lake, stop):
    upload = (
        "29-01-2025/a.csv",
        hours_after_start(0),
        to_csv_text([make_sensor_row(10, 20)] * 2),
    )
    source_store = TableStore(make_df(spark, "source_objects", [upload]))
    current = {"time": "2025-01-29T10:00", **dict.fromkeys(GASES, 1)}
    responses_df = make_df(
        spark, "gas_responses", [make_poll_row(1, 10, {"current": current})]
    )
    sources = (
        source_store,
        "",
        responses_df.select(*POLL_COLUMNS),
        recorded_service(responses_df),
    )
    with stopped_at(*stop):
        fetch_and_refresh(lake, *sources)
    assert lake.gold.partitions() == []
    fetch_and_refresh(lake, *sources)
    assert_same_rows(compute_control_totals(lake), [(FIRST_DAY, 2, 1, 1, 68)])


def test_gold_accepts_externally_written_silver_with_source_column_casing(spark, lake):
    readings_df = to_sensor_silver(
        make_df(spark, "sensor_readings", [make_sensor_row(10, 20)])
    )
    renamed_df = readings_df.withColumnsRenamed(
        {name.lower(): name for name in SENSOR_HEADER}
    )
    renamed_df.write.partitionBy("date").parquet(lake.silver_sensor.path)
    for _ in range(2):
        refresh.build_gold(lake)
        assert_same_rows(
            lake.catalog.table(GOLD_TABLE).select(
                "avg_pm1_0", "avg_pm2_5", "avg_pm10_0"
            ),
            [(5, 20, 27)],
        )


def test_incremental_crawl_discovers_new_tables_and_partitions(spark, lake):
    write_file(
        lake.bronze_sensor, "29-01-2025/a.csv", to_csv_text([make_sensor_row(1, None)])
    )
    assert list(crawl(lake)) == ["bronze_sensor"]
    refresh_lake(lake)
    assert list(crawl(lake)) == ["bronze_sensor", "silver_sensor", GOLD_TABLE]
    assert lake.catalog.table("silver_sensor").count() == 1

    write_file(
        lake.bronze_sensor,
        "30-01-2025/b.csv",
        to_csv_text([make_sensor_row(25)], SENSOR_HEADER[::-1]),
    )
    refresh_lake(lake)
    metadata_df = describe_tables(lake, crawl(lake))
    assert_same_rows(
        metadata_df.filter(col("column_name").isin(PM2_5, "date")),
        [
            ("bronze_sensor", PM2_5, 7, "string", False, 2, 1, 0),
            ("silver_sensor", PM2_5, 7, "double", False, 2, 1, 2),
            ("silver_sensor", "date", 10, "date", True, 2, 2, 2),
            (GOLD_TABLE, "date", 20, "date", True, 2, 2, 2),
        ],
    )


def test_incremental_crawl_reads_only_changed_partitions(spark, lake):
    def write_partition(day, column):
        df = spark.range(1).selectExpr(f"id AS {column}", f"DATE '{day}' AS date")
        df.write.parquet(lake.silver_gas.path, mode="append", partitionBy="date")

    write_partition(FIRST_DAY, "old")
    crawl(lake)
    for name in list_data_files(lake.silver_gas.path):
        Path(lake.silver_gas.path.removeprefix("file:"), name).write_text(
            "spoiled on purpose"
        )
    write_partition(SECOND_DAY, "new")
    crawl(lake)
    assert lake.catalog.table("silver_gas").columns == ["old", "new", "date"]


def test_register_table_does_not_drop_managed_table_with_same_name(spark, lake):
    lake.catalog.register_table(GOLD_TABLE, lake.gold)
    spark.range(3).write.saveAsTable(f"{lake.database}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        lake.catalog.register_table("precious", lake.gold)
    assert lake.catalog.table("precious").count() == 3
