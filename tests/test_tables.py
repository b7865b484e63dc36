"""Tests for table writes, idempotent retries after an interruption, and compaction."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from hazeline.plans.compaction import compact, get_partition_file_stats
from hazeline.schemas import DATE, LONG, schema_of
from hazeline.sources.paths import StoragePath
from hazeline.sources.tables import NULL_PARTITION, Table
from tests.archives import make_df
from tests.compare import assert_same_rows, list_data_files
from tests.stops import stopped_at
from tests.usage import capture_tasks

SCHEMA = schema_of(value=LONG, date=DATE)
MONDAY = date(2025, 1, 27)
TUESDAY = date(2025, 1, 28)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


def rows(table, *records):
    return lambda: make_df(table.spark, SCHEMA, list(records))


def test_overwrite_preserves_other_partitions(table):
    table.append(rows(table, (1, MONDAY), (2, TUESDAY), (3, None))())
    monday_files = list_data_files(f"{table.path}/date={MONDAY}")
    table.overwrite_partitions(rows(table, (4, TUESDAY))())
    assert_same_rows(table.read(), [(1, MONDAY), (4, TUESDAY), (3, None)])
    assert_same_rows(table.read([NULL_PARTITION, "1999-01-01"]), [(3, None)])
    assert list_data_files(f"{table.path}/date={MONDAY}") == monday_files


def test_append_once_is_idempotent_per_batch(table):
    for batch_id in ("first", "first", "second"):
        table.append_once(batch_id, rows(table, (1, MONDAY)))
    assert_same_rows(table.spark.read.parquet(table.path), [(1, MONDAY)] * 2)
    assert table.batches() == ["first", "second"]
    assert table.changed_by("second") == [str(MONDAY)]


@pytest.mark.parametrize(
    ("step", "target"),
    [("move_to", "/ready/"), ("move_files_to", str(TUESDAY)), ("move_to", "/done/")],
)
def test_append_recovers_from_interruption_at_each_step(table, step, target):
    table.append_once("first", rows(table, (1, MONDAY)))
    make_second_batch = rows(table, (2, MONDAY), (3, TUESDAY))
    with stopped_at(
        StoragePath, step, lambda _, destination: target in str(destination)
    ):
        table.append_once("second", make_second_batch)
    table.append_once("second", make_second_batch)
    assert_same_rows(table.read(), [(1, MONDAY), (2, MONDAY), (3, TUESDAY)])


@pytest.mark.parametrize("target", ["/ready/", "/done/"])
def test_read_modify_write_is_applied_exactly_once(table, target):
    table.append_once("first", rows(table, (1, MONDAY)))

    def double_values():
        return table.read().selectExpr("2 * value AS value", "date")

    with stopped_at(
        StoragePath, "move_to", lambda _, destination: target in str(destination)
    ):
        table.replace_once("double", double_values)
    table.replace_once("double", double_values)
    assert_same_rows(table.read(), [(2, MONDAY)])


def count_files_per_date(table):
    return dict(get_partition_file_stats(table).select("date", "files").collect())


def test_compaction_merges_only_fragmented_partitions(table):
    table.append(rows(table, (1, MONDAY), (2, TUESDAY), (5, None))())
    table.append(rows(table, (1, MONDAY), (6, None))())
    tuesday_files = list_data_files(f"{table.path}/date={TUESDAY}")
    assert compact(table) == [str(MONDAY), NULL_PARTITION]
    assert count_files_per_date(table) == {MONDAY: 1, TUESDAY: 1, None: 1}
    assert_same_rows(
        table.read(), [(1, MONDAY), (1, MONDAY), (2, TUESDAY), (5, None), (6, None)]
    )
    assert list_data_files(f"{table.path}/date={TUESDAY}") == tuesday_files
    assert compact(table) == []


def test_compaction_splits_large_partition_into_multiple_files(table):
    for _ in range(6):
        table.append(rows(table, *((value, MONDAY) for value in range(2000)))())
    compact(table, file_bytes=get_partition_file_stats(table).first()["bytes"] // 4 + 1)
    assert 1 < count_files_per_date(table)[MONDAY] <= 4
    assert table.read().count() == 12000


def test_compaction_writes_at_most_one_file_per_task(table):
    days = [MONDAY + timedelta(days=offset) for offset in range(12)]
    for value in (1, 2):
        table.append(rows(table, *((value, day) for day in days))())
    tasks = capture_tasks(table.spark, lambda: compact(table))
    assert [
        task.rows_received for task in tasks if task.rows_received and task.rows_written
    ] == [2] * len(days)
    assert count_files_per_date(table) == dict.fromkeys(days, 1)


def test_interrupted_partition_overwrite_loses_no_data(table):
    for value in (1, 2):
        table.append(rows(table, (value, MONDAY))())
    with stopped_at(Table, "_publish"):
        compact(table)
    # Simulate the worst-case Spark overwrite failure: the old partition is deleted but not yet replaced.
    shutil.rmtree(Path(table.path, f"date={MONDAY}"))
    table.append_once("next", rows(table, (3, MONDAY)))
    assert_same_rows(table.read(), [(1, MONDAY), (2, MONDAY), (3, MONDAY)])
