"""Test that partitioned writes stream rows to files instead of buffering all of a task's rows for a sort."""

from datetime import date, timedelta

import pyarrow.parquet as pq

from hazeline.schemas import DATE, LONG, schema_of
from hazeline.session import ordered_writes
from hazeline.sources.tables import Table
from tests.archives import make_df
from tests.compare import assert_same_rows, list_data_files
from tests.usage import capture_tasks

SCHEMA = schema_of(value=LONG, date=DATE)


def make_interleaved_rows(days):
    return [
        (value, date(2025, 1, 1) + timedelta(days=value % days)) for value in range(500)
    ]


def test_append_does_not_buffer_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    rows = [*make_interleaved_rows(days=20), (0, None)]
    tasks = capture_tasks(
        spark,
        lambda: table.append(make_df(spark, SCHEMA, rows).coalesce(1), clustered=True),
    )
    assert [
        (task.rows_written, task.memory) for task in tasks if task.rows_written
    ] == [(len(rows), 0)]
    assert_same_rows(table.read(), rows)


def test_writes_one_file_per_partition_when_open_file_limit_is_exceeded(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA)
    rows = make_interleaved_rows(days=50)
    table.append(make_df(spark, SCHEMA, rows).coalesce(1), clustered=True)
    assert len(list_data_files(table.path)) == 50
    assert_same_rows(table.read(), rows)


def test_ordered_writes_preserve_row_order_in_many_partitions_when_spilling(
    spark, tmp_path
):
    sorted_df = (
        spark.range(5000, numPartitions=1)
        .selectExpr("id", "id % 50 AS part")
        .sortWithinPartitions("part", "id")
    )
    original_conf = spark.conf.getAll
    context_conf = spark._jsc.sc().conf()
    context_conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "30")
    try:
        with ordered_writes(spark):
            sorted_df.write.parquet(str(tmp_path / "parts"), partitionBy="part")
    finally:
        context_conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    )
    assert ids_per_file == [list(range(partition, 5000, 50)) for partition in range(50)]
    assert spark.conf.getAll == original_conf
