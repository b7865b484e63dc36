"""Tests that streaming jobs produce the same tables regardless of batch boundaries or interruptions."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeline.operators.silver import to_sensor_silver
from hazeline.plans.curation import merge_corrections, merged_table, quarantine_table
from hazeline.plans.refresh import append_feeds
from hazeline.queries.definitions import get_definition_sql
from hazeline.queries.streams import (
    stream_gold_upsert,
    stream_pm25_alerts,
    stream_sensor_silver,
)
from hazeline.schemas import SILVER_GAS, SILVER_SENSOR
from hazeline.sources.archive import Archive
from hazeline.sources.paths import StoragePath
from hazeline.sources.replay import FeedReplay, replay_feeds
from hazeline.sources.tables import Table
from hazeline.streaming import alerts, batches, devices, layers, statistics
from tests.archives import (
    hours_after_start,
    make_df,
    gas_row,
    make_sensor_row,
    write_archive,
)
from tests.compare import (
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    run_duckdb_query,
)
from tests.stops import stopped_at
from tests.usage import measure_writer_memory, capture_tasks


def make_silver_readings_df(spark, *rows):
    return to_sensor_silver(
        make_df(spark, "sensor_readings", list(rows)), keep=["landed_at"]
    )


def run_with_interruption(job, feed, failure_marker="/done/"):
    """Interrupt the second batch after it writes rows but before the stream commits it, then resume."""
    feed.deliver()
    job(feed.stream)
    feed.deliver()
    with stopped_at(
        StoragePath, "move_to", lambda _, target: failure_marker in str(target)
    ):
        job(feed.stream)
    job(feed.stream)
    replay_feeds(job, feed)


def make_feed_replays(spark, archive_dir, num_batches):
    source_dfs = map(
        Archive(spark, archive_dir).table, ("sensor_readings", "gas_snapshots")
    )
    return [FeedReplay(df, "landed_at", num_batches) for df in source_dfs]


def compute_reference_alerts(archive_dir):
    readings = run_sql_definition(archive_dir, "readings")
    valid_rows = (
        row
        for row in readings
        if row["pm2_5"] is not None and row["reading_time"] <= row["landed_at"]
    )
    latest_times, open_alerts, all_alerts = {}, {}, []
    for row in sorted(
        valid_rows,
        key=lambda r: (r["landed_at"], r["time_nano"], -r["pm2_5"], r["location_name"]),
    ):
        device = row["name"]
        time_nano = row["time_nano"]
        pm2_5 = row["pm2_5"]
        if device in latest_times and time_nano <= latest_times[device]:
            continue
        latest_times[device] = time_nano
        if device not in open_alerts and pm2_5 > 55.4:
            open_alerts[device] = {
                "key": (device, time_nano),
                "closed": None,
                "place": row["location_name"],
                "values": [],
            }
            all_alerts.append(open_alerts[device])
        if device in open_alerts and pm2_5 <= 35.4:
            open_alerts.pop(device)["closed"] = time_nano
        elif device in open_alerts:
            open_alerts[device]["values"].append(pm2_5)
    return [
        (
            *alert["key"],
            alert["closed"],
            alert["place"],
            len(alert["values"]),
            max(alert["values"]),
        )
        for alert in all_alerts
    ]


def test_replay_delivers_all_rows_in_order_and_batches_equal_timestamps_together(
    spark, tmp_path
):
    source_df = make_df(
        spark,
        "landed_at timestamp",
        [(hours_after_start(hours % 9),) for hours in range(90)],
    )
    micro_batches = []

    def job(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: micro_batches.append(sorted(batch_df.collect()))
        )
        writer.option("checkpointLocation", str(tmp_path)).trigger(
            availableNow=True
        ).start().awaitTermination()

    replay_feeds(job, FeedReplay(source_df, "landed_at"))
    assert (len(micro_batches), sum(map(len, micro_batches))) == (3, 90)
    assert (
        micro_batches[0][-1] < micro_batches[1][0]
        and micro_batches[1][-1] < micro_batches[2][0]
    )


@pytest.mark.parametrize("archive", ["small_archive", "odd_archive"])
def test_alerts_match_reference_state_machine(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    assert_same_rows(
        stream_pm25_alerts(spark, archive_dir), compute_reference_alerts(archive_dir)
    )


def test_alerts_match_reference_when_device_readings_are_chunked(
    spark, odd_archive, tmp_path
):
    store = alerts.AlertStore(spark, str(tmp_path))
    readings_df = Archive(spark, odd_archive).readings("landed_at")
    for batch_id, condition in {
        "first": "landed_at < '2025-01-31'",
        "second": "landed_at >= '2025-01-31'",
    }.items():
        alerts.update_alerts(store, readings_df.filter(condition), batch_id, max_rows=5)
    assert_same_rows(store.alerts(), compute_reference_alerts(odd_archive))


def test_open_alert_survives_restart_and_events_are_written_exactly_once(
    spark, tmp_path
):
    store = alerts.AlertStore(spark, str(tmp_path))
    pm2_5_values = (55.4, 60, 90, 35.5, 35.4, 70)
    readings_df = make_silver_readings_df(
        spark,
        *(make_sensor_row(hour, pm2_5) for hour, pm2_5 in enumerate(pm2_5_values)),
    )
    run_with_interruption(
        partial(alerts.stream_alerts, store=store),
        FeedReplay(readings_df, "landed_at"),
        "state/_journal/ready",
    )
    opened_at, closed_at, reopened_at = (
        int(make_sensor_row(hour)["time_nano"]) for hour in (1, 4, 5)
    )
    assert_same_rows(
        store.alerts(),
        [
            ("s1", opened_at, closed_at, "Park", 3, 90),
            ("s1", reopened_at, None, "Park", 1, 70),
        ],
    )
    events_df = store.events.read().select("event", "opened_nano")
    assert_same_rows(
        events_df,
        [("opened", opened_at), ("closed", opened_at), ("opened", reopened_at)],
    )


@pytest.mark.parametrize(
    ("job", "make_table", "name"),
    [
        (statistics.stream_windows, statistics.windows_table, "stream_trailing_pm"),
        (devices.stream_register, devices.register_table, "stream_device_status"),
        (devices.stream_sessions, devices.sessions_table, "stream_device_sessions"),
    ],
)
def test_readings_stream_resumes_after_interruption(
    spark, odd_archive, tmp_path, job, make_table, name
):
    table = make_table(spark, str(tmp_path))
    expected = run_duckdb_query(odd_archive, get_definition_sql(name))
    feed = FeedReplay(
        Archive(spark, odd_archive).readings("landed_at"), "landed_at", batches=2
    )
    run_with_interruption(lambda readings_df: job(readings_df, table), feed)
    actual_df = (
        table.current() if isinstance(table, batches.MergeOnReadTable) else table.read()
    )
    assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "make_store"),
    [
        (devices.stream_register, devices.register_table),
        (devices.stream_sessions, devices.sessions_table),
        (alerts.stream_alerts, alerts.AlertStore),
    ],
)
def test_single_device_batch_writes_one_row_and_preserves_existing_files(
    spark, tmp_path, job, make_store
):
    initial_rows = [make_sensor_row(0, name=f"s{i}") for i in range(20)]
    feed = FeedReplay(
        make_silver_readings_df(spark, *initial_rows, make_sensor_row(30)),
        "landed_at",
        batches=2,
    )
    file_listings = []
    while feed.deliver():
        job(feed.stream, make_store(spark, str(tmp_path)))
        file_listings.append(list_data_files(str(tmp_path)))
    files_before, files_after = file_listings
    assert files_before.items() <= files_after.items()
    assert [
        pq.read_metadata(tmp_path / name).num_rows
        for name in files_after.keys() - files_before.keys()
    ] == [1]


def test_change_log_is_merged_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)
    registry = devices.register_table(spark, str(tmp_path))
    feed = FeedReplay(
        make_silver_readings_df(spark, make_sensor_row(0, 1), make_sensor_row(1, 2)),
        "landed_at",
        batches=2,
    )
    replay_feeds(
        lambda readings_df: devices.stream_register(readings_df, registry), feed
    )
    assert_same_rows(registry.read().select("readings", "last_pm2_5"), [(2, 2)])


def test_observations_are_deduplicated_across_restart(spark, odd_archive, tmp_path):
    silver = Table(spark, str(tmp_path), SILVER_GAS)
    feed = FeedReplay(
        Archive(spark, odd_archive).table("gas_snapshots"), "landed_at", batches=4
    )
    run_with_interruption(
        lambda snapshots_df: layers.stream_deduplicated_observations(
            snapshots_df, silver
        ),
        feed,
    )
    assert_same_rows(
        silver.read(), run_duckdb_query(odd_archive, get_definition_sql("observations"))
    )


def test_each_raw_row_is_routed_to_exactly_one_table_across_restart(spark, tmp_path):
    silver = Table(spark, f"{tmp_path}/silver", SILVER_SENSOR)
    dead_letters = quarantine_table(spark, f"{tmp_path}/dead")
    raw_df = make_df(
        spark,
        "sensor_readings",
        [make_sensor_row(hour, name=name) for hour in range(6) for name in ("s1", "")],
    )
    job = partial(layers.stream_readings, silver=silver, dead_letters=dead_letters)
    run_with_interruption(job, FeedReplay(raw_df, "landed_at"), "dead/_journal/ready")
    assert silver.read().count() == 6
    assert_same_rows(dead_letters.read().select("reasons"), [("name:missing",)] * 6)


def test_late_gas_updates_all_devices_for_its_hour_without_reading_silver(spark, lake):
    sensor_feed = FeedReplay(
        make_df(
            spark,
            "sensor_readings",
            [make_sensor_row(10, 20, name=name) for name in "ab"],
        ),
        "landed_at",
    )
    gas_feed = FeedReplay(make_df(spark, "gas_snapshots", [gas_row(10)]), "landed_at")
    for feed, expected_aqi in ((sensor_feed, 201), (gas_feed, 68)):
        feed.deliver()
        layers.stream_gold(lake, sensor_feed.stream, gas_feed.stream)
        assert_same_rows(
            lake.gold.read().select("name", "final_aqi"),
            [("a", expected_aqi), ("b", expected_aqi)],
        )
        for file_name in list_data_files(lake.silver_sensor.path):
            Path(lake.silver_sensor.path.removeprefix("file:"), file_name).write_text(
                "spoiled on purpose"
            )


def test_gold_stream_includes_data_loaded_by_other_jobs(spark, lake):
    existing_dfs = make_df(
        spark, "sensor_readings", [make_sensor_row(10, 10)]
    ), make_df(spark, "gas_snapshots", [gas_row(10)])
    append_feeds(lake, *existing_dfs, "earlier")
    sensor_feed = FeedReplay(
        make_df(spark, "sensor_readings", [make_sensor_row(10.5, 30)]), "landed_at"
    )
    replay_feeds(
        partial(layers.stream_gold, lake),
        sensor_feed,
        FeedReplay(make_df(spark, "gas_snapshots", []), "landed_at"),
    )
    assert_same_rows(lake.gold.read().select("avg_pm2_5", "final_aqi"), [(20, 68)])


def test_gold_stream_reads_raw_batch_twice_and_typed_rows_once(spark, lake, tmp_path):
    valid_rows = [make_sensor_row(1)] * 100
    invalid_rows = [make_sensor_row(1, name=None)] * 100
    snapshots = [gas_row(1)] * 100
    feeds = make_feed_replays(
        spark,
        write_archive(
            tmp_path, sensor_readings=valid_rows + invalid_rows, gas_snapshots=snapshots
        ),
        1,
    )
    tasks = capture_tasks(
        spark, lambda: replay_feeds(partial(layers.stream_gold, lake), *feeds)
    )
    batch_size = len(valid_rows + invalid_rows + snapshots)
    num_digests = 2
    assert (
        sum(task.rows_read for task in tasks)
        <= 2 * batch_size + len(valid_rows) + 2 * len(snapshots) + num_digests
    )
    assert (lake.silver_sensor.read().count(), lake.silver_gas.read().count()) == (
        len(valid_rows),
        1,
    )


@pytest.mark.parametrize(
    "marker",
    [
        "digests/sensor/_journal/done",
        "silver/sensor/_journal/ready",
        "silver/sensor/_journal/done",
    ],
)
def test_edge_case_rows_reach_silver_and_gold_exactly_once_across_restart(
    spark, lake, odd_archive, marker
):
    feeds = make_feed_replays(spark, odd_archive, 2)
    job = partial(layers.stream_gold, lake)
    with stopped_at(StoragePath, "move_to", lambda _, target: marker in str(target)):
        replay_feeds(job, *feeds)
    replay_feeds(job, *feeds)
    assert_same_rows(
        lake.gold.read(),
        run_duckdb_query(odd_archive, get_definition_sql("gold_aqi_build")),
    )
    assert_same_rows(
        lake.silver_sensor.read(), Archive(spark, odd_archive).readings().toArrow()
    )


def test_batch_committed_only_to_silver_is_propagated_to_gold(spark, lake):
    source_dfs = make_df(spark, "sensor_readings", [make_sensor_row(10, 20)]), make_df(
        spark, "gas_snapshots", [gas_row(10)]
    )
    append_feeds(lake, *source_dfs, "feeds-0")
    replay_feeds(
        partial(layers.stream_gold, lake),
        *(FeedReplay(df, "landed_at") for df in source_dfs),
    )
    assert lake.silver_sensor.read().count() == 1
    assert_same_rows(lake.gold.read().select("avg_pm2_5", "final_aqi"), [(20, 68)])


def test_gold_stream_excludes_readings_for_closed_dates(spark, lake, tmp_path):
    archive_dir = write_archive(
        tmp_path, sensor_readings=[make_sensor_row(10, 99), make_sensor_row(34, 20)]
    )
    lake.close_before(hours_after_start(24).date())
    replay_feeds(
        partial(layers.stream_gold, lake), *make_feed_replays(spark, archive_dir, 1)
    )
    assert lake.late_sensor.read().count() == 1
    assert_same_rows(lake.gold.read().select("avg_pm2_5"), [(20,)])


def test_merge_corrections_upserts_readings_idempotently(spark, tmp_path):
    table = merged_table(spark, str(tmp_path))
    merge_corrections(
        table,
        make_silver_readings_df(
            spark,
            make_sensor_row(0, 10),
            make_sensor_row(1, 10, landed_at=hours_after_start(9)),
        ),
        "first",
    )
    for _ in range(2):
        merge_corrections(
            table,
            make_silver_readings_df(
                spark,
                make_sensor_row(0, None, landed_at=hours_after_start(5)),
                make_sensor_row(1, 99),
            ),
            "second",
        )
    assert_same_rows(
        table.read().select(F.hour("reading_time"), "pm2_5", "versions"),
        [(0, None, 2), (1, 10, 2)],
    )


def test_silver_stream_writes_without_buffering_rows(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path,
        sensor_readings=[
            make_sensor_row(1),
            make_sensor_row(30, landed_at=hours_after_start(2), name=None),
        ],
    )
    write_tasks = [
        task
        for task in capture_tasks(
            spark, lambda: stream_sensor_silver(spark, archive_dir)
        )
        if task.rows_written
    ]
    assert sum(task.rows_written for task in write_tasks) == 4
    assert {task.memory for task in write_tasks} == {0}


def test_gold_stream_writes_without_buffering_rows(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, sensor_readings=[make_sensor_row(1)], gas_snapshots=[gas_row(1)]
    )
    tasks = capture_tasks(spark, lambda: stream_gold_upsert(spark, archive_dir))
    assert {task.memory for task in tasks if task.rows_written} == {0}


def test_silver_stream_writes_many_date_partitions_without_buffering_rows(spark, lake):
    raw_df = make_df(
        spark, "sensor_readings", [make_sensor_row(24 * day) for day in range(40)]
    ).coalesce(1)
    dead_letters = quarantine_table(spark, lake.folder("rejects"))
    feed = FeedReplay(raw_df, "landed_at", batches=1)
    job = partial(
        layers.stream_readings, silver=lake.silver_sensor, dead_letters=dead_letters
    )
    assert measure_writer_memory(spark, lambda: replay_feeds(job, feed)) == {0}
    assert_same_rows(
        lake.silver_sensor.read(),
        to_sensor_silver(raw_df).select(*SILVER_SENSOR.names).toArrow(),
    )


def test_gold_stream_writes_many_date_partitions_without_buffering_rows(
    spark, lake, tmp_path
):
    readings = [make_sensor_row(24 * day) for day in range(40)]
    archive_dir = write_archive(
        tmp_path, sensor_readings=readings, gas_snapshots=[gas_row(0)]
    )
    source_dfs = map(
        Archive(spark, archive_dir).table, ("sensor_readings", "gas_snapshots")
    )
    feeds = [FeedReplay(df, "landed_at", batches=1) for df in source_dfs]
    assert measure_writer_memory(
        spark, lambda: replay_feeds(partial(layers.stream_gold, lake), *feeds)
    ) == {0}
    assert_same_rows(
        lake.gold.read(),
        run_duckdb_query(archive_dir, get_definition_sql("gold_aqi_build")),
    )
