"""Tests for the hourly ingestion job, which copies sensor files and lands gas snapshots in bronze."""

import hashlib
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from hazeline.functions.keys import normalize_prefix
from hazeline.operators.polls import flatten_responses
from hazeline.plans.fetch import (
    build_bronze_inventory,
    fetch_feeds,
    import_sensor_files,
    land_gas_snapshots,
    read_current_snapshots,
)
from hazeline.sources.gas_service import (
    POLL_COLUMNS,
    live_service,
    build_polls,
    recorded_service,
)
from hazeline.sources.objects import FolderStore, TableStore, path_to_key, key_to_path
from tests.archives import hours_after_start, make_df, make_poll_row, write_file
from tests.compare import assert_same_rows, list_data_files


def make_operator_store(spark, **files):
    rows = [
        (f"in/29-01-2025/{name}", hours_after_start(0), content)
        for name, content in files.items()
    ]
    return TableStore(make_df(spark, "source_objects", rows))


def make_recorded_polls_and_service(spark, *rows):
    responses_df = make_df(spark, "gas_responses", list(rows))
    return responses_df.select(*POLL_COLUMNS), recorded_service(responses_df)


@pytest.mark.parametrize(
    ("prefix", "normal"), [(" ", ""), ("/", ""), ("a", "a/"), (" //a/b/ ", "a/b/")]
)
def test_normalizes_prefix(prefix, normal):
    assert normalize_prefix(prefix) == normal


def test_rejects_prefix_over_max_length():
    with pytest.raises(ValueError, match="900"):
        normalize_prefix("a" * 901)


@pytest.mark.parametrize(
    "key",
    [
        "../../etc",
        "/a//b/",
        "_x/.y",
        "a:b*[c]",
        "%",
        "%41",
        "%%41",
        "%:1",
        "a\nb",
        "%-",
        "%=/=",
        "😷_.:" * 200,
    ]
    + ["a%-.bin", "%.4/%.", "a." * 300 + "/" + "b" * 300],
)
def test_key_round_trips_through_safe_non_hidden_path(key):
    path = key_to_path(key)
    assert path_to_key(path) == key
    assert all(
        segment and segment[0] not in "._" and len(segment.encode()) < 256
        for segment in path.split("/")
    )


def test_key_to_path_leaves_safe_keys_unchanged():
    key = "bronze/sensor/29-01-2025/roof units/čvor_1+2 100%.csv"
    assert key_to_path(key) == key


def test_folder_import_copies_each_missing_file_once(spark, lake, tmp_path):
    files = {
        "29-01-2025/_a:%41.csv": "new",
        "29-01-2025/deep/é.txt": "",
        "30-01-2025/held.csv": "changed",
    }
    for name, content in (
        files | {"31-02-2025/no-such-day.csv": "x", "loose.csv": "x"}
    ).items():
        write_file(tmp_path / "in", name, content)
    write_file(tmp_path, "in too/29-01-2025/other.csv", "x")
    write_file(lake.bronze_sensor, "30-01-2025/held.csv", "original")
    source = FolderStore(spark, str(tmp_path))

    assert import_sensor_files(lake, source, " /in", day=date(2025, 1, 30)).copies == 0
    import_result = import_sensor_files(lake, source, " /in")
    assert import_result.copies == 2
    expected_files = files | {"30-01-2025/held.csv": "original"}
    assert_same_rows(
        build_bronze_inventory(lake, import_result, lake.bronze_sensor_prefix),
        [
            (
                f"bronze/sensor/{name}",
                "held" not in name,
                len(content),
                hashlib.md5(content.encode()).hexdigest(),
            )
            for name, content in expected_files.items()
        ],
    )
    files_before = list_data_files(lake.root)
    assert import_sensor_files(lake, source, "in").copies == 0
    assert list_data_files(lake.root) == files_before


def test_key_can_be_directory_prefix_of_another_key(spark, lake):
    files = {"a": "1", "a/b.csv": "22", "a/b.csv/c": "333"}
    import_result = import_sensor_files(lake, make_operator_store(spark, **files), "in")
    expected = [
        (f"bronze/sensor/29-01-2025/{name}", True, len(content))
        for name, content in files.items()
    ]
    assert_same_rows(
        build_bronze_inventory(lake, import_result, "").drop("md5"), expected
    )


def test_copy_failure_raises_but_still_ingests_gas_feed(spark, lake):
    blocking_file = write_file(
        lake.bronze_sensor, "29-01-2025", "a file where the day folder belongs"
    )
    fetch_args = (
        make_operator_store(spark, a="1"),
        "in",
        *make_recorded_polls_and_service(spark, make_poll_row(1, 0, {})),
    )
    with pytest.raises(PythonException):
        fetch_feeds(lake, *fetch_args)
    assert read_current_snapshots(lake).count() == 1
    assert not list(Path(lake.root.removeprefix("file:"), "_incoming").iterdir())

    blocking_file.unlink()
    assert_same_rows(
        fetch_feeds(lake, *fetch_args),
        [
            ("sensor", hours_after_start(0).date(), 1, 0, 1),
            ("gas", hours_after_start(0).date(), 1, 0, 0),
        ],
    )


def test_task_retry_does_not_corrupt_copied_files(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    objects_df = spark.range(50, numPartitions=2).selectExpr(
        "string(id) AS object_key", "binary('whole') AS content"
    )
    assert (
        lake.objects.put_new(
            objects_df.mapInArrow(fail_first_attempt, objects_df.schema)
        )
        == 50
    )
    assert [size for size, _ in list_data_files(lake.root).values()] == [
        len("whole")
    ] * 50


def test_fetch_feeds_is_idempotent(spark, lake):
    failed_polls = (
        make_poll_row(3, 1, None, status=None),
        make_poll_row(4, 2, {}, status=503),
    )
    polls_and_service = make_recorded_polls_and_service(
        spark, make_poll_row(1, 0, {}), make_poll_row(2, 0, {}), *failed_polls
    )
    fetch_args = (make_operator_store(spark, a="1", b=""), "in", *polls_and_service)
    day = hours_after_start(0).date()
    assert_same_rows(
        fetch_feeds(lake, *fetch_args),
        [("sensor", day, 2, 0, 2), ("gas", day, 4, 2, 1)],
    )
    files_before = list_data_files(lake.root)
    assert_same_rows(
        fetch_feeds(lake, *fetch_args),
        [("sensor", day, 2, 0, 0), ("gas", day, 4, 2, 0)],
    )
    assert list_data_files(lake.root) == files_before
    failure_log_df = lake.failed_polls.read().select("poll_id", "status", "reason")
    assert_same_rows(failure_log_df, [(3, 500, "timeout"), (4, 500, "http_error")])


def test_keeps_latest_poll_per_minute_across_runs(spark, lake):
    for poll_id, hours, ozone in ((5, 0, 1), (4, 0.0001, 2), (9, 0, 3)):
        land_gas_snapshots(
            lake,
            *make_recorded_polls_and_service(
                spark, make_poll_row(poll_id, hours, {"current": {"ozone": ozone}})
            ),
        )
    assert_same_rows(
        read_current_snapshots(lake).select("object_key", "ingested_at", "ozone"),
        [
            (
                "bronze/gas/7/29-01-2025/weather_00-00.json",
                "2025-01-29T00:00:00.360000+00:00",
                2,
            )
        ],
    )


def test_response_body_must_be_single_strict_json_object(spark):
    malformed = (
        "{} {}",
        "{}]",
        '{},"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"current": null}',
        '"{}"',
    )
    valid = (
        ' {"latitude": 1, "latitude": 2}\n',
        '{"latitude": 2, "current": {"OZONE": 5, "time": {}}}',
    )
    responses_df = make_df(
        spark,
        "gas_responses",
        [make_poll_row(1, 0, body) for body in malformed + valid],
    )
    result = flatten_responses(responses_df).select(
        "failure", "latitude", "ozone", "time"
    )
    assert_same_rows(
        result,
        [("bad_body", None, None, None)] * len(malformed) + [(None, 2, None, None)] * 2,
    )


def test_calls_live_service_once_per_site_and_logs_failures(spark, lake, tmp_path):
    call_log_path = tmp_path / "calls"

    # Stub the gas service so that no network request is made.
    def fake_fetch(url):
        with call_log_path.open("a") as log_file:
            log_file.write(url + "\n")
        if "latitude=2.0" in url:
            raise TimeoutError
        return 200, json.dumps({"current": {"ozone": 60}})

    sites_df = make_df(
        spark,
        "site_id long, site_latitude double, site_longitude double",
        [(1, 1, 5), (2, 2, 5)],
    )
    land_gas_snapshots(
        lake,
        build_polls(sites_df, hours_after_start(0)),
        live_service("https://gas.example/now", fake_fetch),
    )
    assert sorted(call_log_path.read_text().splitlines()) == [
        f"https://gas.example/now?latitude={latitude}.000000&longitude=5.000000"
        "&current=carbon_monoxide,nitrogen_dioxide,ozone,sulphur_dioxide"
        for latitude in (1, 2)
    ]
    assert_same_rows(read_current_snapshots(lake).select("ozone"), [(60,)])
    assert_same_rows(
        lake.failed_polls.read().select("site_id", "reason"), [(2, "timeout")]
    )
