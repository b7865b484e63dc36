"""End-to-end CLI tests, from bronze files to the report."""

import pytest

from hazeline.cli import main
from hazeline.plans.lake import Lake
from tests.archives import (
    to_csv_text,
    make_df,
    write_file,
    make_sensor_row,
    make_snapshot_json,
)
from tests.compare import assert_same_rows


def test_scheduled_jobs_run_end_to_end(spark, odd_archive, tmp_path, capsys):
    def run_cli(command, *options):
        main([command, "--lake", str(tmp_path), "--database", "scheduled", *options])
        return capsys.readouterr().out

    write_file(tmp_path, "bronze/gas/a.json", make_snapshot_json(10, indent=4))
    for name in "ab":
        write_file(
            tmp_path,
            f"bronze/sensor/29-01-2025/{name}.csv",
            to_csv_text([make_sensor_row(10, 20, name=name)]),
        )
        assert "Rebuilt dates: 2025-01-29" in run_cli("refresh")
    assert "silver/sensor: 2025-01-29" in run_cli("compact")
    assert "Rebuilt dates: none" in run_cli("refresh")
    assert "Moderate" in run_cli("latest")
    assert "bronze_sensor, silver_sensor, silver_gas, gold_aqi" in run_cli("crawl")
    assert "2 rows of name" in run_cli(
        "sql", "SELECT name FROM {table} WHERE date = '{date}'", "--day", "2025-01-29"
    )
    with pytest.raises(SystemExit, match="Refused"):
        run_cli("sql", "DROP TABLE {table}")
    run_cli(
        "report",
        "--tips",
        f"{odd_archive}/health_tips.parquet",
        "--as-of",
        "2025-01-30",
    )
    assert_same_rows(
        spark.read.json(f"{tmp_path}/reports").select("location_name", "warned"),
        [("Park", "AQI,PM2.5")],
    )


def test_fetch_continues_when_gas_service_is_unreachable(spark, tmp_path):
    write_file(tmp_path, "operator/29-01-2025/a.csv", "content")
    sites_df = make_df(
        spark,
        "site_id long, site_latitude double, site_longitude double",
        [(1, 45, 19)],
    )
    sites_df.write.parquet(f"{tmp_path}/sites")
    path_args = [
        "--lake",
        f"{tmp_path}/lake",
        "--source",
        f"{tmp_path}/operator",
        "--sites",
        f"{tmp_path}/sites",
    ]
    # Use an unsupported URL scheme so that no connection is attempted.
    main(["fetch", *path_args, "--gas-url", "nowhere://gas"])
    assert (tmp_path / "lake/bronze/sensor/29-01-2025/a.csv").read_text() == "content"
    assert Lake(spark, f"{tmp_path}/lake").failed_polls.read().count() == 1


def test_query_writes_result_to_output_path(spark, odd_archive, tmp_path):
    main(
        ["query", "latest_gas", "--data", odd_archive, "--output", f"{tmp_path}/latest"]
    )
    assert spark.read.parquet(f"{tmp_path}/latest").count() == 1
