"""Test generating and publishing summaries and reports."""

import json
import time
from pathlib import Path

import pytest

from hazeline.operators.report import HEADINGS, MEAN_COLUMNS, render_reports
from hazeline.plans.reporting import (
    backfill_summaries,
    generate_model_reports,
    publish_daily_reports,
    publish_replies,
)
from hazeline.queries.reports import daily_report_run, report_narration
from hazeline.schemas import SUMMARY
from hazeline.sources.archive import Archive
from hazeline.sources.exports import write_report_json
from hazeline.sources.text_model import offline_model
from tests.archives import hours_after_start, make_df, make_reply_body
from tests.compare import (
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    collect_rows,
)


def make_summaries_df(spark, *locations):
    clean_air_row = dict.fromkeys(MEAN_COLUMNS.values(), 50.0) | {
        "dominant_pollutant": "O3",
        "start_date": hours_after_start(0),
        "end_date": hours_after_start(23),
    }
    return make_df(
        spark,
        SUMMARY,
        [clean_air_row | {"location_name": location} for location in locations],
    )


def parse_sections(text):
    headings, bodies = zip(
        *(section.split("\n\n", 1) for section in text.split("\n\n\n")), strict=True
    )
    assert headings == HEADINGS
    return bodies


def read_published_reports(folder):
    lines = (
        line
        for name in list_data_files(str(folder))
        for line in Path(folder, name).read_text("utf-8").splitlines()
    )
    return {
        report["location_name"]: report["text"] for report in map(json.loads, lines)
    }


def test_report_describes_clean_air_as_optimal(spark):
    report = render_reports(
        make_summaries_df(spark, "Park"), make_df(spark, "health_tips", [])
    ).first()
    assert (report.aqi_health_category, report.warned) == ("Good", "")
    assert "optimal" in parse_sections(report.text)[1]
    assert "**" not in report.text


def test_publish_overwrites_reports_and_rejects_empty_text(spark, tmp_path):
    def publish(*reports):
        write_report_json(
            make_df(spark, "location_name string, text string", list(reports)),
            str(tmp_path),
        )

    publish(("Park", "old"), ("Mill", "old"))
    publish(("Park", "čist 😷"))
    with pytest.raises(Exception, match="A report has no text"):
        publish(("Park", "newer"), ("Mill", ""))
    assert read_published_reports(tmp_path) == {"Park": "čist 😷"}
    assert any(
        "čist 😷" in Path(tmp_path, name).read_text("utf-8")
        for name in list_data_files(str(tmp_path))
    )


def test_rejected_reply_preserves_previous_report(spark, tmp_path):
    # Build fake text model replies.
    def make_replies_df(*rows):
        return make_df(
            spark,
            "model_replies",
            [
                (
                    reply_id,
                    location,
                    hours_after_start(reply_id),
                    make_reply_body({"text": text}),
                )
                for reply_id, location, text in rows
            ],
        )

    publish_replies(
        make_replies_df((1, "Park", "monday"), (2, "Mill", "monday")), str(tmp_path)
    )
    result_df = publish_replies(
        make_replies_df((3, "Park", "tuesday"), (4, "Mill", "")), str(tmp_path)
    )
    assert read_published_reports(tmp_path) == {"Park": "tuesday", "Mill": "monday"}
    assert_same_rows(result_df, [("Park", 3, "tuesday", 0), ("Mill", 2, "monday", 1)])


def test_model_is_called_once_per_location_and_failures_are_isolated(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    reports_dir = tmp_path / "reports"

    # Fake text model that logs each call and returns text only for Park.
    def fake_model(request):
        prompt = request["messages"][0]["content"][0]["text"]
        with call_log_path.open("a") as log:
            log.write(json.dumps(request["inferenceConfig"]) + "\n")
        if "Mill" in prompt:
            raise ConnectionError("down")
        return {
            "output": {
                "message": {
                    "content": (
                        [{"text": "first"}, {"text": "second"}]
                        if "Park" in prompt
                        else []
                    )
                }
            }
        }

    generate_model_reports(
        make_summaries_df(spark, "Mill"), offline_model, str(reports_dir)
    )
    previous_reports = read_published_reports(reports_dir)
    result_df = generate_model_reports(
        make_summaries_df(spark, "Park", "Mill", "Quay"), fake_model, str(reports_dir)
    )
    failures = [
        ("Mill", None, "ConnectionError('down')"),
        ("Quay", None, "The reply has no text."),
    ]
    for _ in range(2):
        assert_same_rows(result_df, [("Park", "first", None), *failures])
    assert (
        call_log_path.read_text().splitlines()
        == ['{"maxTokens": 2000, "temperature": 0.2, "topP": 0.9}'] * 3
    )
    assert read_published_reports(reports_dir) == previous_reports | {"Park": "first"}


def test_offline_model_generates_report_for_every_location(spark, odd_archive):
    report_texts = {
        row["location_name"]: row["text"]
        for row in collect_rows(report_narration(spark, odd_archive))
    }
    comparisons = {
        row["location_name"]: row
        for row in run_sql_definition(odd_archive, "location_network_comparison")
    }
    for summary in run_sql_definition(odd_archive, "aqi_summary_by_frequency"):
        overview = parse_sections(report_texts.pop(summary["location_name"]))[2]
        assert summary["location_name"] in overview
        assert f"AQI {summary['avg_final_aqi']:.2f}" in overview
        assert f"({summary['occurrence_count']} times)" in overview
        assert (
            f"differs by {comparisons[summary['location_name']]['aqi_difference']:.2f}"
            in overview
        )
    assert not report_texts


def test_model_call_concurrency_is_configurable(spark, tmp_path):
    # Fake text model that simulates latency and returns the call's start and end times.
    def slow_model(request):
        start = time.time()
        time.sleep(1)
        return {
            "output": {
                "message": {"content": [{"text": json.dumps([start, time.time()])}]}
            }
        }

    def measure_peak_concurrency(max_concurrency, num_locations):
        replies_df = generate_model_reports(
            make_summaries_df(spark, *map(str, range(num_locations))),
            slow_model,
            str(tmp_path / str(max_concurrency)),
            max_concurrency,
        )
        intervals = [json.loads(reply.text) for reply in replies_df.collect()]
        return max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )

    assert measure_peak_concurrency(max_concurrency=1, num_locations=3) == 1
    assert 8 < measure_peak_concurrency(max_concurrency=96, num_locations=200) <= 96


def test_day_without_data_overwrites_reports_and_summary(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    output_dirs = str(tmp_path / "summaries"), str(tmp_path / "reports")
    for gold_df, expect_reports in (
        (archive.gold(), True),
        (archive.gold().limit(0), False),
    ):
        assert (
            bool(
                publish_daily_reports(
                    gold_df,
                    archive.table("health_tips"),
                    *output_dirs,
                    hours_after_start(48),
                ).count()
            )
            == expect_reports
        )
    assert read_published_reports(output_dirs[1]) == {}
    assert [
        Path(output_dirs[0], name).read_text()
        for name in list_data_files(output_dirs[0])
    ] == [",".join(SUMMARY.names) + "\n"]


def test_backfill_rerun_for_subset_of_dates_is_idempotent(spark, odd_archive, tmp_path):
    gold_df = Archive(spark, odd_archive).gold()
    full_backfill = backfill_summaries(gold_df, str(tmp_path)).toArrow()
    assert_same_rows(
        backfill_summaries(gold_df.filter("date = '2025-01-30'"), str(tmp_path)),
        full_backfill,
    )
