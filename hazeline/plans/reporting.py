"""Reporting job, run at midnight: summarise the last 24 hours of gold and publish a report per location."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from hazeline.functions.times import to_utc
from hazeline.operators import report
from hazeline.operators.summary import (
    compare_with_network,
    summarize,
    filter_trailing_hours,
)
from hazeline.schemas import DATE, SUMMARY, extend_schema
from hazeline.scratch import materialize
from hazeline.sources.exports import (
    read_report_json,
    read_result_csv,
    write_report_json,
    write_result_csv,
)
from hazeline.sources.tables import Table
from hazeline.sources.text_model import MAX_CONCURRENT_CALLS, TextModel, invoke_model

DATED_SUMMARY = extend_schema(SUMMARY, date=DATE)


def save_summary(
    gold_df: DataFrame, path: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarise the 24 hours before `as_of` (default: now) and save the result as a versioned CSV.

    Returns the summary read back from the CSV, so downstream steps do not recompute it.
    """
    as_of = to_utc(as_of or datetime.now(UTC))
    version = f"{as_of:%Y-%m-%dT%H-%M-%S}"
    write_result_csv(
        report.stringify_summary(summarize(filter_trailing_hours(gold_df, as_of))),
        path,
        version,
    )
    saved_df = read_result_csv(gold_df.sparkSession, path, SUMMARY.names, version)
    return saved_df.select(*(col(field.name).cast(field.dataType) for field in SUMMARY))


def backfill_summaries(gold_df: DataFrame, path: str) -> DataFrame:
    """Summarise `gold_df` by date, overwrite those partitions of the summary table, and return the full table."""
    summary_table = Table(gold_df.sparkSession, path, DATED_SUMMARY)
    summary_table.overwrite_partitions(summarize(gold_df, by=["date"]))
    return summary_table.read()


def export_payloads(summaries: DataFrame, path: str) -> DataFrame:
    """Export summaries as CSV and build one JSON payload per location from the exact exported text."""
    write_result_csv(report.stringify_summary(summaries.select(*SUMMARY.names)), path)
    return report.build_summary_payloads(
        read_result_csv(summaries.sparkSession, path, SUMMARY.names)
    )


def _publish(reports: DataFrame, path: str) -> DataFrame:
    write_report_json(reports, path)
    return read_report_json(reports.sparkSession, path, reports.schema)


def _upsert_reports(reports: DataFrame, path: str) -> DataFrame:
    """Upsert published reports by location. Locations without a new report keep their existing one."""
    existing_df = read_report_json(reports.sparkSession, path, reports.schema)
    unchanged_df = existing_df.join(
        reports.select("location_name"), "location_name", "left_anti"
    )
    return _publish(reports.unionByName(unchanged_df), path)


def publish_daily_reports(
    gold_df: DataFrame,
    tips: DataFrame,
    summary_path: str,
    report_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarise gold, render reports with the built-in template, then publish and return them."""
    return _publish(
        report.render_reports(save_summary(gold_df, summary_path, as_of), tips),
        report_path,
    )


def generate_model_reports(
    summary: DataFrame,
    model: TextModel,
    report_path: str,
    max_concurrency: int = MAX_CONCURRENT_CALLS,
) -> DataFrame:
    """Generate reports with one text model call per location, and publish the usable ones.

    Each request contains the location's summary and its comparison with the network. At most `max_concurrency`
    calls run at a time. Returns each location's `text`, or an `error` if generation failed.
    """
    payloads = report.build_summary_payloads(
        report.stringify_summary(compare_with_network(summary))
    )
    raw_replies = invoke_model(payloads, model, max_concurrency)
    replies = materialize(
        raw_replies.withColumn("text", report.reply_text(col("body"))), "replies"
    )
    error_message = when(
        col("text").isNull(), coalesce("error", lit("The reply has no text."))
    )
    _upsert_reports(
        replies.filter(col("text").isNotNull()).select("location_name", "text"),
        report_path,
    )
    return replies.select("location_name", "text", error_message.alias("error"))


def publish_replies(replies: DataFrame, report_path: str) -> DataFrame:
    """Publish each location's latest usable reply from the text model's log.

    A rejected reply never overwrites an existing report. Returns every location with its currently
    published reply, if any, and its count of `rejected` replies.
    """
    latest_df = materialize(report.get_latest_usable_replies(replies), "replies")
    published_df = _upsert_reports(
        latest_df.filter(col("text").isNotNull()).drop("rejected"), report_path
    )
    return (
        latest_df.select("location_name", "rejected")
        .join(published_df, "location_name", "left")
        .select(*latest_df.columns)
    )
