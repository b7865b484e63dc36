"""Queries for daily summaries, warnings and reports, and audits of the related service logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import report
from hazeline.operators.sql_requests import validate_requests
from hazeline.operators.summary import (
    DIFFERENCE_COLUMNS,
    compare_with_network,
    count_occurrences,
    compute_pollutant_shares,
    summarize,
    summarize_by_frequency,
    filter_trailing_hours,
)
from hazeline.plans import reporting
from hazeline.scratch import create_scratch_folder
from hazeline.sources.archive import AS_OF, Archive
from hazeline.sources.text_model import MAX_CONCURRENT_CALLS, TextModel, offline_model


def daily_aqi_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Save and return each location's trailing 24-hour summary: mean indices, time range and dominant pollutant."""
    return reporting.save_summary(
        Archive(spark, data_dir).gold(), create_scratch_folder(spark, "summary"), as_of
    )


def aqi_summary_by_frequency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 24-hour summary with simple means and the most frequent dominant pollutant."""
    return summarize_by_frequency(
        filter_trailing_hours(Archive(spark, data_dir).gold(), as_of)
    )


def location_network_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each location's 24-hour AQI and six sub-indices with the network means."""
    comparison_df = compare_with_network(
        aqi_summary_by_frequency(spark, data_dir, as_of)
    )
    return comparison_df.select(
        "location_name",
        "locations",
        "avg_final_aqi",
        "network_avg_aqi",
        *DIFFERENCE_COLUMNS.values(),
    )


def aqi_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the nightly summary for every historical date and return the results, saved by date."""
    return reporting.backfill_summaries(
        Archive(spark, data_dir).gold(), create_scratch_folder(spark, "summaries")
    )


def aqi_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices with identical indices per location and hour. Summaries are built from these groups."""
    return count_occurrences(Archive(spark, data_dir).gold())


def pollutant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each pollutant was dominant at each location."""
    return compute_pollutant_shares(Archive(spark, data_dir).gold())


def aqi_warnings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each location and pollutant whose 24-hour mean index exceeds 50, with its health category."""
    return report.find_warnings(
        summarize(filter_trailing_hours(Archive(spark, data_dir).gold(), as_of))
    )


def daily_report_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and return the four-section report for each location."""
    archive = Archive(spark, data_dir)
    output_dir = create_scratch_folder(spark, "reports")
    tips_df = archive.table("health_tips")
    return reporting.publish_daily_reports(
        archive.gold(), tips_df, f"{output_dir}/summary", f"{output_dir}/reports", as_of
    )


def summary_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each location's daily summaries as a single JSON payload for a text model."""
    summaries_df = summarize(Archive(spark, data_dir).gold(), by=["date"])
    return reporting.export_payloads(
        summaries_df, create_scratch_folder(spark, "summaries")
    )


def report_narration(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    model: TextModel = offline_model,
    calls: int = MAX_CONCURRENT_CALLS,
) -> DataFrame:
    """Generate each location's report with a text model. The default model is an offline stub."""
    summary_df = aqi_summary_by_frequency(spark, data_dir, as_of)
    return reporting.generate_model_reports(
        summary_df, model, create_scratch_folder(spark, "reports"), calls
    )


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each location's latest valid model reply and return it with the count of rejected replies."""
    return reporting.publish_replies(
        Archive(spark, data_dir).table("model_replies"),
        create_scratch_folder(spark, "reports"),
    )


def report_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model reply conforms to the report format."""
    return report.audit_replies(Archive(spark, data_dir).table("model_replies"))


def sql_request_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged SQL request is complete and read-only."""
    return validate_requests(Archive(spark, data_dir).table("sql_requests"))
