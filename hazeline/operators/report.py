"""Build warnings, reports and LLM payloads from summaries, and parse and audit the LLM's replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_format,
    format_string,
    inline,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from hazeline.functions.aqi import (
    CATEGORY_BOUNDS,
    SCALES,
    WARNING_THRESHOLD,
    health_category,
)
from hazeline.functions.json_values import parse_json_document, get_string
from hazeline.functions.parsing import null_if_empty
from hazeline.functions.rendering import format_two_decimals
from hazeline.schemas import DOUBLE

# Report layout: the headings in order, and the separators after a heading and between sections.
HEADINGS = (
    "TIME PERIOD",
    "WARNINGS",
    "AIR QUALITY SUMMARY",
    "HEALTH TIPS & RECOMMENDATIONS",
)
HEADING_BREAK = "\n\n"
SECTION_BREAK = "\n\n\n"

# Maps each label to its summary column, in report order.
MEAN_COLUMNS = {
    "AQI": "avg_final_aqi",
    **{scale.label: f"avg_{scale.index}" for scale in SCALES},
}

_PERIOD_FORMAT = "yyyy-MM-dd HH-mm-ss"
_REPLY_TEXT_PATH = "$.output.message.content[0].text"
_PLACEHOLDER_PATTERN = r"(?i)\[insert|<location>|yyyy-mm-dd"


def find_warnings(
    summary: DataFrame, threshold: float = WARNING_THRESHOLD
) -> DataFrame:
    """Return one row per location and pollutant (including the overall AQI) whose mean index exceeds `threshold`."""
    means = (
        struct(lit(label).alias("pollutant"), col(column).alias("avg_index"))
        for label, column in MEAN_COLUMNS.items()
    )
    return (
        summary.select("location_name", inline(array(*means)))
        .filter(col("avg_index") > threshold)
        .withColumn("aqi_health_category", health_category("avg_index"))
    )


def _advice_by_category(tips: DataFrame) -> DataFrame:
    """Aggregate tips into one advice section per health category. Each group holds only what a single report needs."""
    sorted_tips = sort_array(
        collect_list(struct("tip_id", concat(lit("- "), "tip").alias("line")))
    )
    return (
        tips.filter(col("aqi_health_category").isin(*CATEGORY_BOUNDS))
        .groupBy("aqi_health_category")
        .agg(array_join(sorted_tips["line"], "\n").alias("advice"))
    )


def _report_text() -> Column:
    period = format_string(
        "From %s to %s (UTC).",
        date_format("start_date", _PERIOD_FORMAT),
        date_format("end_date", _PERIOD_FORMAT),
    )
    warning = when(
        col("warned") == "", "Air quality is optimal; there is nothing to warn of."
    ).otherwise(
        format_string(
            "**Warning for %s: elevated %s.**",
            "location_name",
            replace("warned", lit(","), lit(", ")),
        )
    )
    overview = concat_ws(
        "\n",
        format_string(
            "The air at %s was rated %s. The dominant pollutant was %s. Mean indices:",
            "location_name",
            "aqi_health_category",
            "dominant_pollutant",
        ),
        *(
            concat(lit(f"- {label}: "), format_two_decimals(col(column)))
            for label, column in MEAN_COLUMNS.items()
        ),
    )
    advice = coalesce("advice", lit("There is no particular advice for this level."))
    sections = zip(HEADINGS, (period, warning, overview, advice), strict=True)
    return concat_ws(
        SECTION_BREAK,
        *(concat(lit(heading + HEADING_BREAK), body) for heading, body in sections),
    )


def render_reports(
    summary: DataFrame, tips: DataFrame, threshold: float = WARNING_THRESHOLD
) -> DataFrame:
    """Render a templated four-section report per location, with its category and the labels above `threshold`."""
    warning_labels = (
        when(col(column) > threshold, label) for label, column in MEAN_COLUMNS.items()
    )
    return (
        summary.withColumns(
            {
                "aqi_health_category": health_category("avg_final_aqi"),
                "warned": concat_ws(",", *warning_labels),
            }
        )
        .join(_advice_by_category(tips), "aqi_health_category", "left")
        .select(
            "location_name",
            "aqi_health_category",
            "warned",
            _report_text().alias("text"),
        )
    )


def stringify_summary(summary: DataFrame) -> DataFrame:
    """Cast all summary columns to strings for export, formatting means to two decimal places."""
    return summary.withColumns(
        {
            field.name: (
                format_two_decimals(col(field.name))
                if field.dataType == DOUBLE
                else col(field.name).cast("string")
            )
            for field in summary.schema
        }
    )


def build_summary_payloads(summaries: DataFrame) -> DataFrame:
    """Serialize exported summaries, with all their columns, into one JSON array per location, oldest first.

    A location has one summary per day, so payload size is bounded by the number of days.
    """
    sortable_record = struct("start_date", struct(*summaries.columns).alias("record"))
    records = sort_array(collect_list(sortable_record))["record"]
    return summaries.groupBy("location_name").agg(
        count("*").alias("records"),
        to_json(records, {"ignoreNullFields": "false"}).alias("payload"),
    )


def reply_text(body: Column) -> Column:
    """Extract the first text block of an LLM reply, or null if it is missing, empty or malformed."""
    return null_if_empty(get_string(parse_json_document(body), _REPLY_TEXT_PATH))


def get_latest_usable_replies(replies: DataFrame) -> DataFrame:
    """Return each location's latest reply that has text, and its count of replies without text."""
    is_rejected = col("text").isNull()
    # Group rejected replies by ID to count duplicates once. Usable replies are reduced map-side before the shuffle.
    return (
        replies.filter(col("location_name").isNotNull())
        .withColumn("text", reply_text(col("body")))
        .groupBy(
            "location_name", when(is_rejected, col("reply_id")).alias("rejected_id")
        )
        .agg(
            F.max(when(~is_rejected, struct("received_at", "reply_id", "text"))).alias(
                "latest"
            )
        )
        .groupBy("location_name")
        .agg(F.max("latest").alias("latest"), count("rejected_id").alias("rejected"))
        .select("location_name", "latest.reply_id", "latest.text", "rejected")
    )


def audit_replies(replies: DataFrame) -> DataFrame:
    """Validate each LLM reply against the format that the prompt specifies."""
    text = col("text")
    # Atomic groups match each heading's first occurrence, which keeps matching linear in the text length.
    first_heading, *remaining_headings = HEADINGS
    layout_pattern = f"(?s)^{first_heading}{HEADING_BREAK}" + "".join(
        f"(?>.*?{SECTION_BREAK}{heading}{HEADING_BREAK})"
        for heading in remaining_headings
    )
    return (
        replies.withColumn("text", reply_text(col("body")))
        .select(
            "reply_id",
            text.isNotNull().alias("usable"),
            text.rlike(layout_pattern).alias("sections_ok"),
            text.rlike(_PLACEHOLDER_PATTERN).alias("has_placeholder"),
            text.contains("```").alias("has_code_block"),
            when(
                text.isNotNull(), text.contains(col("location_name")).eqNullSafe(True)
            ).alias("names_location"),
        )
        .distinct()
    )
