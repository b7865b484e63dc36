"""Per-location summaries of the gold table and lookups of the latest values."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    row_number,
    struct,
)

from hazeline.functions.aqi import SCALES
from hazeline.functions.exact import exact_mean, to_hundredths, mean_index
from hazeline.functions.times import (
    to_utc,
    to_epoch_hour,
    truncate_to_hour,
    timestamp_literal,
)
from hazeline.operators.gold import gas_precedence
from hazeline.schemas import DEVICE_HOUR, INDEX_COLUMNS, SUMMARY
from hazeline.scratch import materialize_with_metrics

_AVERAGED_COLUMNS = ("final_aqi", *INDEX_COLUMNS)

# Maps each summary mean to the column that holds its difference from the network mean.
DIFFERENCE_COLUMNS = {
    f"avg_{index}": f"{index.removeprefix('final_').removesuffix('_index')}_difference"
    for index in _AVERAGED_COLUMNS
}


def filter_trailing_hours(
    gold: DataFrame, as_of: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Filter to rows from `hours` before `as_of` (default: now) onwards. There is no upper bound."""
    start = to_utc(as_of or datetime.now(UTC)) - timedelta(hours=hours)
    # The `date` predicate is logically redundant, but enables partition pruning.
    return gold.filter(
        (col("date") >= start.date())
        & (col("hour_timestamp") >= timestamp_literal(start))
    )


def filter_by_date(df: DataFrame, day: date) -> DataFrame:
    """Filter a lake table to a single date partition."""
    return df.filter(col("date") == day)


def count_occurrences(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the devices that report identical indices per location and hour."""
    group_keys = [
        *by,
        "location_name",
        "hour_timestamp",
        "dominant_pollutant",
        *_AVERAGED_COLUMNS,
    ]
    return gold.groupBy(*group_keys).agg(count("*").alias("occurrence_count"))


def _summary_aggregates() -> list[Column]:
    return [
        *(mean_index(index).alias(f"avg_{index}") for index in _AVERAGED_COLUMNS),
        F.min("hour_timestamp").alias("start_date"),
        F.max("hour_timestamp").alias("end_date"),
    ]


def summarize(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean indices, time range and dominant pollutant per location and `by` group.

    Devices with identical indices in an hour count once. The dominant pollutant comes from the largest
    such group, with ties broken by latest hour; it is not necessarily the most frequent one.
    """
    sort_key = struct(-col("occurrence_count"), -to_epoch_hour(), "dominant_pollutant")
    return (
        count_occurrences(gold, by)
        .groupBy(*by, "location_name")
        .agg(
            *_summary_aggregates(),
            F.min(sort_key)["dominant_pollutant"].alias("dominant_pollutant"),
        )
        .select(*by, *SUMMARY.names)
    )


def summarize_by_frequency(gold: DataFrame) -> DataFrame:
    """Aggregate like `summarize`, but without deduplication and using the most frequent dominant pollutant."""
    pollutant_counts = (
        struct(
            (-count_if(col("dominant_pollutant") == scale.label)).alias(
                "negated_count"
            ),
            lit(scale.label).alias("label"),
        )
        for scale in SCALES
    )
    return (
        gold.groupBy("location_name")
        .agg(*_summary_aggregates(), least(*pollutant_counts).alias("top"))
        .withColumns(
            {
                "dominant_pollutant": col("top.label"),
                "occurrence_count": -col("top.negated_count"),
            }
        )
        .select(*SUMMARY.names, "occurrence_count")
    )


def compare_with_network(summary: DataFrame) -> DataFrame:
    """Add the number of `locations`, the `network_avg_aqi`, and each mean's difference from the network mean.

    Locations are weighted equally. A positive difference means worse air quality. Network means are computed
    while the summary is materialized, which avoids moving all locations to a single partition.
    """
    materialized = materialize_with_metrics(
        summary, "summary", **{mean: exact_mean(mean) for mean in DIFFERENCE_COLUMNS}
    )
    network_means = {
        mean: materialized.figures[mean] or 0.0 for mean in DIFFERENCE_COLUMNS
    }
    differences = {
        name: (to_hundredths(mean) - round(100 * network_means[mean])) / 100
        for mean, name in DIFFERENCE_COLUMNS.items()
    }
    overall = {
        "locations": lit(materialized.count).cast("long"),
        "network_avg_aqi": lit(network_means["avg_final_aqi"]),
    }
    return materialized.rows.withColumns(overall | differences)


def compute_pollutant_shares(gold: DataFrame) -> DataFrame:
    """Compute how often each pollutant was dominant per location, and flag the most frequent one."""
    location_window = Window.partitionBy("location_name")
    rank_window = location_window.orderBy(
        desc("occurrence_count"), "dominant_pollutant"
    )
    return (
        gold.groupBy("location_name", "dominant_pollutant")
        .agg(count("*").alias("occurrence_count"))
        .withColumns(
            {
                "share": col("occurrence_count")
                / F.sum("occurrence_count").over(location_window),
                "is_top": row_number().over(rank_window) == 1,
            }
        )
    )


def newest_aqi(gold: DataFrame) -> DataFrame:
    """Return the latest gold row, breaking ties by location name, then device name, both ascending."""
    return (
        gold.orderBy(desc("hour_timestamp"), "location_name", "name")
        .select(*DEVICE_HOUR, "final_aqi", "aqi_health_category", "dominant_pollutant")
        .limit(1)
    )


def find_latest_device(readings: DataFrame) -> str | None:
    """Return the device that `newest_aqi` would select, without aggregating the readings."""
    latest = (
        readings.orderBy(
            truncate_to_hour("reading_time").desc(), "location_name", "name"
        )
        .select("name")
        .first()
    )
    return latest and latest["name"]


def newest_gas(observations: DataFrame) -> DataFrame:
    """Return the timestamp and the four gas concentrations of the latest observation."""
    return (
        observations.orderBy(gas_precedence().desc())
        .select(
            "timestamp",
            "carbon_monoxide",
            "ozone",
            "sulphur_dioxide",
            "nitrogen_dioxide",
        )
        .limit(1)
    )
