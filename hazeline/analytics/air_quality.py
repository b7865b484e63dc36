"""Gold table analytics: dashboards, rollups, rankings, pollution episodes, audits and AQI recomputation."""

import math
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    expr,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from hazeline.functions import aqi
from hazeline.functions.aqi import (
    CATEGORY_BOUNDS,
    GAS_SCALES,
    PM_SCALES,
    SCALES,
    Band,
    Scale,
)
from hazeline.functions.parsing import null_if_non_finite
from hazeline.functions.times import hourly_window, timestamp_literal, with_hour_number
from hazeline.operators.gold import with_aqi
from hazeline.schemas import DEVICE_HOUR, LOCATION_HOUR
from hazeline.scratch import materialize


def _get_worst_device_per_hour(gold: DataFrame) -> DataFrame:
    """Return the device count and highest-AQI device per location and hour, breaking ties by lowest name."""
    device_columns = ("name", "final_aqi", "aqi_health_category", "dominant_pollutant")
    sort_key = when(
        col("final_aqi").isNotNull(), struct(-col("final_aqi"), *device_columns)
    )
    return (
        gold.groupBy(*LOCATION_HOUR)
        .agg(count("*").alias("devices"), F.min(sort_key).alias("worst"))
        .select(
            *LOCATION_HOUR, "devices", *(f"worst.{name}" for name in device_columns)
        )
        .transform(with_hour_number)
    )


def build_aqi_dashboard(
    gold: DataFrame, as_of: datetime, stale_after: timedelta = timedelta(hours=8)
) -> DataFrame:
    """Return each location's latest AQI before `as_of`, with its 24-hour change and a staleness flag."""
    location_window = hourly_window("location_name")
    return (
        _get_worst_device_per_hour(
            gold.filter(col("hour_timestamp") < timestamp_literal(as_of))
        )
        .withColumns(
            {
                "change_24h": col("final_aqi")
                - F.max("final_aqi").over(location_window.rangeBetween(-24, -24)),
                "stale": col("hour_timestamp") < timestamp_literal(as_of - stale_after),
                "is_latest": lead("hour_timestamp").over(location_window).isNull(),
            }
        )
        .filter("is_latest")
        .drop("hour", "is_latest")
    )


def build_daily_rollup(gold: DataFrame) -> DataFrame:
    """Aggregate AQI statistics and hours per health category by location and date, with subtotals and a grand total."""
    categories = dict(
        zip(
            ("good", "moderate", "sensitive", "unhealthy"), CATEGORY_BOUNDS, strict=True
        )
    )
    # Pre-aggregate device-hours to device-days, because the cube expands each input row into four.
    device_days = gold.groupBy("location_name", "date", "name").agg(
        count("*").alias("hours"),
        F.sum("final_aqi").alias("aqi_sum"),
        F.max("final_aqi").alias("max_aqi"),
        *(
            count_if(col("aqi_health_category") == category).alias(name)
            for name, category in categories.items()
        ),
    )
    grouping_level = lit(["location_date", "location", "date", "all"])[
        grouping_id().cast("int")
    ]
    totals = device_days.cube("location_name", "date").agg(
        grouping_level.alias("level"),
        F.sum("hours").alias("gold_rows"),
        count_distinct("name").alias("devices"),
        (F.sum("aqi_sum") / F.sum("hours")).alias("avg_aqi"),
        F.max("max_aqi").alias("max_aqi"),
        *(F.sum(name).alias(name) for name in categories),
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def rank_worst_locations(summaries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most polluted locations per date, with their overall rank on the previous day.

    Avoids a full ranking of each date. Every task keeps its local top N rows before the shuffle, and the
    previous rank is computed only for the top N locations, by counting the locations ranked ahead of them.
    """
    daily = materialize(
        summaries.select(
            "date", "location_name", "avg_final_aqi", "dominant_pollutant"
        ),
        "summaries",
    )
    sort_key = struct((-col("avg_final_aqi")).alias("negated_aqi"), "location_name")
    rank = row_number().over(
        Window.partitionBy("date").orderBy(desc("avg_final_aqi"), "location_name")
    )
    top_locations = daily.withColumn("place", rank).filter(col("place") <= top_n)
    previous_day = daily.select(
        date_add("date", 1).alias("date"), "location_name", sort_key.alias("standing")
    )
    # Both broadcast sides have at most `top_n` rows per date.
    previous_sort_keys = previous_day.join(
        broadcast(top_locations), ["date", "location_name"]
    )
    previous_ranks = (
        previous_day.select("date", col("standing").alias("rival"))
        .join(broadcast(previous_sort_keys), "date")
        .groupBy("date", "place")
        .agg(
            count_if(col("rival") <= col("standing"))
            .cast("int")
            .alias("previous_place")
        )
    )
    return top_locations.join(previous_ranks, ["date", "place"], "left")


def find_pollution_episodes(
    gold: DataFrame, threshold: float = CATEGORY_BOUNDS["Moderate"], min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which a location's highest AQI exceeded `threshold`, with their peaks.

    Pass gold built with `missing="skip"`, or gaps in the data will count as pollution.
    """
    episode_id = col("hour") - row_number().over(hourly_window("location_name"))
    peak = F.min(struct(-col("final_aqi"), "hour_timestamp", "dominant_pollutant"))
    return (
        _get_worst_device_per_hour(gold)
        .filter(col("final_aqi") > threshold)
        .withColumn("spell", episode_id)
        .groupBy("location_name", "spell")
        .agg(
            F.min("hour_timestamp").alias("start_hour"),
            F.max("hour_timestamp").alias("end_hour"),
            count("*").alias("hours"),
            F.max("final_aqi").alias("peak_aqi"),
            peak["hour_timestamp"].alias("peak_hour"),
            peak["dominant_pollutant"].alias("peak_pollutant"),
        )
        .filter(col("hours") >= min_hours)
        .drop("spell")
    )


def audit_capped_aqi(measured_gold: DataFrame) -> DataFrame:
    """Measure how often scoring missing data at the cap inflates the reported AQI, per location and date.

    `measured_gold` must be built with `missing="skip"`. The capped AQI is derived from the same row, avoiding a join.
    """
    column_mapping = {
        "final_aqi": "measured_aqi",
        "aqi_health_category": "measured_category",
    }

    def any_null_sql(scales: tuple[Scale, ...]) -> str:
        return " OR ".join(f"{scale.concentration} IS NULL" for scale in scales)

    return (
        with_aqi(measured_gold.withColumnsRenamed(column_mapping), "cap")
        .groupBy("location_name", "date")
        .agg(
            count("*").alias("gold_rows"),
            count_if(expr(any_null_sql(PM_SCALES))).alias("missing_pm"),
            count_if(expr(any_null_sql(GAS_SCALES))).alias("missing_gas"),
            count_if(expr("measured_aqi IS DISTINCT FROM final_aqi")).alias("inflated"),
            count_if(
                expr("measured_category IS DISTINCT FROM aqi_health_category")
            ).alias("category_changed"),
        )
    )


def _flag_valid_bands(bands: DataFrame) -> DataFrame:
    is_valid = col("pollutant").isin([scale.label for scale in SCALES]) & (
        col("c_hi") > col("c_lo")
    )
    for field in Band._fields:
        is_valid &= null_if_non_finite(field).isNotNull()
    return bands.withColumn("usable", is_valid)


def _compute_indices_inline(gold: DataFrame, bands: list[Row]) -> DataFrame:
    """Compute sub-indices by inlining a small set of bands as literals, as is done for the standard bands."""

    def build_sub_index(scheme: str, scale: Scale) -> Column:
        rows = [
            row
            for row in bands
            if row.usable and (row.scheme, row.pollutant) == (scheme, scale.label)
        ]
        rows.sort(key=lambda row: (row.c_hi, row.band_id))
        if not rows:
            return lit(None).cast("double")
        scheme_bands = tuple(
            Band(row.c_lo, row.c_hi, row.i_lo, row.i_hi) for row in rows
        )
        scheme_scale = replace(
            scale,
            bands=scheme_bands,
            cap=max(band.i_hi for band in scheme_bands),
            factor=1,
            divisor=1,
        )
        return aqi.sub_index(scheme_scale, scale.concentration)

    schemes = (
        struct(
            lit(scheme).alias("scheme"),
            *(build_sub_index(scheme, scale).alias(scale.index) for scale in SCALES),
        )
        for scheme in sorted({row.scheme for row in bands})
    )
    return gold.select(*DEVICE_HOUR, "final_aqi", inline(array(*schemes)))


def _compute_indices_by_join(gold: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute sub-indices with a range join, which supports any number of bands.

    The ranges `above` < `level` <= `up_to` cover every concentration exactly once.
    """
    scale_window = Window.partitionBy("scheme", "pollutant")
    ordered_window = scale_window.orderBy("c_hi", "band_id")
    ranges = bands.filter("usable").select(
        "scheme",
        "pollutant",
        lag("c_hi", default=-math.inf).over(ordered_window).alias("above"),
        when(lead("c_hi").over(ordered_window).isNull(), math.inf)
        .otherwise(col("c_hi"))
        .alias("up_to"),
        struct(*Band._fields).alias("band"),
        F.max("i_hi").over(scale_window).alias("ceiling"),
    )
    # An empty-string sentinel pollutant matches once per scheme, so the join keeps rows with no matching band.
    sentinel_ranges = bands.selectExpr(
        "scheme", "'' AS pollutant", "double('-inf') AS above", "double('inf') AS up_to"
    )
    stack_args = ", ".join(
        ["'', 0D", *(f"'{scale.label}', {scale.concentration}" for scale in SCALES)]
    )
    sub_index = when(expr("level > band.c_hi"), col("ceiling")).otherwise(
        aqi.interpolate("level", "band")
    )
    return (
        gold.selectExpr(
            *DEVICE_HOUR,
            "final_aqi",
            f"stack({len(SCALES) + 1}, {stack_args}) AS (pollutant, level)",
        )
        .join(
            ranges.unionByName(sentinel_ranges.distinct(), allowMissingColumns=True),
            "pollutant",
        )
        .filter("level > above AND level <= up_to")
        .withColumn("index", sub_index)
        .groupBy("scheme", *DEVICE_HOUR, "final_aqi")
        .agg(
            *(
                expr(
                    f"max(index) FILTER (WHERE pollutant = '{scale.label}') AS {scale.index}"
                )
                for scale in SCALES
            )
        )
    )


def recompute_aqi_by_scheme(
    gold: DataFrame, bands: DataFrame, max_formula_bands: int = 200
) -> DataFrame:
    """Recompute each gold row's AQI under every scheme in `bands`, and return it alongside the standard AQI.

    Bands are in micrograms per cubic metre. Concentrations above all bands are capped at the highest
    index, and missing concentrations get a null index.
    """
    bands = _flag_valid_bands(bands)
    band_rows = bands.take(max_formula_bands + 1)
    indexed = (
        _compute_indices_inline(gold, band_rows)
        if 0 < len(band_rows) <= max_formula_bands
        else _compute_indices_by_join(gold, bands)
    )
    return indexed.withColumn("restated_aqi", aqi.final_aqi()).select(
        "scheme",
        *DEVICE_HOUR,
        "final_aqi",
        "restated_aqi",
        aqi.dominant_pollutant("restated_aqi").alias("restated_pollutant"),
    )
