"""Approximate statistics over the full history, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from hazeline.schemas import DATE, LONG, PM1_0, PM2_5, PM10_0, schema_of

DAILY_SKETCHES_SCHEMA = schema_of(
    readings=LONG, devices=BinaryType(), distinct_readings=BinaryType(), date=DATE
)

_POLLUTANTS = {"PM1.0": PM1_0, "PM2.5": PM2_5, "PM10": PM10_0}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
_SKETCH_COLUMNS = ("devices", "distinct_readings")
# 2^15 HyperLogLog registers take 32 KiB and have a standard error of 0.6%.
_REGISTER_BITS = 15


def compute_particulate_percentiles(
    readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p98 per location and pollutant, with a rank error of at most n / `accuracy`."""
    summaries = (
        struct(
            lit(label).alias("pollutant"),
            count(column).alias("value_count"),
            percentile_approx(column, list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        for label, column in _POLLUTANTS.items()
    )
    return (
        readings.groupBy("location_name")
        .agg(array(*summaries).alias("summaries"))
        .select("location_name", inline("summaries"))
        .filter(col("value_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Count readings and build HyperLogLog sketches of distinct devices and readings per date."""
    return readings.groupBy("date").agg(
        count("*").alias("readings"),
        hll_sketch_agg("name", _REGISTER_BITS).alias("devices"),
        hll_sketch_agg(xxhash64("name", "time_nano"), _REGISTER_BITS).alias(
            "distinct_readings"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct devices and readings from `build_daily_sketches` output."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in _SKETCH_COLUMNS
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in _SKETCH_COLUMNS
            ),
        )
        .filter(col("readings").isNotNull())
    )
