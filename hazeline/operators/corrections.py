"""Deduplicate resent and corrected readings, keeping the latest version per device and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from hazeline.functions.times import from_epoch_nanos
from hazeline.operators.gold import CHANNELS
from hazeline.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema_of

MERGED_READINGS = schema_of(
    name=STRING,
    time_nano=LONG,
    location_name=STRING,
    reading_time=TIMESTAMP,
    landed_at=TIMESTAMP,
    pm1_0=DOUBLE,
    pm2_5=DOUBLE,
    pm10_0=DOUBLE,
    versions=LONG,
    date=DATE,
)

# Versions are compared on these columns in order and the highest is kept. Nulls sort lowest.
_PRECEDENCE_COLUMNS = ("landed_at", "pm2_5", "pm10_0", "pm1_0", "location_name")


def to_versioned_readings(readings: DataFrame) -> DataFrame:
    """Convert readings with a `landed_at` column to the `MERGED_READINGS` schema, setting `versions` to 1."""
    return readings.withColumnsRenamed(
        {column: channel for channel, column in CHANNELS.items()}
    ).select(
        *(
            lit(1).cast("long").alias(name) if name == "versions" else name
            for name in MERGED_READINGS.names
        )
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version per device and timestamp. Applying this incrementally gives the same result."""
    # Nearly every key is unique, so partial aggregation before the shuffle would sort all rows twice for no benefit.
    return (
        versions.repartition("name", "time_nano")
        .groupBy("name", "time_nano")
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        .select(
            "name",
            "time_nano",
            "winner.*",
            "versions",
            from_epoch_nanos(col("time_nano")).alias("reading_time"),
        )
        .withColumn("date", to_date("reading_time"))
        .select(*MERGED_READINGS.names)
    )


def merge_reading_versions(readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading, with the number of `versions` received."""
    return latest_versions(to_versioned_readings(readings))
