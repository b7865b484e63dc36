"""Data quality checks for the sensor feed: completeness, malformed data and ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    col,
    count,
    crc32,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    to_date,
    to_json,
    when,
    xxhash64,
)

from hazeline.functions.parsing import parse_as
from hazeline.functions.times import HOUR_SECONDS, seconds_between
from hazeline.operators.csv_records import split_files
from hazeline.operators.quantiles import percentile, ranked_values
from hazeline.schemas import (
    PARTICULATES,
    SENSOR_COLUMNS,
    SENSOR_HEADER,
    STRING,
    TYPED_SENSOR,
    WEATHER,
)
from hazeline.scratch import materialize


def reconcile(source_objects: DataFrame, bronze_objects: DataFrame) -> DataFrame:
    """Reconcile eligible source objects with bronze on `dest_key`. Only digests are shuffled, not bodies.

    An object is `same` or `changed` if it exists on both sides, and an `orphan` if it exists only in bronze.
    A source-only object is `missing`, or `stranded` if it was written after its day ended, too late for a
    same-day import to pick it up.
    """
    source = source_objects.select(
        "dest_key",
        sha2("body", 256).alias("source_digest"),
        octet_length("body").cast("long").alias("source_bytes"),
        (to_date("modified_at") > col("day")).alias("late"),
    )
    bronze = bronze_objects.select(
        col("object_key").alias("dest_key"),
        sha2("body", 256).alias("landed_digest"),
        octet_length("body").cast("long").alias("landed_bytes"),
    )
    state = (
        when(col("source_digest").isNull(), "orphan")
        .when(col("source_digest") == col("landed_digest"), "same")
        .when(col("landed_digest").isNotNull(), "changed")
        .when(col("late"), "stranded")
        .otherwise("missing")
    )
    joined = source.join(bronze, "dest_key", "full")
    return joined.select(
        "dest_key", state.alias("state"), "source_bytes", "landed_bytes"
    )


def summarize_headers(files: DataFrame) -> DataFrame:
    """Summarize each distinct sensor file header with its missing and extra columns, and file and record counts."""
    expected_columns = lit(list(SENSOR_HEADER))
    extra_columns = F.filter("names", lambda name: ~name.isin(*SENSOR_HEADER))
    return (
        split_files(files)
        .groupBy(array_join("header", "|").alias("layout"))
        .agg(
            F.min("header").alias("names"),
            count("*").alias("files"),
            F.sum(size("records")).alias("records"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .filter(col("names").isNotNull())
        .select(
            col("layout").alias("header"),
            "files",
            "records",
            array_join(array_except(expected_columns, "names"), "|").alias(
                "missing_columns"
            ),
            array_join(extra_columns, "|").alias("extra_columns"),
            "first_seen",
            "last_seen",
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute missing and malformed counts and min/max values per sensor column and ingestion date, in one pass."""
    typed = raw.withColumns(
        {
            f"typed_{field.name}": parse_as(field.name, field.dataType)
            for field in TYPED_SENSOR
        }
    )

    def column_profile_sql(name: str) -> str:
        numeric_sql = (
            "double(NULL)"
            if TYPED_SENSOR[name].dataType == STRING
            else f"double(typed_{name})"
        )
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count_if({name} != '') AS missing,
            count_if({name} != '') - count(typed_{name}) AS malformed,
            min({numeric_sql}) AS min_value,
            max({numeric_sql}) AS max_value
        )"""

    return (
        typed.groupBy(to_date("landed_at").alias("landed_date"))
        .agg(
            array(*(expr(column_profile_sql(name)) for name in SENSOR_COLUMNS)).alias(
                "columns"
            )
        )
        .select("landed_date", inline("columns"))
    )


def compute_ingestion_lag(readings: DataFrame) -> DataFrame:
    """Compute ingestion lag statistics per location. The lag determines the lookback needed to refresh gold."""
    delays = readings.select(
        "location_name", seconds_between("reading_time", "landed_at").alias("delay")
    )
    delay = col("delay")
    delay_conditions = {
        "early": delay < 0,
        "over_8h": delay > 8 * HOUR_SECONDS,
        "over_24h": delay > 24 * HOUR_SECONDS,
    }
    return (
        ranked_values(delays, ["location_name"], "delay")
        .groupBy("location_name")
        .agg(
            F.sum("frequency").alias("readings"),
            *(
                F.sum(when(condition, col("frequency")).otherwise(0)).alias(name)
                for name, condition in delay_conditions.items()
            ),
            percentile("delay", 50).alias("median_seconds"),
            percentile("delay", 95).alias("p95_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def find_frequent_values(raw: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find raw values, such as sentinels, that make up at least 1 / `inverse_support` of a measurement column.

    Nulls are excluded. Sensor values have low cardinality, so partial aggregation before the shuffle
    is as cheap as a sketch, and `estimated_count` is exact despite its name.
    """
    counts = (
        raw.unpivot([], list(PARTICULATES + WEATHER), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("estimated_count"))
    )
    # Safe to broadcast: only six rows, one per measurement column.
    totals = broadcast(
        counts.groupBy("column_name").agg(F.sum("estimated_count").alias("total"))
    )
    return (
        counts.join(totals, "column_name")
        .filter(col("estimated_count") * inverse_support >= col("total"))
        .select("column_name", "value", "total", "estimated_count")
    )


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Find files with the same lines, in any order, as a file ingested earlier under a different key.

    Silver is not deduplicated, so these readings are double-counted in the hourly means. Each file's
    fingerprint is a sum of line hashes, which avoids sorting its lines or shuffling them to one partition.
    """
    line_json = to_json(struct(*SENSOR_COLUMNS))
    line_hashes = raw.select(
        "object_key",
        "landed_at",
        xxhash64(line_json).alias("hash"),
        crc32(line_json).alias("check"),
    )
    files = materialize(
        line_hashes.groupBy("object_key").agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("lines"),
            *(
                F.sum(col(name).cast("decimal(20, 0)")).alias(name)
                for name in ("hash", "check")
            ),
        ),
        "files",
    )
    fingerprint_columns = ["lines", "hash", "check"]
    originals = (
        files.groupBy(*fingerprint_columns)
        .agg(
            F.min(struct("landed_at", "object_key"))["object_key"].alias(
                "original_key"
            ),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        files.join(materialize(originals, "originals"), fingerprint_columns)
        .filter(col("object_key") != col("original_key"))
        .select("object_key", "landed_at", "lines", "original_key")
    )
