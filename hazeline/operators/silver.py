"""Bronze-to-silver transformations that cast and validate sensor readings and gas observations.

All functions except `to_gas_silver` are stateless, so they support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, struct, to_date, when
from pyspark.sql.types import StructType

from hazeline.functions.parsing import (
    null_if_non_finite,
    null_if_empty,
    parse_as,
    parse_minute_time,
)
from hazeline.functions.times import from_epoch_nanos
from hazeline.schemas import (
    DOUBLE,
    REQUIRED_SENSOR_COLUMNS,
    SILVER_GAS,
    TYPED_SENSOR,
    WEATHER,
)


def conform_schema(
    raw_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by the columns of `schema` in order and cast to their types.

    Missing columns are filled with nulls and extra columns are dropped. Name matching is case-sensitive.
    """
    input_columns = set(raw_df.columns)
    exprs = {
        name: f"string(`{name}`)" if name in input_columns else "string(NULL)"
        for name in schema.names
    }
    return raw_df.select(
        *keep,
        *(
            parse_as(exprs[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
    )


def parse_valid_readings(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse sensor rows, including weather columns, and drop any without a time, position, location or device.

    Measurements are not validated: null, negative and duplicate values are retained.
    """
    typed_df = conform_schema(raw_df, TYPED_SENSOR, keep)
    numeric_columns = REQUIRED_SENSOR_COLUMNS[:3]
    other_columns = [name for name in TYPED_SENSOR.names if name not in numeric_columns]
    # The generator blocks predicate pushdown, which would otherwise evaluate the parsing expressions twice.
    return (
        typed_df.select(*keep, inline(array(struct(*numeric_columns))), *other_columns)
        .dropna(subset=REQUIRED_SENSOR_COLUMNS)
        .withColumn("reading_time", from_epoch_nanos(col("time_nano")))
        .withColumn("date", to_date("reading_time"))
    )


def to_sensor_silver(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert raw sensor rows to the silver schema, which excludes the weather columns."""
    return parse_valid_readings(raw_df, keep).drop(*WEATHER)


def parse_reading_dates(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and the silver `date` of each raw sensor row, parsing only the timestamp."""
    times_df = conform_schema(raw_df, StructType([TYPED_SENSOR["time_nano"]]), keep)
    return times_df.select(
        *keep, to_date(from_epoch_nanos(col("time_nano"))).alias("date")
    )


def find_sensor_rejects(raw_df: DataFrame) -> DataFrame:
    """The raw rows that `sensor_silver` drops, unchanged, with `reasons` such as `name:missing`."""
    reject_reasons = (
        when(null_if_empty(col(name)).isNull(), f"{name}:missing").when(
            parse_as(name, TYPED_SENSOR[name].dataType).isNull(), f"{name}:malformed"
        )
        for name in REQUIRED_SENSOR_COLUMNS
    )
    return raw_df.withColumn("reasons", concat_ws(",", *reject_reasons)).filter(
        col("reasons") != ""
    )


def project_gas(snapshots: DataFrame) -> DataFrame:
    """Project gas snapshots onto the silver schema. All rows are retained, even those without a timestamp."""
    numeric_columns = [field.name for field in SILVER_GAS if field.dataType == DOUBLE]
    return snapshots.select(
        *(
            null_if_non_finite(f"try_cast({name} AS DOUBLE)").alias(name)
            for name in numeric_columns
        ),
        parse_minute_time("time").alias("timestamp"),
    ).withColumn("date", to_date("timestamp"))


def to_gas_silver(snapshots: DataFrame) -> DataFrame:
    """Convert gas snapshots to the silver schema, deduplicating polls that returned the same observation."""
    return project_gas(snapshots).distinct()
