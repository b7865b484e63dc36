"""String formatting of values for exports, prompts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType


def format_two_decimals(number: Column) -> Column:
    """Format a number with exactly two decimal places, such as `62.50`. Zero is unsigned."""
    return when(number.isNotNull(), format_string("%.2f", F.round(number, 2)))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, omitting microseconds when they are zero."""
    text = date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return replace(text, lit(".000000"), lit(""))


def format_double(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as `68.0` or `1.5E7`."""
    text = when(number == 0, "0.0").when(F.abs(number) < 1e15, number.cast("string"))
    # Before version 19, Java prints extra digits for some very large doubles.
    for precision in (14, 15):
        rounded = format_string(f"%.{precision}e", number)
        text = text.when(
            rounded.try_cast("double") == number,
            regexp_replace(rounded, r"(\.\d+?)0*e\+", "$1E"),
        )
    return text.otherwise(number.cast("string"))


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value of any type as a string, preserving nulls."""
    return (
        format_double(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )
