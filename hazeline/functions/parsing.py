"""Strict parsing of raw strings into numbers and timestamps. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif
from pyspark.sql.types import DataType, DoubleType, LongType

_INTEGER_PATTERN = r"^\s*+[+-]?+[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_MINUTE_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def null_if_non_finite(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating `number` only once.
    return expr(f"nanvl(({number}) % double('inf'), NULL)")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def _strict_cast(text: str, sql_type: str, pattern: str) -> str:
    """Build SQL that casts `text` only if it matches `pattern`.

    Spark's casts also accept `1d`, `0x1p3` and leading or trailing control characters. A string that starts
    with a printable character, ends in a digit and has no `x` is none of these. Nearly all values take
    this fast path and skip the regex, which would otherwise double the cost of a scan.
    """
    fast_path_condition = (
        f"{text} >= '+' AND contains('0123456789', substr({text}, -1))"
    )
    if sql_type == "DOUBLE":
        fast_path_condition += (
            f" AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
        )
    return f"CASE WHEN ({fast_path_condition}) OR {text} RLIKE r'{pattern}' THEN try_cast({text} AS {sql_type}) END"


def parse_as(text: str, data_type: DataType) -> Column:
    """Parse raw text as `data_type`. Empty strings become null, and numbers may have surrounding whitespace.

    A long must be optionally signed digits that fit in 64 bits. A double must be a finite decimal number.
    """
    if isinstance(data_type, LongType):
        return expr(_strict_cast(text, "BIGINT", _INTEGER_PATTERN))
    if isinstance(data_type, DoubleType):
        return null_if_non_finite(_strict_cast(text, "DOUBLE", _DECIMAL_PATTERN))
    return expr(f"try_cast(nullif({text}, '') AS {data_type.simpleString()})")


def parse_minute_time(text: str) -> Column:
    """A UTC time in exactly the form `2025-01-31T23:00`."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_MINUTE_TIME_PATTERN}' THEN try_cast({text} AS TIMESTAMP_LTZ) END"
    )
