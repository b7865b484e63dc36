"""Deterministic means using fixed-point arithmetic.

A floating-point mean depends on summation order, and therefore on partitioning. At an AQI breakpoint,
that rounding error can change the index. These means are independent of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hazeline.schemas import DOUBLE, LONG, schema_of

PARTIAL_SUMS_SCHEMA = schema_of(units=DOUBLE, fractions=LONG, count=LONG)


def _to_millionths_sql(value: str) -> str:
    """Build SQL that scales `value` to integer millionths. Only values with many digits need the slow decimal cast."""
    scaled = f"rint(({value}) * 1e6)"
    return (
        f"CASE WHEN abs({value}) < 1e9 AND {scaled} / 1e6 = ({value}) THEN bigint({scaled})"
        f" ELSE bigint(try_cast({value} AS DECIMAL(18, 6)) * 1000000) END"
    )


def _partial_sums_sql(value: str) -> tuple[str, str, str]:
    """Build SQL for the integer-part sum, fractional-part sum and count.

    Summing the parts separately avoids overflow and is faster than summing a wide decimal.
    """
    millionths = _to_millionths_sql(value)
    return (
        f"sum(double({millionths} div 1000000))",
        f"sum({millionths} % 1000000)",
        f"count({millionths})",
    )


def _finalize_mean(integer_sum: str, fraction_sum: str, count: str) -> Column:
    mean = (
        f"CASE WHEN abs({integer_sum}) < 1e12 THEN (bigint({integer_sum}) * 1000000 + {fraction_sum}) div {count}"
        f" ELSE (CAST({integer_sum} AS DECIMAL(28, 0)) * 1000000 + {fraction_sum}) div {count} END"
    )
    return expr(f"(round({mean}, -4) div 10000) / 100")


def exact_mean(value: str) -> Column:
    """Average the non-null values to two decimal places, rounding half away from zero.

    Values are first rounded to six decimal places, and magnitudes of 1e12 or more are ignored.
    """
    return _finalize_mean(*_partial_sums_sql(value))


def exact_sums(value: str) -> Column:
    """Compute the partial aggregate for `exact_mean` as a `PARTIAL_SUMS_SCHEMA` struct."""
    return expr(f"struct({', '.join(_partial_sums_sql(value))})").cast(
        PARTIAL_SUMS_SCHEMA
    )


def mean_of_sums(partial_sums: str) -> Column:
    """Merge partial aggregates from `exact_sums` into the `exact_mean` of the underlying rows."""
    return _finalize_mean(
        *(f"sum({partial_sums}.{field})" for field in PARTIAL_SUMS_SCHEMA.names)
    )


def mean_index(index: str) -> Column:
    """Average index values like `exact_mean`. Plain `avg` suffices because integers sum exactly as doubles."""
    return expr(f"round(avg({index}), 2)")


def to_hundredths(value: str) -> Column:
    """Scale a two-decimal value to integer hundredths so that differences are exact."""
    return expr(f"bigint(rint(({value}) * 100))")
