"""Scalable global ordering using built-in functions and a single shuffle.

Rows are range-partitioned on bounds embedded in the plan as literals, so a retried task receives the
same rows. The bounds come from a sample; they balance the partitions and do not affect the result.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from hazeline.llm.corpus import estimate_num_partitions, unique_column_name

_SAMPLE_PER_RANGE = 100
_MAX_SAMPLE = 1_000_000


def long_array_literal(values: Sequence[int]) -> Column:
    """Return a literal array of longs."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def search_range_bounds(
    df: DataFrame, order_cols: Sequence[str], bounds: Sequence[Row | dict]
) -> Column:
    """Count the sorted `bounds` at or below each row's `order_cols`, using binary search. Nulls sort first."""
    if not bounds:
        return lit(0)
    bound_arrays = {
        name: lit([bound[name] for bound in bounds]).cast(
            f"array<{df.schema[name].dataType.simpleString()}>"
        )
        for name in order_cols
    }

    def bisect_step(acc: Column, step: Column) -> Column:
        next_index = least(acc["passed"] + step, lit(len(bounds)))
        bound = struct(
            *(
                element_at(values, next_index).alias(name)
                for name, values in bound_arrays.items()
            )
        )
        index = when(bound <= acc["key"], next_index).otherwise(acc["passed"])
        return struct(acc["key"].alias("key"), index.alias("passed"))

    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        struct(struct(*order_cols).alias("key"), lit(0).alias("passed")),
        bisect_step,
    )["passed"]


def with_range_id(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    num_rows: int,
    num_ranges: int,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's range partition id as `output_col`. `num_rows` is the approximate row count.

    There is one range per task. Ranges are roughly balanced by row count, or by total `size` if given.
    """
    weight = lit(1) if size is None else greatest(size, lit(1))
    weighted_keys_df = df.select(struct(struct(*order_cols), weight).alias("drawn"))
    fraction = min(
        1.0, min(_SAMPLE_PER_RANGE * num_ranges, _MAX_SAMPLE) / max(num_rows, 1)
    )
    sample = (
        weighted_keys_df.sample(fraction, seed=0)
        .agg(sort_array(collect_list("drawn")))
        .first()[0]
    )
    cum_weights = list(accumulate(weight for _, weight in sample))
    bounds = [
        sample[bisect_left(cum_weights, cum_weights[-1] * i / num_ranges)][0]
        for i in range(1, num_ranges)
        if sample
    ]
    return df.withColumn(output_col, search_range_bounds(df, order_cols, bounds))


def with_position(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    num_rows: int,
    size: Column | None = None,
    places: Column | None = None,
) -> DataFrame:
    """Add a zero-based global row index as `output_col`, or the exclusive prefix sum of `places` if given.

    `num_rows` is the approximate row count. Rows that tie on `order_cols` share a partition, so many ties
    cause skew.
    """
    num_ranges = estimate_num_partitions(df)
    range_col = unique_column_name(df, "range")
    ranged_df = with_range_id(df, order_cols, range_col, num_rows, num_ranges, size)
    places = lit(1) if places is None else places
    range_totals = dict(ranged_df.groupBy(range_col).agg(F.sum(places)).collect())
    range_offsets = long_array_literal(
        list(accumulate((range_totals.get(i, 0) for i in range(num_ranges)), initial=0))
    )
    window = (
        Window.partitionBy(range_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = range_offsets[col(range_col)] + F.sum(places).over(window) - places
    return (
        ranged_df.repartitionById(num_ranges, range_col)
        .withColumn(output_col, position)
        .drop(range_col)
    )
