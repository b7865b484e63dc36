"""Skew-resistant window operations that avoid sending a hot key to a single task.

A window over one device's readings sorts all of them in one task. When a key is too large for
that, its rows are split into consecutive slices of bounded size. Each slice is processed independently,
and a second pass over a few rows per slice corrects results that cross slice boundaries. The results
are identical to those of a plain window, which is used when there are no hot keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    try_subtract,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from hazeline.parallel import task_count
from hazeline.scratch import materialize, materialize_with_metrics

MAX_SLICE_ROWS = 1_000_000
# Sorting up to this many rows in one task is faster than slicing them, regardless of skew.
_HOT_KEY_ROW_FLOOR = 50_000

# Maps each output column to a decomposable aggregate (`F.sum`, `F.min`, `F.max`) and its input.
Aggregations = Mapping[str, tuple[Callable[[Column], Column], Column]]

_SLICE_COLUMN = "_slice"


class Sequences:
    """Rows partitioned by `keys` and sorted by `order`. Together these must be unique and not null.

    The rows are materialized eagerly to detect hot keys: those with more than `max_rows`
    rows, or with more than the average number of rows per task.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        max_rows: int = MAX_SLICE_ROWS,
    ):
        self._keys, self._order = list(keys), order
        materialized = materialize_with_metrics(rows, "sequences")
        self._rows = materialized.rows
        self._sliced = False
        skew_threshold = min(
            max_rows,
            max(
                _HOT_KEY_ROW_FLOOR, materialized.count // task_count(rows.sparkSession)
            ),
        )
        if materialized.count > skew_threshold:
            hot_keys = materialize_with_metrics(
                materialized.rows.groupBy(*keys)
                .count()
                .filter(col("count") > skew_threshold)
                .select(*keys),
                "hot-keys",
            )
            self._sliced = hot_keys.count > 0
        if self._sliced:
            # Row IDs increase in global sort order. Materializing them pins the sampled range bounds.
            sliced = (
                materialized.rows.join(hot_keys.rows, self._keys, "left_semi")
                .repartitionByRange(*keys, order)
                .sortWithinPartitions(*keys, order)
                .withColumn(
                    _SLICE_COLUMN, expr(f"monotonically_increasing_id() div {max_rows}")
                )
            )
            unsliced = materialized.rows.join(
                hot_keys.rows, self._keys, "left_anti"
            ).withColumn(_SLICE_COLUMN, lit(0))
            self._rows = materialize(sliced, "slices").unionByName(unsliced)
        self._slice_keys = [*keys, _SLICE_COLUMN] if self._sliced else self._keys

    def with_adjacent(
        self, max_offset: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add the window columns from `build_columns`, which may lag or lead by at most `max_offset` rows."""
        slice_window = Window.partitionBy(*self._slice_keys).orderBy(self._order)
        if not self._sliced:
            return self._rows.withColumns(build_columns(slice_window))

        def is_near_boundary(offset: int) -> Column:
            return (
                lag(_SLICE_COLUMN, offset).over(slice_window).isNull()
                | lead(_SLICE_COLUMN, offset).over(slice_window).isNull()
            )

        flagged = self._rows.withColumns(
            {
                "_redo": is_near_boundary(max_offset),
                "_context": is_near_boundary(2 * max_offset),
            }
        )
        interior_rows = flagged.withColumns(build_columns(slice_window)).filter(
            ~col("_redo")
        )
        key_window = Window.partitionBy(*self._keys).orderBy(self._order)
        boundary_rows = (
            flagged.filter("_context")
            .withColumns(build_columns(key_window))
            .filter("_redo")
        )
        return interior_rows.unionByName(boundary_rows).drop(
            _SLICE_COLUMN, "_redo", "_context"
        )

    def with_running(
        self, before: Aggregations | None = None, after: Aggregations | None = None
    ) -> DataFrame:
        """Add running aggregates over all rows strictly `before` and strictly `after` each row; null for an empty frame."""
        aggregations = {**(before or {}), **(after or {})}

        def build_exclusive_window(
            name: str, keys: list[str], order: str
        ) -> WindowSpec:
            direction = asc if name in (before or {}) else desc
            return (
                Window.partitionBy(*keys)
                .orderBy(direction(order))
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        slice_aggs = {
            name: agg_func(value).over(
                build_exclusive_window(name, self._slice_keys, self._order)
            )
            for name, (agg_func, value) in aggregations.items()
        }
        if not self._sliced:
            return self._rows.withColumns(slice_aggs)
        carry_columns = {name: f"_carried_{name}" for name in aggregations}
        cross_slice_aggs = (
            self._rows.groupBy(*self._slice_keys)
            .agg(
                *(
                    agg_func(value).alias(carry_columns[name])
                    for name, (agg_func, value) in aggregations.items()
                )
            )
            .withColumns(
                {
                    carry_columns[name]: agg_func(carry_columns[name]).over(
                        build_exclusive_window(name, self._keys, _SLICE_COLUMN)
                    )
                    for name, (agg_func, _) in aggregations.items()
                }
            )
        )
        return (
            self._rows.join(cross_slice_aggs, self._slice_keys)
            .withColumns(
                {
                    name: _merge_partials(
                        agg_func, slice_aggs[name], col(carry_columns[name])
                    )
                    for name, (agg_func, _) in aggregations.items()
                }
            )
            .drop(_SLICE_COLUMN, *carry_columns.values())
        )

    def runs(self, value_column: str, max_gap: int | None = None) -> DataFrame:
        """Find the maximal runs of consecutive rows with equal `value_column`, each at most `max_gap` after the previous.

        Returns the keys, `value_column`, the run's `first` and `last` order values and its `length` in rows.
        """
        order = col(self._order)
        single_row_runs = self._rows.withColumns(
            {"first": order, "last": order, "length": lit(1)}
        )
        if isinstance(
            data_type := single_row_runs.schema[value_column].dataType,
            FloatType | DoubleType,
        ):
            # A run can mix -0.0 and 0.0. Adding zero normalizes its value to 0.0.
            single_row_runs = single_row_runs.withColumn(
                value_column, col(value_column) + lit(0).cast(data_type)
            )
        segments = _merge_run_segments(
            single_row_runs, self._slice_keys, value_column, max_gap
        )
        if not self._sliced:
            return segments.drop("_edge")
        boundary_runs = _merge_run_segments(
            segments.filter("_edge"),
            self._keys,
            value_column,
            max_gap,
            across_slices=True,
        )
        return (
            segments.filter(~col("_edge"))
            .drop(_SLICE_COLUMN)
            .unionByName(boundary_runs)
            .drop("_edge")
        )


def _merge_partials(
    agg_func: Callable[[Column], Column], left: Column, right: Column
) -> Column:
    """Combine two partial results of `agg_func`, either of which may be null."""
    if agg_func is F.sum:
        return coalesce(left + right, left, right)
    return {F.min: least, F.max: greatest}[agg_func](left, right)


def _merge_run_segments(
    segments: DataFrame,
    keys: list[str],
    value_column: str,
    max_gap: int | None,
    across_slices: bool = False,
) -> DataFrame:
    """Merge adjacent segments of the same run. `_edge` flags the first and last run of each key.

    Each run is emitted from its last segment in a single sorted pass. Grouping by run would fill a hash
    table with nearly every row, since most runs are one row long.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    continues_run = col(value_column) == lag(value_column).over(window)
    if max_gap is not None:
        continues_run &= try_subtract("first", lag("last").over(window)) <= max_gap
    if across_slices:
        # The two boundary segments of one slice are known to be separate runs.
        continues_run &= col(_SLICE_COLUMN) != lag(_SLICE_COLUMN).over(window)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_run, running_length, run_offset, next_starts_run = map(
        col, ("_starts", "_total", "_earlier", "_next_starts")
    )
    return (
        segments.withColumns(
            {
                "_starts": ~continues_run.eqNullSafe(True),
                "_total": F.sum("length").over(running_window),
            }
        )
        .withColumns(
            {
                "_first": F.max(when(starts_run, col("first"))).over(running_window),
                "_earlier": F.max(
                    when(starts_run, running_length - col("length"))
                ).over(running_window),
                "_next_starts": lead(starts_run).over(window),
            }
        )
        .filter(next_starts_run | next_starts_run.isNull())
        .select(
            *keys,
            value_column,
            col("_first").alias("first"),
            "last",
            (running_length - run_offset).alias("length"),
            ((run_offset == 0) | next_starts_run.isNull()).alias("_edge"),
        )
    )
