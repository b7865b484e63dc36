"""Tests that slicing a hot key does not change results. Slices are tiny so that most windows and runs cross a boundary."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when
from hazeline.operators.sequences import Sequences
from tests.archives import make_df
from tests.compare import assert_same_rows
from tests.usage import capture_tasks


def generate_series():
    rng = random.Random(5)
    sizes = {"hot": 300, "short": 4, "single": 1}
    times = {key: sorted(rng.sample(range(500), size)) for key, size in sizes.items()}
    return {
        key: [
            (time, 0 if 100 < time < 300 else rng.choice((0, 0, 1)))
            for time in times[key]
        ]
        for key in times
    }


@pytest.fixture(scope="module", params=[1, 7, 1000])
def sequences(spark, request):
    rows = [
        (key, *point) for key, points in generate_series().items() for point in points
    ]
    return Sequences(
        make_df(spark, "key string, time long, value long", rows),
        ["key"],
        "time",
        request.param,
    )


def test_lag_and_lead_across_slices(sequences):
    def build_lag_lead_columns(window):
        return {
            "back": lag("time", 2).over(window),
            "ahead": lead("time", 2).over(window),
        }

    expected = []
    for key, points in generate_series().items():
        padded_times = [None, None, *(time for time, _ in points), None, None]
        expected += [
            (key, *point, padded_times[index], padded_times[index + 4])
            for index, point in enumerate(points)
        ]
    assert_same_rows(sequences.with_adjacent(2, build_lag_lead_columns), expected)


def test_running_aggregates_across_slices(sequences):
    flagged_time = when(col("value") == 1, col("time"))
    result = sequences.with_running(
        before={"sum": (F.sum, col("value")), "previous": (F.max, flagged_time)},
        after={"next": (F.min, flagged_time)},
    )
    expected = [
        (
            key,
            *point,
            sum(value for _, value in points[:index]) if index else None,
            max((time for time, value in points[:index] if value), default=None),
            min((time for time, value in points[index + 1 :] if value), default=None),
        )
        for key, points in generate_series().items()
        for index, point in enumerate(points)
    ]
    assert_same_rows(result, expected)


def test_equal_value_runs_across_slices(sequences):
    expected = []
    for key, points in generate_series().items():
        for value, group in groupby(points, lambda point: point[1]):
            runs = []
            for time, _ in group:
                if not runs or time - runs[-1][-1] > 4:
                    runs.append([])
                runs[-1].append(time)
            expected += [(key, value, run[0], run[-1], len(run)) for run in runs]
    assert_same_rows(sequences.runs("value", max_gap=4), expected)


def test_runs_use_no_more_memory_than_sort(spark):
    df = spark.range(2000).selectExpr("id % 5 AS key", "id AS time", "id AS value")
    runs_df = Sequences(df, ["key"], "time").runs("value")
    sort_tasks = capture_tasks(
        spark, df.repartition(1).sortWithinPartitions("key", "time").collect
    )
    assert max(task.memory for task in capture_tasks(spark, runs_df.collect)) <= max(
        task.memory for task in sort_tasks
    )


@pytest.mark.parametrize("max_rows", [2, 1000])
def test_signed_zeros_form_single_run_of_positive_zero(spark, max_rows):
    rows = [("s1", time, zero) for time, zero in enumerate((-0.0, 0.0, -0.0))]
    readings = Sequences(
        make_df(spark, "key string, time long, value double", rows),
        ["key"],
        "time",
        max_rows,
    )
    assert [
        (str(run["value"]), run["length"]) for run in readings.runs("value").collect()
    ] == [("0.0", 3)]
