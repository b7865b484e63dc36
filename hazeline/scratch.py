"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates lineage. It also has a known size, which
helps join planning: Spark broadcasts it if it is small enough, and otherwise can split the other
side's skewed partitions, which it cannot do when joining to an aggregate that is still being computed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeline.session import is_local
from hazeline.sources.paths import StoragePath


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = (
        StoragePath(spark, _shared_folder(spark))
        / f"hazeline-{label}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return str(folder)


@dataclass(frozen=True, eq=False)
class MaterializedResult:
    """A materialized intermediate result and the metrics (`figures`) observed while writing it."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    _folder: StoragePath

    def release(self) -> None:
        """Delete the backing files early. Iterative jobs call this on results they no longer need."""
        self._folder.remove()


_scope: ContextVar[list[MaterializedResult] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[list[MaterializedResult]]:
    """On exit, release all results materialized in the block, so a stream's scratch storage stays bounded.

    Yields the list of tracked results. Remove a result from the list to retain it.
    """
    results: list[MaterializedResult] = []
    token = _scope.set(results)
    try:
        yield results
    finally:
        _scope.reset(token)
        for result in results:
            result.release()


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> MaterializedResult:
    """Write `rows` to scratch storage, computing the aggregate `metrics` in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.count("*").alias("count"), *aggregates).write.mode(
        "append"
    ).parquet(folder)
    metric_values = observation.get
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    result = MaterializedResult(
        materialized_df,
        metric_values["count"],
        metric_values,
        StoragePath(spark, folder),
    )
    if (results := _scope.get()) is not None:
        results.append(result)
    return result


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to avoid recomputation. Use for lookups, reused results and calls with side effects."""
    return materialize_with_metrics(rows, label).rows
