"""Helpers for collecting task metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Task:
    """Metrics for a completed task. `memory` is the peak execution memory of its sorts and hash tables, in bytes.

    It excludes the fallback sort used when a writer reaches its open file limit. `memory_granted` includes that sort.
    """

    memory: int
    rows_received: int
    rows_written: int
    memory_granted: int
    rows_read: int


def capture_tasks(spark: SparkSession, job: Callable[[], object]) -> list[Task]:
    """Run `job` and return the metrics for each of its tasks."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.io.File(log_dir).toURI(),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(log_dir, "job").read_bytes().splitlines()
        ]
    return [
        Task(
            metrics["Peak Execution Memory"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Output Metrics"]["Records Written"],
            metrics["Peak On Heap Execution Memory"],
            metrics["Input Metrics"]["Records Read"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]


def measure_writer_memory(spark: SparkSession, job: Callable[[], object]) -> set[int]:
    """Run `job` and return the distinct peak on-heap execution memory values of its write tasks.

    AQE partition coalescing is disabled so that shuffles keep all their partitions, as they would on large input.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        return {
            task.memory_granted
            for task in capture_tasks(spark, job)
            if task.rows_written
        }
    finally:
        spark.conf.set(conf_key, original_value)
