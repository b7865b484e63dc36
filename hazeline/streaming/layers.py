"""Incremental updates to the silver and gold layers from streams of raw rows."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date

from hazeline.functions.exact import PARTIAL_SUMS_SCHEMA, exact_sums, mean_of_sums
from hazeline.functions.times import truncate_to_hour
from hazeline.operators.gold import (
    CHANNELS,
    compute_aqi_from_means,
    gas_precedence,
    compute_hourly_means,
)
from hazeline.operators.silver import (
    to_gas_silver,
    project_gas,
    parse_reading_dates,
    to_sensor_silver,
)
from hazeline.parallel import run_concurrently
from hazeline.plans.curation import quarantine_rejects
from hazeline.plans.lake import Lake
from hazeline.plans.refresh import append_feeds, mark_applied, publish_gold
from hazeline.schemas import (
    BRONZE_GAS,
    DATE,
    DEVICE_HOUR,
    DOUBLE,
    GASES,
    PARTICULATES,
    REQUIRED_SENSOR_COLUMNS,
    SENSOR_COLUMNS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from hazeline.scratch import materialize, scratch_scope, materialize_with_metrics
from hazeline.sources.tables import Table, fits_open_file_limit
from hazeline.streaming.batches import run_micro_batches

_GOLD_STREAM_NAME = "feeds"
_DEVICE_SUMS_SCHEMA = schema_of(
    location_name=STRING,
    name=STRING,
    hour_timestamp=TIMESTAMP,
    **dict.fromkeys(CHANNELS, PARTIAL_SUMS_SCHEMA),
    date=DATE,
)
_HOURLY_GAS_SCHEMA = schema_of(
    timestamp=TIMESTAMP, **dict.fromkeys(GASES, DOUBLE), date=DATE
)


def stream_readings(
    raw: DataFrame, silver: Table, dead_letters: Table, every: str | None = None
) -> None:
    """Write valid sensor rows to `silver` with typed columns, and rejected rows to `dead_letters` unchanged.

    Lineage columns such as `object_key` are kept if the silver schema declares them.
    """
    lineage_columns = [
        name
        for name in silver.schema.names
        if name in raw.columns and name not in SENSOR_COLUMNS
    ]

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        within_file_limit = fits_open_file_limit(parse_reading_dates(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: silver.append_once(
                batch_id,
                lambda: to_sensor_silver(batch_df, lineage_columns),
                clustered=within_file_limit,
            ),
            lambda: quarantine_rejects(dead_letters, batch_df, batch_id),
        )

    run_micro_batches(raw, route_batch, silver, "readings", every)


def stream_deduplicated_observations(
    snapshots: DataFrame, silver: Table, every: str | None = None
) -> None:
    """Append deduplicated gas observations to `silver`, regardless of how late a duplicate arrives."""

    def append_new_observations(batch_df: DataFrame, batch_id: str) -> None:
        incoming = materialize_with_metrics(
            to_gas_silver(batch_df),
            "observations",
            dates=collect_set(silver.partition_name()),
        )
        # Duplicates share a date, so only the batch's date partitions need to be read.
        silver.append_once(
            batch_id,
            lambda: incoming.rows.subtract(silver.read(incoming.figures["dates"])),
        )
        incoming.release()

    run_micro_batches(snapshots, append_new_observations, silver, "observations", every)


def _aggregate_device_sums(readings: DataFrame) -> DataFrame:
    sum_exprs = (
        exact_sums(column).alias(channel) for channel, column in CHANNELS.items()
    )
    return compute_hourly_means(readings, *sum_exprs).withColumn(
        "date", to_date("hour_timestamp")
    )


def _select_hourly_gas(observations: DataFrame) -> DataFrame:
    by_hour = observations.filter(col("timestamp").isNotNull()).groupBy(
        "date", truncate_to_hour("timestamp")
    )
    return by_hour.agg(F.max(gas_precedence()).alias("chosen")).select(
        "chosen.*", "date"
    )


def _extract_snapshots_and_reading_dates(
    combined_feeds: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Materialize a combined batch's gas snapshots and collect its sensor reading dates in a single pass.

    The number of distinct dates is bounded by the calendar, regardless of batch size.
    """
    date_metrics = Observation()
    dated_feeds = parse_reading_dates(
        combined_feeds, ["from_sensor", *BRONZE_GAS.names]
    ).observe(date_metrics, collect_set("date").alias("dates"))
    snapshots = materialize(
        dated_feeds.filter("NOT from_sensor").select(*BRONZE_GAS.names), "snapshots"
    )
    dates = pa.table({"date": pa.array(date_metrics.get["dates"], pa.date32())})
    return snapshots, combined_feeds.sparkSession.createDataFrame(dates).coalesce(1)


@dataclass(frozen=True)
class _HourlyAggregateTable:
    """Hourly pre-aggregates of a silver table, used to build gold. Each batch appends its `condense` output."""

    silver: Table
    table: Table
    condense: Callable[[DataFrame], DataFrame]

    def catch_up(self) -> None:
        """Recompute the aggregates for silver date partitions that other jobs have written to."""
        marker_dir = self.table.journal / "seen"
        external_batches = {
            batch_id
            for batch_id in self.silver.batches()
            if not batch_id.startswith(f"{_GOLD_STREAM_NAME}-")
        }
        pending_batches = external_batches.difference(marker_dir.names())
        if dates := {
            date
            for batch_id in pending_batches
            for date in self.silver.changed_by(batch_id)
        }:
            self.table.replace_once(
                uuid.uuid4().hex, lambda: self.condense(self.silver.read(dates)), dates
            )
        for batch_id in pending_batches:
            (marker_dir / batch_id).write_text("")


def stream_gold(
    lake: Lake, raw: DataFrame, snapshots: DataFrame, every: str | None = None
) -> None:
    """Incrementally update the gold table to match a full build, regardless of feed order or late data.

    Both feeds run as one stream so that gold has a single writer. Each batch is appended to silver, but gold
    is computed from sums per device-hour and one gas row per hour, so earlier batches' readings are not rescanned.
    """
    sensor_rows = raw.select(
        *REQUIRED_SENSOR_COLUMNS, *PARTICULATES, lit(True).alias("from_sensor")
    )
    gas_rows = snapshots.select(*BRONZE_GAS.names, lit(False).alias("from_sensor"))
    combined_feeds = sensor_rows.unionByName(gas_rows, allowMissingColumns=True)
    device_sums = _HourlyAggregateTable(
        lake.silver_sensor,
        Table(lake.spark, lake.folder("digests/sensor"), _DEVICE_SUMS_SCHEMA),
        _aggregate_device_sums,
    )
    hourly_gas = _HourlyAggregateTable(
        lake.silver_gas,
        Table(lake.spark, lake.folder("digests/gas"), _HOURLY_GAS_SCHEMA),
        _select_hourly_gas,
    )
    pending_catch_up = [device_sums, hourly_gas]

    def upsert_gold(batch_df: DataFrame, batch_id: str) -> None:
        def append_device_sums(readings: DataFrame) -> None:
            device_sums.table.append_once(
                batch_id, lambda: _aggregate_device_sums(readings)
            )

        # Spark does not push filters or projections into a micro-batch: every use of `batch_df` scans both feeds in full.
        new_raw = batch_df.filter("from_sensor")
        with scratch_scope():
            new_snapshots, new_dates = _extract_snapshots_and_reading_dates(batch_df)
            run_concurrently(
                lake.spark,
                lambda: append_feeds(
                    lake,
                    new_raw,
                    new_snapshots,
                    batch_id,
                    new_dates,
                    on_staged=append_device_sums,
                ),
                lambda: hourly_gas.table.append_once(
                    batch_id, lambda: _select_hourly_gas(project_gas(new_snapshots))
                ),
            )
        # No-op unless the batch was already in silver without its sums, in which case nothing was staged above.
        append_device_sums(to_sensor_silver(new_raw))
        # Catch up once per run: other jobs can only have written while the stream was stopped.
        while pending_catch_up:
            pending_catch_up.pop().catch_up()
        dates = lake.open_dates(
            {
                *device_sums.table.changed_by(batch_id),
                *hourly_gas.table.changed_by(batch_id),
            }
        )
        by_device_hour = device_sums.table.read(dates).groupBy(*DEVICE_HOUR)
        means = by_device_hour.agg(
            *(mean_of_sums(channel).alias(f"avg_{channel}") for channel in CHANNELS)
        )
        publish_gold(lake, compute_aqi_from_means(means, hourly_gas.table.read(dates)))
        mark_applied(lake, batch_id)

    run_micro_batches(combined_feeds, upsert_gold, lake.gold, _GOLD_STREAM_NAME, every)
