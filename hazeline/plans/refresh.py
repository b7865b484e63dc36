"""Refresh job, run every eight hours: load new bronze files into silver, then update gold."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_date

from hazeline.functions.keys import normalize_prefix
from hazeline.operators.csv_records import filter_csv_files
from hazeline.operators.gold import compute_hourly_aqi
from hazeline.operators.polls import get_latest_per_key
from hazeline.operators.silver import (
    to_gas_silver,
    parse_reading_dates,
    to_sensor_silver,
)
from hazeline.parallel import run_concurrently
from hazeline.plans.fetch import fetch_feeds
from hazeline.plans.lake import Lake
from hazeline.scratch import materialize_with_metrics
from hazeline.sources.bronze import LANDED_GAS, read_gas_json, read_sensor_csv
from hazeline.sources.gas_service import GasService
from hazeline.sources.ledger import LoadLedger
from hazeline.sources.objects import ObjectSource
from hazeline.sources.tables import (
    NULL_PARTITION,
    OnStagedCallback,
    Table,
    fits_open_file_limit,
)

GOLD_TABLE = "gold_aqi"


def _quarantine_closed_dates(
    lake: Lake, rows: DataFrame, quarantine: Table, batch_id: str
) -> DataFrame:
    """Quarantine rows that belong to closed dates and return the remaining rows."""
    if not lake.first_open_date():
        return rows
    quarantine.append_once(batch_id, lambda: rows.filter(lake.is_closed()))
    return rows.filter(~lake.is_closed())


def append_sensor_rows(
    lake: Lake,
    raw_df: DataFrame,
    batch_id: str,
    clustered: bool = False,
    dates: DataFrame | None = None,
    on_staged: OnStagedCallback | None = None,
) -> None:
    """Cast and validate raw sensor rows, then append them to silver. Idempotent per batch ID.

    Input already `clustered` by date skips the shuffle, unless its date count exceeds the per-task open file limit.
    That check costs an extra scan unless `dates` is provided. `on_staged` receives the rows written to silver.
    """
    readings = to_sensor_silver(raw_df)
    clustered = clustered and fits_open_file_limit(
        parse_reading_dates(raw_df) if dates is None else dates
    )
    lake.silver_sensor.append_once(
        batch_id,
        lambda: _quarantine_closed_dates(lake, readings, lake.late_sensor, batch_id),
        clustered,
        on_staged,
    )


def append_gas_rows(lake: Lake, snapshots: DataFrame, batch_id: str) -> None:
    """Append deduplicated observations from gas snapshots to silver. Idempotent per batch ID."""
    lake.silver_gas.append_once(
        batch_id,
        lambda: _quarantine_closed_dates(
            lake, to_gas_silver(snapshots), lake.late_gas, batch_id
        ),
    )


def append_feeds(
    lake: Lake,
    raw_df: DataFrame,
    snapshots: DataFrame,
    batch_id: str,
    dates: DataFrame | None = None,
    on_staged: OnStagedCallback | None = None,
) -> None:
    """Append sensor and gas rows to silver from an archive or stream, where rows are in arrival order.

    `dates` and `on_staged` apply to the sensor rows only; see `append_sensor_rows`.
    """
    run_concurrently(
        lake.spark,
        lambda: append_sensor_rows(
            lake, raw_df, batch_id, clustered=True, dates=dates, on_staged=on_staged
        ),
        lambda: append_gas_rows(lake, snapshots, batch_id),
    )


def load_sensor_silver(lake: Lake) -> None:
    """Incrementally load bronze sensor files into silver. Writes nothing if there are no new files."""

    def load_batch(keys: DataFrame, batch_id: str) -> None:
        append_sensor_rows(
            lake, read_sensor_csv(lake.objects, keys, lake.uniform_headers), batch_id
        )

    keys = lake.objects.keys(normalize_prefix(lake.bronze_sensor_prefix))
    LoadLedger(lake.silver_sensor).load_new(filter_csv_files(keys), load_batch)


def load_gas_silver(lake: Lake) -> None:
    """Incrementally load bronze gas files into silver and quarantine malformed lines.

    Within a run, repeated polls are deduplicated and only the latest snapshot per object key is kept.
    """

    def load_batch(keys: DataFrame, batch_id: str) -> None:
        parsed = materialize_with_metrics(
            read_gas_json(lake.objects, keys),
            "gas",
            broken=count("broken"),
            keyed=count("object_key"),
        )
        if parsed.figures["broken"]:
            malformed_df = parsed.rows.filter("broken IS NOT NULL").withColumn(
                "date", current_date()
            )
            lake.broken_gas.append_once(batch_id, lambda: malformed_df)
        snapshots = parsed.rows.filter("broken IS NULL").select(*LANDED_GAS.names)
        if parsed.figures["keyed"]:
            latest_df = get_latest_per_key(snapshots.filter("object_key IS NOT NULL"))
            snapshots = latest_df.union(snapshots.filter("object_key IS NULL"))
        append_gas_rows(lake, snapshots, batch_id)
        parsed.release()

    keys = lake.objects.keys(normalize_prefix(lake.bronze_gas_prefix))
    LoadLedger(lake.silver_gas).load_new(
        keys.filter(col("object_key").endswith(".json")), load_batch
    )


def load_silver(lake: Lake) -> None:
    """Load both silver tables concurrently. If one load fails, the other still finishes."""
    run_concurrently(
        lake.spark, lambda: load_sensor_silver(lake), lambda: load_gas_silver(lake)
    )


def publish_gold(lake: Lake, rows: DataFrame) -> None:
    """Overwrite the gold date partitions present in `rows` and register them in the catalog."""
    lake.gold.overwrite_partitions(rows)
    lake.catalog.register_table(GOLD_TABLE, lake.gold)


def build_gold(lake: Lake, dates: Collection[str] | None = None) -> None:
    """Recompute gold from silver for the given dates, or for all dates by default.

    A gold row depends only on data from its own date, so partitions can be rebuilt independently.
    Closed dates are skipped. A requested date with no remaining readings is removed from gold.
    """
    for silver in (lake.silver_sensor, lake.silver_gas):
        silver.recover()
    sensor_dates = lake.silver_sensor.partitions()
    dates = lake.open_dates(sensor_dates if dates is None else dates)
    if empty_dates := set(dates).difference(sensor_dates):
        lake.gold.retire(empty_dates)
    publish_gold(
        lake,
        compute_hourly_aqi(lake.silver_sensor.read(dates), lake.silver_gas.read(dates)),
    )


def refresh_gold(lake: Lake) -> list[str]:
    """Rebuild gold for the dates that changed in silver since the last refresh, and return those dates.

    The silver journals record the dates of each batch. A batch is marked as applied only after gold has
    been rebuilt, so the next run picks up its dates if this one is interrupted.
    """
    dates, marker_paths = set(), []
    for feed, silver in (("sensor", lake.silver_sensor), ("gas", lake.silver_gas)):
        applied_dir = lake.gold.journal / "applied" / feed
        for batch_id in set(silver.batches()).difference(applied_dir.names()):
            dates.update(silver.changed_by(batch_id))
            marker_paths.append(applied_dir / batch_id)
    # Gas rows with a null timestamp are excluded from gold.
    dates.discard(NULL_PARTITION)
    if dates:
        build_gold(lake, dates)
    else:
        lake.catalog.register_table(GOLD_TABLE, lake.gold)
    for marker_path in marker_paths:
        marker_path.write_text("")
    return sorted(dates)


def mark_applied(lake: Lake, batch_id: str) -> None:
    """Mark a batch as applied to gold for both silver tables, so later refreshes skip it."""
    for feed in ("sensor", "gas"):
        (lake.gold.journal / "applied" / feed / batch_id).write_text("")


def refresh_lake(lake: Lake) -> list[str]:
    """Load bronze into silver, refresh gold once both loads have succeeded, and return the rebuilt dates."""
    load_silver(lake)
    return refresh_gold(lake)


def fetch_and_refresh(
    lake: Lake,
    source: ObjectSource,
    source_prefix: str,
    polls: DataFrame,
    service: GasService,
) -> list[str]:
    """Ingest the external sources and refresh silver and gold. Rerun to resume after a failure in any layer."""
    fetch_feeds(lake, source, source_prefix, polls, service)
    return refresh_lake(lake)


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return control totals per date: row counts for both silver tables and gold, and the sum of gold AQI."""
    combined_df = (
        lake.silver_sensor.read()
        .selectExpr("date", "'sensor' AS layer", "0D AS final_aqi")
        .union(lake.silver_gas.read().selectExpr("date", "'gas'", "0D"))
        .union(lake.gold.read().selectExpr("date", "'gold'", "final_aqi"))
    )
    counts = (
        count_if(col("layer") == layer).alias(f"{layer}_rows")
        for layer in ("sensor", "gas", "gold")
    )
    return (
        combined_df.filter(col("date").isNotNull())
        .groupBy("date")
        .agg(*counts, F.sum("final_aqi").alias("aqi_sum"))
    )
