"""Hourly job that ingests new sensor files and gas snapshots into bronze."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, date_format, lit, struct

from hazeline.functions.keys import (
    format_day_folder,
    parse_folder_date,
    normalize_prefix,
    rebase_key,
)
from hazeline.operators.polls import (
    extract_failures,
    flatten_responses,
    get_latest_per_key,
    extract_snapshots,
)
from hazeline.parallel import run_concurrently
from hazeline.plans.lake import Lake
from hazeline.scratch import materialize_with_metrics
from hazeline.sources.bronze import LANDED_GAS, read_landed_gas, write_bronze_json
from hazeline.sources.gas_service import GasService
from hazeline.sources.objects import ObjectSource


@dataclass(frozen=True)
class SensorImportResult:
    """The result of a sensor import. `offers` has `dest_key`, `day` and `copied` for each eligible source object."""

    offers: DataFrame
    copies: int


@dataclass(frozen=True)
class GasLandingResult:
    """The result of gas ingestion: each poll's outcome and the snapshots written, with new keys flagged `is_new`."""

    outcomes: DataFrame
    written: DataFrame


def filter_eligible_objects(
    objects: DataFrame, source_prefix: str, dest_prefix: str
) -> DataFrame:
    """Filter to objects in a valid date folder under the source prefix, adding `day` and `dest_key`."""
    source_prefix = normalize_prefix(source_prefix)
    dest_prefix = normalize_prefix(dest_prefix)
    key = col("object_key")
    return (
        objects.filter(key.startswith(source_prefix) & ~key.endswith("/"))
        .withColumns(
            {
                "day": parse_folder_date(key, source_prefix),
                "dest_key": rebase_key(key, source_prefix, dest_prefix),
            }
        )
        .filter(col("day").isNotNull())
    )


def import_sensor_files(
    lake: Lake, source: ObjectSource, source_prefix: str, day: date | None = None
) -> SensorImportResult:
    """Copy the source objects missing from bronze, for one day or all days. Objects are compared by key only."""
    bronze = lake.objects
    source_keys_df = source.keys(
        normalize_prefix(source_prefix) + format_day_folder(day)
    )
    existing_df = bronze.keys(
        normalize_prefix(lake.bronze_sensor_prefix) + format_day_folder(day)
    )
    # Materialize the copy plan first, because copying changes the listing it is derived from.
    copy_plan = materialize_with_metrics(
        filter_eligible_objects(
            source_keys_df, source_prefix, lake.bronze_sensor_prefix
        )
        .join(
            existing_df.select(
                col("object_key").alias("dest_key"), lit(False).alias("copied")
            ),
            "dest_key",
            "left",
        )
        .fillna({"copied": True}),
        "offers",
        missing=count_if("copied"),
    )
    if not copy_plan.figures["missing"]:
        return SensorImportResult(copy_plan.rows, copies=0)
    missing_df = source.with_content(
        copy_plan.rows.filter("copied").select("object_key", "dest_key")
    )
    return SensorImportResult(
        copy_plan.rows,
        bronze.put_new(
            missing_df.select(col("dest_key").alias("object_key"), "content")
        ),
    )


def build_bronze_inventory(
    lake: Lake, import_result: SensorImportResult, prefix: str
) -> DataFrame:
    """List the size and MD5 of every lake object under `prefix`, and whether the given import copied it."""
    bronze = lake.objects
    inventory_df = bronze.with_content(
        bronze.keys(normalize_prefix(prefix))
    ).selectExpr(
        "object_key AS dest_key",
        "bigint(length(content)) AS size_bytes",
        "md5(content) AS md5",
    )
    return inventory_df.join(import_result.offers, "dest_key", "left").select(
        "dest_key", col("copied").eqNullSafe(True).alias("copied"), "size_bytes", "md5"
    )


def land_gas_snapshots(
    lake: Lake, polls: DataFrame, service: GasService
) -> GasLandingResult:
    """Call the service once per poll, append the snapshots to bronze and log the failed polls.

    Bronze is append-only. A snapshot is written only if its key is new or it supersedes the existing
    version, so reruns are idempotent and retrying an interrupted run writes only the remaining snapshots.
    """
    responses = materialize_with_metrics(
        flatten_responses(service(polls)),
        "answers",
        days=collect_set(date_format("polled_at", "yyyy-MM-dd")),
    )
    days = responses.figures["days"]
    version = struct("ingested_at", "poll_id")
    existing_df = (
        read_landed_gas(lake.spark, lake.bronze_gas, days)
        .groupBy("object_key")
        .agg(F.max(version).alias("held"))
    )
    new_snapshots = materialize_with_metrics(
        get_latest_per_key(
            extract_snapshots(responses.rows, normalize_prefix(lake.bronze_gas_prefix))
        )
        .join(existing_df, "object_key", "left")
        .filter(col("held").isNull() | (version > col("held")))
        .select(*LANDED_GAS.names, col("held").isNull().alias("is_new")),
        "snapshots",
    )
    if new_snapshots.count:
        write_bronze_json(new_snapshots.rows.drop("is_new"), lake.bronze_gas)
    lake.failed_polls.append(
        extract_failures(responses.rows).join(
            lake.failed_polls.read(days), "poll_id", "left_anti"
        )
    )
    return GasLandingResult(responses.rows, new_snapshots.rows)


def read_current_snapshots(lake: Lake) -> DataFrame:
    """Read the latest snapshot for each object key in bronze."""
    return get_latest_per_key(read_landed_gas(lake.spark, lake.bronze_gas)).drop(
        "poll_id"
    )


def fetch_feeds(
    lake: Lake,
    source: ObjectSource,
    source_prefix: str,
    polls: DataFrame,
    service: GasService,
    day: date | None = None,
) -> DataFrame:
    """Ingest both feeds concurrently. A failed copy fails the run; a failed poll does not.

    Returns counts of eligible items (`offered`), failures (`failed`) and new keys (`added`) per `feed` and `day`.
    """
    sensor_result, gas_result = run_concurrently(
        lake.spark,
        lambda: import_sensor_files(lake, source, source_prefix, day),
        lambda: land_gas_snapshots(lake, polls, service),
    )
    events = (
        sensor_result.offers.selectExpr(
            "'sensor' AS feed",
            "day",
            "true AS offered",
            "false AS failed",
            "copied AS added",
        )
        .union(
            gas_result.outcomes.selectExpr(
                "'gas'", "to_date(polled_at)", "true", "failure IS NOT NULL", "false"
            )
        )
        .union(
            gas_result.written.selectExpr(
                "'gas'", "to_date(ingested_at)", "false", "false", "is_new"
            )
        )
    )
    return events.groupBy("feed", "day").agg(
        *(count_if(name).alias(name) for name in ("offered", "failed", "added"))
    )
