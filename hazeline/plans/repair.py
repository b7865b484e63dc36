"""Maintenance job that reconciles the lake with files the operator modified or deleted after ingestion.

Silver does not track the source file of each reading, and does not need to: identical readings are
interchangeable, so a file is rolled back by deleting one matching row for each reading it contained.

Each repair is first recorded in a write-ahead log with the old and new content of each file. All later
steps read from that log and are idempotent, so the next run completes an interrupted repair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from hazeline.functions.keys import normalize_prefix
from hazeline.operators.csv_records import filter_csv_files, parse_records_by_header
from hazeline.operators.silver import to_sensor_silver
from hazeline.plans.fetch import filter_eligible_objects
from hazeline.plans.lake import Lake
from hazeline.plans.refresh import refresh_gold, refresh_lake
from hazeline.schemas import BINARY, INT, STRING, schema_of
from hazeline.scratch import materialize, scratch_scope, materialize_with_metrics
from hazeline.sources.ledger import LoadLedger
from hazeline.sources.objects import ObjectSource
from hazeline.sources.tables import Table

# `new` is null for a file that was deleted from the source.
_REPAIRS = schema_of(object_key=STRING, old=BINARY, new=BINARY, repair=INT)


def _find_outdated_files(
    lake: Lake, source: ObjectSource, source_prefix: str, allow_empty_source: bool
) -> DataFrame:
    """Return bronze objects modified or deleted at the source. For unchanged files, only checksums are shuffled."""
    bronze = lake.objects
    bronze_keys = materialize_with_metrics(
        bronze.keys(normalize_prefix(lake.bronze_sensor_prefix)), "keys"
    )
    eligible_df = filter_eligible_objects(
        source.keys(normalize_prefix(source_prefix)),
        source_prefix,
        lake.bronze_sensor_prefix,
    )
    source_keys = materialize_with_metrics(
        eligible_df.select("object_key", "dest_key"), "keys"
    )
    if bronze_keys.count and not (source_keys.count or allow_empty_source):
        raise ValueError(
            f"The source has no files under {source_prefix!r}, so all {bronze_keys.count} would be withdrawn."
        )
    ingested_keys = source_keys.rows.join(
        bronze_keys.rows.toDF("dest_key"), "dest_key", "left_semi"
    )
    source_checksums = source.with_content(ingested_keys).selectExpr(
        "dest_key", "object_key", "sha2(content, 256) AS theirs"
    )
    bronze_checksums = bronze.with_content(bronze_keys.rows).selectExpr(
        "object_key AS dest_key", "sha2(content, 256) AS ours"
    )
    outdated_df = materialize(
        bronze_checksums.join(source_checksums, "dest_key", "left").filter(
            "NOT ours <=> theirs"
        ),
        "outdated",
    )
    old_df = bronze.with_content(
        outdated_df.selectExpr("dest_key AS object_key")
    ).withColumnRenamed("content", "old")
    new_df = source.with_content(
        outdated_df.filter("theirs IS NOT NULL").select("object_key", "dest_key")
    )
    return old_df.join(
        new_df.selectExpr("dest_key AS object_key", "content AS new"),
        "object_key",
        "left",
    )


def _replace_readings(lake: Lake, files: DataFrame, batch_id: str) -> None:
    silver = lake.silver_sensor
    versions = filter_csv_files(files).selectExpr(
        "stack(2, true, string(old), false, string(new)) AS (is_old, body)"
    )
    readings = to_sensor_silver(
        parse_records_by_header(versions), keep=["is_old"]
    ).filter(~lake.is_closed())
    materialized = materialize_with_metrics(
        readings, "readings", dates=collect_set(silver.partition_name())
    )
    old_df, new_df = (
        materialized.rows.filter(predicate).select(*silver.schema.names)
        for predicate in ("is_old", "NOT is_old")
    )
    dates = materialized.figures["dates"]
    silver.replace_once(
        batch_id, lambda: silver.read(dates).exceptAll(old_df).union(new_df), dates
    )
    lake.catalog.update_if_registered("silver_sensor", silver)


def _finish_repairs(lake: Lake, repair_log: Table) -> set[str]:
    repair_log.recover()
    applied_dir = repair_log.journal / "applied"
    dates = set()
    for repair_id in set(repair_log.partitions()).difference(applied_dir.names()):
        files = repair_log.read([repair_id])
        batch_id = f"repair-{repair_id}"
        lake.objects.retire(files, batch_id)
        lake.objects.put_new(
            files.filter("new IS NOT NULL").withColumnRenamed("new", "content")
        )
        _replace_readings(lake, files, batch_id)
        # Remove deleted files from the ledger so they are reloaded if they reappear.
        LoadLedger(lake.silver_sensor).forget(files.filter("new IS NULL"), batch_id)
        dates.update(refresh_gold(lake))
        (applied_dir / repair_id).write_text("")
    return dates


def repair_lake(
    lake: Lake,
    source: ObjectSource,
    source_prefix: str,
    allow_empty_source: bool = False,
) -> list[str]:
    """Reconcile bronze, silver and gold with the current source version of every ingested file.

    Returns the rebuilt dates. Replaced and deleted files are moved to the lake's `_retired` folder.
    Closed dates are not modified, and files that were never ingested are left to the hourly job.

    A wrong prefix or missing mount is indistinguishable from every file having been deleted, so an
    empty source raises `ValueError` and removes nothing unless `allow_empty_source` is set.
    """
    repair_log = Table(lake.spark, lake.folder("logs/repairs"), _REPAIRS, "repair")
    with scratch_scope():
        dates = _finish_repairs(lake, repair_log)
        # Readings must be loaded before they can be rolled back.
        refresh_lake(lake)
        repair_id = max(map(int, repair_log.partitions()), default=0) + 1
        outdated_df = _find_outdated_files(
            lake, source, source_prefix, allow_empty_source
        )
        repair_log.append(outdated_df.withColumn("repair", lit(repair_id)))
        return sorted(dates | _finish_repairs(lake, repair_log))
