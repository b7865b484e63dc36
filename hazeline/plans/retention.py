"""Retention job that closes old dates: their silver partitions expire and their gold partitions become final.

Gold is rebuilt from silver one date partition at a time. Once a silver partition has expired, a single late
reading would overwrite the whole day with partial data. The lake therefore tracks closed dates and
quarantines late-arriving rows for them.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hazeline.plans.lake import Lake
from hazeline.plans.refresh import compute_control_totals, refresh_lake
from hazeline.sources.tables import Table


def _count_rows_by_date(silver: Table, feed: str, dates: list[str]) -> DataFrame:
    return (
        silver.read(dates)
        .groupBy("date")
        .agg(lit(feed).alias("feed"), count("*").alias("rows"))
    )


def expire_silver(lake: Lake, cutoff_date: date) -> list[str]:
    """Close all dates before `cutoff_date` and return those removed from silver. Rows with a null date are kept.

    The lake is refreshed first, so gold reflects every expiring row. Expired files are moved to each
    table's `_retired` folder; deleting them is left to the lake's owner. A closed date is never
    reopened. Rerun to resume after an interruption.
    """
    refresh_lake(lake)
    lake.close_before(cutoff_date)
    expired_dates = set()
    for feed, silver in (("sensor", lake.silver_sensor), ("gas", lake.silver_gas)):
        partitions = silver.partitions()
        closed_dates = sorted(set(partitions).difference(lake.open_dates(partitions)))
        if closed_dates:
            # Row counts must be logged before the partitions are removed.
            lake.expiry_log.append_once(
                f"{feed}-{closed_dates[-1]}",
                partial(_count_rows_by_date, silver, feed, closed_dates),
            )
            silver.retire(closed_dates)
        lake.catalog.update_if_registered(f"silver_{feed}", silver)
        expired_dates.update(closed_dates)
    return sorted(expired_dates)


def compute_retention_totals(lake: Lake) -> DataFrame:
    """Return each feed's expired and late-arriving row counts per date, joined with the lake's control totals."""
    # Deduplicate, because an interrupted run resumed with a later cutoff logs the remaining dates again.
    expired_df = (
        lake.expiry_log.read()
        .distinct()
        .selectExpr("date", "feed || '_expired' AS kind", "rows")
    )
    events = expired_df.union(
        lake.late_sensor.read().selectExpr("date", "'sensor_late'", "1L")
    ).union(lake.late_gas.read().selectExpr("date", "'gas_late'", "1L"))
    event_types = ["sensor_expired", "gas_expired", "sensor_late", "gas_late"]
    return (
        events.groupBy("date")
        .pivot("kind", event_types)
        .sum("rows")
        .join(compute_control_totals(lake), "date", "full")
        .fillna(0)
    )
