"""Streaming time-based aggregations that accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    to_date,
    try_divide,
    when,
    window,
)

from hazeline.operators.polls import BAD_BODY, HTTP_ERROR, TIMEOUT, flatten_responses
from hazeline.schemas import (
    DATE,
    DOUBLE,
    GASES,
    LONG,
    PM2_5,
    STRING,
    TIMESTAMP,
    schema_of,
)
from hazeline.sources.tables import Table
from hazeline.streaming.batches import upsert_batch, run_micro_batches

_WINDOW_STATS_SCHEMA = schema_of(
    location_name=STRING,
    window_start=TIMESTAMP,
    readings=LONG,
    pm25_values=LONG,
    sum_pm2_5=DOUBLE,
    mean_pm2_5=DOUBLE,
    max_pm2_5=DOUBLE,
    date=DATE,
)
_POLL_COUNT_COLUMNS = ("polls", "timeouts", "http_errors", "bad_bodies", "incomplete")
_POLL_HEALTH_SCHEMA = schema_of(
    site_id=LONG,
    date=DATE,
    **dict.fromkeys(_POLL_COUNT_COLUMNS, LONG),
    last_success=TIMESTAMP,
)


def windows_table(spark: SparkSession, path: str) -> Table:
    """Return the table of sliding-window PM2.5 statistics, partitioned by window start date."""
    return Table(spark, path, _WINDOW_STATS_SCHEMA)


def get_poll_health_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily poll outcomes per site."""
    return Table(spark, path, _POLL_HEALTH_SCHEMA)


def _aggregate_window_stats(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("location_name", "window_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "pm25_values", "sum_pm2_5")
            ),
            F.max("max_pm2_5").alias("max_pm2_5"),
        )
        .withColumns(
            {
                "mean_pm2_5": try_divide("sum_pm2_5", "pm25_values"),
                "date": to_date("window_start"),
            }
        )
    )


def stream_windows(
    readings: DataFrame, windows: Table, every: str | None = None
) -> None:
    """Maintain PM2.5 statistics per location over 24-hour windows that slide every 8 hours."""

    def upsert_window_stats(batch_df: DataFrame, batch_id: str) -> None:
        # Pre-aggregate each reading into one 8-hour pane, so only the panes are replicated across three windows.
        panes = batch_df.groupBy(
            "location_name", window("reading_time", "8 hours")["start"].alias("pane")
        ).agg(
            count("*").alias("readings"),
            count(PM2_5).alias("pm25_values"),
            F.sum(PM2_5).alias("sum_pm2_5"),
            F.max(PM2_5).alias("max_pm2_5"),
        )
        partial_stats = panes.withColumn(
            "window_start", window("pane", "24 hours", "8 hours")["start"]
        )
        upsert_batch(
            windows,
            batch_id,
            _aggregate_window_stats(partial_stats),
            _aggregate_window_stats,
        )

    run_micro_batches(readings, upsert_window_stats, windows, "readings", every)


def _aggregate_poll_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("site_id", "date").agg(
        *(F.sum(col(name).cast("long")).alias(name) for name in _POLL_COUNT_COLUMNS),
        F.max("last_success").alias("last_success"),
    )


def stream_poll_health(
    responses: DataFrame, health_table: Table, every: str | None = None
) -> None:
    """Maintain daily counts of gas service failures by site and cause."""
    failure = col("failure")
    has_missing_value = expr(
        " OR ".join(f"{name} IS NULL" for name in ("time", *GASES))
    )
    outcomes = flatten_responses(responses).select(
        "site_id",
        to_date("polled_at").alias("date"),
        lit(True).alias("polls"),
        failure.eqNullSafe(TIMEOUT).alias("timeouts"),
        failure.eqNullSafe(HTTP_ERROR).alias("http_errors"),
        failure.eqNullSafe(BAD_BODY).alias("bad_bodies"),
        (failure.isNull() & has_missing_value).alias("incomplete"),
        when(failure.isNull(), col("polled_at")).alias("last_success"),
    )

    def upsert_poll_counts(batch_df: DataFrame, batch_id: str) -> None:
        upsert_batch(
            health_table,
            batch_id,
            _aggregate_poll_counts(batch_df),
            _aggregate_poll_counts,
        )

    run_micro_batches(outcomes, upsert_poll_counts, health_table, "polls", every)
