"""Per-device PM2.5 alerts with hysteresis: they open above one threshold and close at a lower one to avoid flapping.

This is a state machine over each device's readings. It uses running minima and maxima instead of a
per-device function to handle skew, so that a high-volume device is not processed by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    to_date,
    unix_micros,
    when,
)

from hazeline.functions.aqi import PM25
from hazeline.functions.times import from_epoch_nanos
from hazeline.operators.sequences import MAX_SLICE_ROWS, Sequences
from hazeline.schemas import DATE, DOUBLE, INT, LONG, PM2_5, STRING, schema_of
from hazeline.scratch import materialize, scratch_scope
from hazeline.sources.tables import Table
from hazeline.streaming.batches import (
    MergeOnReadTable,
    run_micro_batches,
    with_device_bucket,
)

ALERT_OPEN_THRESHOLD = PM25.bands[2].c_hi
ALERT_CLOSE_THRESHOLD = PM25.bands[1].c_hi

_ALERT_FIELDS = {
    "opened_nano": LONG,
    "location_name": STRING,
    "readings": LONG,
    "peak_pm2_5": DOUBLE,
}
_EVENTS_SCHEMA = schema_of(
    name=STRING, event=STRING, closed_nano=LONG, **_ALERT_FIELDS, date=DATE
)
_STATE_SCHEMA = schema_of(name=STRING, last_nano=LONG, **_ALERT_FIELDS, bucket=INT)
_ALERT_COLUMNS = (
    "name",
    "opened_nano",
    "closed_nano",
    "location_name",
    "readings",
    "peak_pm2_5",
)


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(struct(*_STATE_SCHEMA.names[1:]), "last_nano")
    return (
        states.groupBy("name")
        .agg(latest_state.alias("state"))
        .select("name", "state.*")
    )


@dataclass(frozen=True)
class AlertStore:
    """Stores the log of alert open and close events, and each device's latest reading time and open alert."""

    spark: SparkSession
    path: str

    @property
    def events(self) -> Table:
        return Table(self.spark, f"{self.path}/events", _EVENTS_SCHEMA)

    @property
    def state(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark,
            f"{self.path}/state",
            _STATE_SCHEMA,
            "bucket",
            merge=_get_latest_states,
        )

    def alerts(self) -> DataFrame:
        """Return all alerts. `closed_nano` is null for alerts that are still open."""
        closed_df = self.events.read().filter(col("event") == "closed")
        open_df = self.state.current().filter(col("opened_nano").isNotNull())
        return closed_df.unionByName(open_df, allowMissingColumns=True).select(
            *_ALERT_COLUMNS
        )


def _steps(readings: DataFrame, state_df: DataFrame, max_rows: int) -> DataFrame:
    """Build the state machine input: each device's stored state, followed by its deduplicated, in-order readings.

    A step with a non-null `opened_nano` can open an alert, and one with `clears` set can close it.
    """
    pm2_5 = col(PM2_5)
    reading_steps_df = readings.filter(
        pm2_5.isNotNull() & (col("reading_time") <= col("landed_at"))
    ).select(
        "name",
        "time_nano",
        unix_micros("landed_at").alias("arrival"),
        (pm2_5 <= ALERT_CLOSE_THRESHOLD).alias("clears"),
        when(pm2_5 > ALERT_OPEN_THRESHOLD, col("time_nano")).alias("opened_nano"),
        "location_name",
        lit(1).alias("readings"),
        pm2_5.alias("peak_pm2_5"),
        lit(False).alias("carried"),
    )
    state_steps_df = state_df.select(
        "name",
        col("last_nano").alias("time_nano"),
        lit(-(2**63)).alias("arrival"),
        col("opened_nano").isNull().alias("clears"),
        *_ALERT_FIELDS,
        lit(True).alias("carried"),
    )
    step_columns = ("clears", "opened_nano", "readings", "peak_pm2_5", "carried")
    sort_key = struct(
        "arrival", (-col("peak_pm2_5")).alias("negated"), "location_name", *step_columns
    )
    deduplicated_df = (
        reading_steps_df.unionByName(state_steps_df)
        .groupBy("name", "time_nano")
        .agg(F.min(sort_key).alias("step"))
        .select("name", "time_nano", "step.*")
        .drop("negated")
    )
    # Drop late readings. A reading is late if and only if one with a later event time arrived before it.
    return (
        Sequences(deduplicated_df, ["name"], "time_nano", max_rows)
        .with_running(after={"newer_arrival": (F.min, col("arrival"))})
        .filter(
            col("newer_arrival").isNull() | (col("arrival") <= col("newer_arrival"))
        )
        .drop("arrival", "newer_arrival")
    )


def _compute_alert_outcomes(steps_df: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per closed alert, plus one per device with its `last_nano` and its open alert, if any."""
    event_time = col("time_nano")
    clear_time = when(col("clears"), event_time)
    raise_time = when(col("opened_nano").isNotNull(), event_time)
    windowed_df = Sequences(steps_df, ["name"], "time_nano", max_rows).with_running(
        before={"last_clear": (F.max, clear_time), "last_raise": (F.max, raise_time)},
        after={"next_clear": (F.min, clear_time)},
    )
    last_raise_time = greatest(raise_time, "last_raise")
    last_clear_time = greatest(clear_time, "last_clear")
    is_alerting = last_raise_time.isNotNull() & (
        last_clear_time.isNull() | (last_raise_time > last_clear_time)
    )

    def when_alerting(column: Column | str) -> Column:
        return when(is_alerting, col(column) if isinstance(column, str) else column)

    opening_step = F.min(
        when_alerting(struct(event_time, "opened_nano", "location_name", "carried"))
    )
    return (
        windowed_df.groupBy("name", when_alerting("next_clear").alias("closed_nano"))
        .agg(
            opening_step.alias("opening"),
            F.sum(when_alerting("readings")).alias("readings"),
            F.max(when_alerting("peak_pm2_5")).alias("peak_pm2_5"),
            F.max(event_time).alias("last_nano"),
        )
        .select("*", "opening.opened_nano", "opening.location_name", "opening.carried")
        .drop("opening")
    )


def _build_alert_events(outcomes_df: DataFrame) -> DataFrame:
    opened_df = outcomes_df.filter(~col("carried")).selectExpr(
        "name", "'opened' AS event", "opened_nano", "location_name"
    )
    closed_df = outcomes_df.filter(col("closed_nano").isNotNull()).withColumn(
        "event", lit("closed")
    )
    event_time = from_epoch_nanos(coalesce("closed_nano", "opened_nano"))
    return closed_df.unionByName(opened_df, allowMissingColumns=True).withColumn(
        "date", to_date(event_time)
    )


def update_alerts(
    store: AlertStore,
    readings: DataFrame,
    batch_name: str,
    max_rows: int = MAX_SLICE_ROWS,
) -> None:
    """Apply a batch of readings once per batch name. All readings must have landed after those of earlier batches.

    Only devices present in the batch are processed, and only their updated states are written.
    """

    def write_events_and_compute_state() -> DataFrame:
        state_df = _get_latest_states(
            store.state.read().join(readings.select("name").distinct(), "name")
        )
        outcomes_df = materialize(
            _compute_alert_outcomes(_steps(readings, state_df, max_rows), max_rows),
            "alerts",
        )
        # Write events first: until the state is updated, retrying the batch produces the same events.
        store.events.append_once(batch_name, lambda: _build_alert_events(outcomes_df))
        return with_device_bucket(outcomes_df.filter(col("closed_nano").isNull()))

    with scratch_scope():
        store.state.log_once(batch_name, write_events_and_compute_state)


def stream_alerts(
    readings: DataFrame, store: AlertStore, every: str | None = None
) -> None:
    """Open and close alerts as readings arrive. Duplicate and late readings never change an alert."""
    run_micro_batches(
        readings,
        lambda batch_df, batch_name: update_alerts(store, batch_df, batch_name),
        store.state,
        "readings",
        every,
    )
