"""Read an archive: a folder with one Parquet table for each of the network's raw feeds and lookup tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType

from hazeline.functions.aqi import MissingPolicy
from hazeline.operators.gold import (
    compute_hourly_aqi,
    compute_hourly_means,
    compute_location_means,
)
from hazeline.operators.silver import project_gas, to_sensor_silver
from hazeline.schemas import (
    BRONZE_GAS,
    BRONZE_SENSOR,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from hazeline.session import configure

# Default time bounds for queries: the network's first day of service,
# midnight at the end of its last day, and the train/holdout cutoff for models.
SERVICE_START = datetime(2025, 1, 20, tzinfo=UTC)
AS_OF = datetime(2025, 2, 3, tzinfo=UTC)
TRAIN_UNTIL = date(2025, 1, 30)

# Key prefix of the network's daily folders in the operator's object store.
OPERATOR_PREFIX = "sensor/Town Air Net/"

# Explicit schemas avoid a schema inference job per table.
ARCHIVE_SCHEMAS = {
    "sensor_readings": extend_schema(
        BRONZE_SENSOR, object_key=STRING, landed_at=TIMESTAMP
    ),
    "source_objects": schema_of(object_key=STRING, modified_at=TIMESTAMP, body=STRING),
    "landed_objects": schema_of(object_key=STRING, landed_at=TIMESTAMP, body=STRING),
    "gas_snapshots": extend_schema(BRONZE_GAS, object_key=STRING, landed_at=TIMESTAMP),
    "gas_responses": schema_of(
        poll_id=LONG,
        site_id=LONG,
        site_latitude=DOUBLE,
        site_longitude=DOUBLE,
        polled_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "sql_requests": schema_of(
        request_id=LONG,
        received_at=TIMESTAMP,
        action_group=STRING,
        db_name=STRING,
        table_name=STRING,
        query_text=STRING,
        params=ArrayType(schema_of(name=STRING, value=STRING)),
    ),
    "model_replies": schema_of(
        reply_id=LONG, location_name=STRING, received_at=TIMESTAMP, body=STRING
    ),
    "monitor_hours": schema_of(
        location_name=STRING, hour_timestamp=TIMESTAMP, pm2_5=DOUBLE
    ),
    "device_checks": schema_of(
        check_id=LONG, name=STRING, check_date=DATE, faulty=BooleanType()
    ),
    "health_tips": schema_of(
        tip_id=LONG, aqi_health_category=STRING, topic=STRING, tip=STRING
    ),
    "index_bands": schema_of(
        band_id=LONG,
        scheme=STRING,
        pollutant=STRING,
        c_lo=DOUBLE,
        c_hi=DOUBLE,
        i_lo=DOUBLE,
        i_hi=DOUBLE,
    ),
}


class Archive:
    """Reader for an archive's tables that exposes the lake layers as lazy views over them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a raw archive table by name."""
        return self.spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def readings(self, *lineage_columns: str) -> DataFrame:
        """Return the silver sensor rows with any `lineage_columns` prepended."""
        return to_sensor_silver(self.table("sensor_readings"), lineage_columns)

    def observations(self) -> DataFrame:
        """Return the silver gas rows. Duplicates are kept because they don't affect which observation is selected."""
        return project_gas(self.table("gas_snapshots"))

    def device_hours(self) -> DataFrame:
        """Return mean particulate concentrations per location, device and hour."""
        return compute_hourly_means(self.readings())

    def location_hours(self) -> DataFrame:
        """Return mean particulate concentrations per location and hour."""
        return compute_location_means(self.device_hours())

    def gold(self, missing: MissingPolicy = "cap") -> DataFrame:
        """Return the gold hourly AQI rows."""
        return compute_hourly_aqi(self.readings(), self.observations(), missing)
