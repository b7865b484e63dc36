"""Column names and table schemas of the bronze, silver and gold layers."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Sensor file header as written by the devices. Tables use the same names in lowercase.
SENSOR_HEADER = (
    "time_nano",
    "location_latitude",
    "location_longitude",
    "location_name",
    "name",
    "pms7003Measurement_pm10Atmo",
    "pms7003Measurement_pm25Atmo",
    "pms7003Measurement_pm100Atmo",
    "bmp280Measurement_temperature",
    "bmp280Measurement_pressure",
    "dht11Measurement_humidity",
)
SENSOR_COLUMNS = tuple(name.lower() for name in SENSOR_HEADER)
REQUIRED_SENSOR_COLUMNS = SENSOR_COLUMNS[:5]
PARTICULATES = SENSOR_COLUMNS[5:8]
WEATHER = SENSOR_COLUMNS[8:]

# Devices label particle sizes in tenths of a micron: "pm10" is PM1.0 and "pm100" is PM10.
PM1_0, PM2_5, PM10_0 = PARTICULATES
TEMPERATURE, PRESSURE, HUMIDITY = WEATHER

# Listed in gold column order, which is also the tie-break order for observations with the same timestamp.
GASES = ("carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide")

DEVICE_HOUR = ("location_name", "name", "hour_timestamp")
LOCATION_HOUR = ("location_name", "hour_timestamp")

BRONZE_SENSOR = schema_of(**dict.fromkeys(SENSOR_COLUMNS, STRING))

TYPED_SENSOR = schema_of(
    time_nano=LONG,
    location_latitude=DOUBLE,
    location_longitude=DOUBLE,
    location_name=STRING,
    name=STRING,
    **dict.fromkeys(PARTICULATES + WEATHER, DOUBLE),
)

SILVER_SENSOR = schema_of(
    **{
        field.name: field.dataType
        for field in TYPED_SENSOR
        if field.name not in WEATHER
    },
    reading_time=TIMESTAMP,
    date=DATE,
)

_GAS_FEED_COLUMNS = dict.fromkeys(
    ("carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"), DOUBLE
)

BRONZE_GAS = schema_of(
    ingested_at=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    time=STRING,
    **_GAS_FEED_COLUMNS,
)

SILVER_GAS = schema_of(
    latitude=DOUBLE,
    longitude=DOUBLE,
    **_GAS_FEED_COLUMNS,
    timestamp=TIMESTAMP,
    date=DATE,
)

INDEX_COLUMNS = (
    "pm25_index",
    "pm10_index",
    "no2_index",
    "so2_index",
    "ozone_index",
    "co_index",
)

GOLD_AQI = schema_of(
    location_name=STRING,
    name=STRING,
    hour_timestamp=TIMESTAMP,
    avg_pm1_0=DOUBLE,
    avg_pm2_5=DOUBLE,
    avg_pm10_0=DOUBLE,
    **dict.fromkeys(GASES + INDEX_COLUMNS, DOUBLE),
    final_aqi=DOUBLE,
    aqi_health_category=STRING,
    dominant_pollutant=STRING,
    date=DATE,
)

SUMMARY = schema_of(
    location_name=STRING,
    avg_final_aqi=DOUBLE,
    dominant_pollutant=STRING,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
    **{f"avg_{index}": DOUBLE for index in INDEX_COLUMNS},
)


def extend_schema(schema: StructType, **leading_columns: DataType) -> StructType:
    """Return `schema` with `leading_columns` prepended."""
    return StructType(schema_of(**leading_columns).fields + schema.fields)
