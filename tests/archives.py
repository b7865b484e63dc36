"""Small synthetic test inputs, many of them deliberately malformed."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.operators.report import HEADINGS
from hazeline.schemas import (
    BRONZE_GAS,
    GASES,
    PARTICULATES,
    SENSOR_COLUMNS,
    SENSOR_HEADER,
    WEATHER,
)
from hazeline.sources.archive import ARCHIVE_SCHEMAS, OPERATOR_PREFIX

START_TIME = datetime(2025, 1, 29, tzinfo=UTC)
DURATION_HOURS = 5 * 24

# Edge-case names and coordinates: a cluster, both sides of the antimeridian, near the North Pole, and (0, 0).
LOCATIONS = {
    "Depot, Gate B": (46.5, 22.0),
    "depot, gate b ": (46.5, 22.0),
    'Hall "East"': (46.512, 22.004),
    "Café\r\nRow\r \\ 😷": (46.526, 22.01),
    "Cafe\N{COMBINING ACUTE ACCENT}": (46.54, 22.02),
    "# Пијаца": (-16.8, 179.995),
    " ": (-16.8, -179.996),
    "Ice Camp": (84.995, 10.0),
    "Nowhere": (0.0, 0.0),
}
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "ERR",
        "NaN",
        "inf",
        "-Infinity",
        "12,5",
        "1d",
        "2f",
        "0x1p3",
        "1e",
        "--1",
        "1e999",
        "\x017",
    ),
    *(
        " 7.5\t",
        "1.25e1",
        "+5",
        ".5",
        "5.",
        "-0",
        "-3.005",
        "0",
        "0.0000005",
        "20.123456789",
        "1e12",
        "65535",
    ),
)
EDGE_CASE_NANOS = (
    *(
        None,
        "",
        "12.9",
        "1e18",
        "unset",
        "9223372036854775808",
        "\x011738108800000000000",
    ),
    *(
        "-1",
        "-999999999999",
        "1738108800000",
        " +1738112399999999999 ",
        "1738713600000000000",
    ),
)


def to_epoch_nanos(timestamp: datetime) -> str:
    return str(round(timestamp.timestamp()) * 10**9)


def hours_after_start(hours: float) -> datetime:
    """Return `START_TIME` plus the given number of hours."""
    return START_TIME + timedelta(hours=hours)


def make_sensor_row(hours: float, pm2_5: float | str | None = 10, **columns) -> dict:
    """Build a raw sensor row for a healthy device, with optional column overrides."""
    payload = (
        to_epoch_nanos(hours_after_start(hours)),
        45,
        19,
        "Park",
        "s1",
        5,
        pm2_5,
        27,
        4,
        1000,
        60,
    )
    lineage = {"object_key": "a.csv", "landed_at": hours_after_start(hours + 1)}
    row = lineage | dict(zip(SENSOR_COLUMNS, payload, strict=True)) | columns
    return row | {
        name: str(row[name]) for name in SENSOR_COLUMNS if row[name] is not None
    }


def gas_row(hours: float, **columns) -> dict:
    """Build a gas snapshot with clean-air values, with optional column overrides."""
    return {
        "object_key": f"gas-{hours}",
        "landed_at": hours_after_start(hours),
        "ingested_at": hours_after_start(hours).isoformat(),
        "latitude": 45.0,
        "longitude": 19.0,
        "time": f"{hours_after_start(hours):%Y-%m-%dT%H:%M}",
        **dict(zip(GASES, (264.0, 20.0, 60.0, 5.0), strict=True)),
    } | columns


def make_poll_row(
    poll_id: int,
    hours: float,
    body: dict | str | None,
    status: int | None = 200,
    site_id: int = 7,
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    values = (poll_id, site_id, 45.0, 19.0, hours_after_start(hours), status, text)
    return dict(zip(ARCHIVE_SCHEMAS["gas_responses"].names, values, strict=True))


def to_csv_text(
    rows: list[dict], header: tuple[str, ...] = SENSOR_HEADER, **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerows(
        [header, *([row.get(name.lower()) for name in header] for row in rows)]
    )
    return buffer.getvalue()


def make_reply_body(*blocks: dict) -> str:
    return json.dumps({"output": {"message": {"content": list(blocks)}}})


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` may also be the name of an archive table."""
    if isinstance(schema, str):
        schema = ARCHIVE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write the archive tables as Parquet. Omitted tables are written empty."""
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_sensor_readings(rng: random.Random) -> list[dict]:
    rows = []
    default_locations = [*LOCATIONS, *["Depot, Gate B"] * 3, 'Hall "East"']
    for device, default_location in enumerate(default_locations):
        for step in range(DURATION_HOURS * 3):
            hours = step / 3
            if (step // 30 + device) % 11 == 0 or rng.random() < 0.1:
                continue
            location = (
                'Hall "East"' if device == 9 and 40 < hours < 80 else default_location
            )
            is_stuck = device % 4 == 0 and 50 < hours < 56
            baseline = 30 + 28 * math.sin(hours / 5 + device / 3)
            pm2_5 = 17.0 if is_stuck else round(max(0.0, baseline + rng.gauss(0, 3)), 2)
            pm2_5 *= 3 if device == 2 and hours % 24 > 20 else 1
            row = make_sensor_row(
                hours,
                f"{pm2_5:.2f}",
                name=f"node-{device}",
                location_name=location,
                location_latitude=LOCATIONS[location][0],
                location_longitude=LOCATIONS[location][1]
                + (rng.choice((0, 0, 1e-4, 999)) if device < 8 else 0),
                pms7003measurement_pm10atmo=f"{pm2_5 * 0.7:.1f}",
                pms7003measurement_pm100atmo=f"{pm2_5 * (1.3 + device / 4):.1f}",
                bmp280measurement_temperature=rng.choice((-50, -0.1, 0, 4.9, 60, 61)),
                dht11measurement_humidity=rng.choice((0, 55, 99.9, 100, None)),
                object_key=f"bronze/{device}/{step // 9}.csv",
                landed_at=hours_after_start(
                    step // 9 * 3 + rng.choice((3, 3, 3, 3, 1, 12, 40))
                ),
            )
            for column in PARTICULATES + WEATHER:
                if rng.random() < 0.03:
                    row[column] = rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.02:
                row["time_nano"] = rng.choice(EDGE_CASE_NANOS)
            if rng.random() < 0.02:
                row[rng.choice(SENSOR_COLUMNS[1:5])] = rng.choice((None, ""))
            rows.append(row)
            if rng.random() < 0.05:
                redelivery = {
                    "landed_at": row["landed_at"] + timedelta(hours=rng.choice((0, 30)))
                }
                rows.append(
                    row
                    | redelivery
                    | rng.choice(({}, {PARTICULATES[1]: "44"}, {PARTICULATES[1]: None}))
                )
    reuploaded_rows = [
        row | {"object_key": "again.csv", "landed_at": hours_after_start(99)}
        for row in rows
        if "/1/4." in row["object_key"]
    ]
    return rows + reuploaded_rows[::-1]


def _generate_gas_snapshots(rng: random.Random) -> list[dict]:
    points = ((46.5, 21.9), (46.5, 22.1), (-17.0, -179.9), (None, 3.0), (95.0, 10.0))
    edge_case_times = (
        None,
        "",
        "2025-02-30T10:00",
        "2025-01-30T09:00:00",
        "30-01-2025 09:00",
        "2025-01-30t09:00",
    )
    rows = []
    for hour in range(DURATION_HOURS):
        for point_index, (latitude, longitude) in enumerate(points):
            if hour % 37 == 5 or (hour + 9 * point_index) % 50 < 5 + point_index:
                continue
            for minutes in rng.choice(((0,), (0,), (0, 0), (0, 45))):
                row = gas_row(
                    hour + minutes / 60, latitude=latitude, longitude=longitude
                )
                for gas, mean in zip(GASES, (2000, 40, 50, 40), strict=True):
                    edge_case_value = rng.choice((None, math.nan, math.inf, -4.0, -0.0))
                    row[gas] = (
                        edge_case_value
                        if rng.random() < 0.03
                        else round(rng.expovariate(1 / mean), 1)
                    )
                row["time"] = (
                    rng.choice(edge_case_times) if rng.random() < 0.03 else row["time"]
                )
                for delay in rng.choice(((0,), (0,), (0, 0.2), (0, 60), (50,))):
                    rows.append(
                        row
                        | {
                            "object_key": f"gas-{len(rows)}",
                            "landed_at": hours_after_start(hour + delay),
                        }
                    )
    return rows


def _generate_objects(
    rng: random.Random, readings: list[dict]
) -> tuple[list[dict], list[dict]]:
    rows = [row for row in readings if "\n" not in (row["location_name"] or "")]

    def sample_rows() -> list[dict]:
        return rng.sample(rows, 25)

    bodies = [
        "",
        "\n\r\n",
        to_csv_text([]),
        to_csv_text(sample_rows(), SENSOR_HEADER[::-1]),
        to_csv_text(sample_rows(), SENSOR_HEADER[:7]),
        to_csv_text(sample_rows(), ("seq", *SENSOR_HEADER, "name", "seq", "")),
        to_csv_text(sample_rows(), tuple(name.lower() for name in SENSOR_HEADER)),
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + to_csv_text(sample_rows(), lineterminator="\r\n", quoting=csv.QUOTE_ALL),
        "\n"
        + to_csv_text(sample_rows())
        + "\n1738108800000000000,45,19,Short,s9\n,\n"
        + to_csv_text(sample_rows()).rstrip()
        + ",extra",
    ]
    file_names = (
        "a b+100%.csv",
        "50%25.csv",
        "_hidden.csv",
        ".dot.csv",
        "x:y*[1].csv",
        "č/a//b.csv",
        "../up.csv",
        "A.CSV",
    )
    keys = [
        f"{OPERATOR_PREFIX}{day}-01-2025/{name}"
        for day in (29, 30, 31)
        for name in (*file_names, "note.txt.gz")
    ]
    keys += [
        OPERATOR_PREFIX + suffix
        for suffix in ("", "29-01-2025/", "31-02-2025/a.csv", "1-2-2025/a.csv", "a.csv")
    ]
    keys += [
        "sensor/Town Air Net Trial/29-01-2025/a.csv",
        "sensor/town air net/29-01-2025/a.csv",
    ]
    source_objects = [
        {
            "object_key": key,
            "modified_at": hours_after_start(rng.choice((1, 24, 47, 72))),
            "body": bodies[(index + index // 9 * 3) % len(bodies)],
        }
        for index, key in enumerate(keys)
    ]
    landed_objects = [
        {
            "object_key": source["object_key"].replace(
                OPERATOR_PREFIX, "bronze/sensor/"
            ),
            "landed_at": hours_after_start(80),
            "body": rng.choice((source["body"], to_csv_text(sample_rows()))),
        }
        for source in source_objects[:27:4]
    ]
    orphaned_object = {
        "object_key": "bronze/sensor/28-01-2025/gone.csv",
        "landed_at": hours_after_start(0),
        "body": bodies[3],
    }
    return source_objects, [*landed_objects, orphaned_object]


def _generate_gas_responses(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in range(300):
        hours = poll_id // 3 + rng.choice((0, 0, 0.001, 0.5))
        current = {"time": f"{hours_after_start(poll_id // 3):%Y-%m-%dT%H:%M}"} | {
            gas: rng.randint(1, 999) / 10 for gas in GASES
        }
        current |= rng.choice(
            (
                {},
                {},
                {"ozone": "12"},
                {"ozone": True},
                {"time": 5},
                {"ozone": None},
                {"ozone": 7},
            )
        )
        valid_body = {"latitude": 45.25, "longitude": 19, "current": current}
        malformed_bodies = (
            None,
            "",
            "<html>",
            "[]",
            "7",
            json.dumps(valid_body)[:-1],
            json.dumps(valid_body) + "}",
            {"Current": current},
        )
        body = (
            rng.choice((*malformed_bodies, {"current": None}, {"current": []}))
            if rng.random() < 0.3
            else valid_body
        )
        status = rng.choice((200, 200, 200, 299, 300, None))
        rows.append(
            make_poll_row(poll_id, hours, body, status, site_id=rng.choice((7, -8)))
        )
    return rows


def _generate_sql_requests(rng: random.Random) -> list[dict]:
    queries = (
        *(
            None,
            " \t\n",
            "please show the air",
            "SELECT 'open",
            "SELECT 1 /* open",
            "selected",
            "SELECT 1; SELECT 2",
        ),
        *(
            "SELECT 1;;",
            "WITH a AS (SELECT 1) insert INTO {table} FROM a",
            "SELECT 'a\\'; DROP TABLE t --'",
        ),
        "/*/ SELECT",
        *(
            "(select * from {table}, {table});\n-- done",
            '/* drop */SELECT `create`, "a;b", last_update FROM {table}',
        ),
        "SELECT " + "1, " * 5000 + "éupdate",
    )
    rows = []
    for request_id in range(120):
        values = (
            rng.choice((" lake\n", "lake", "lake", "")),
            rng.choice(("t$1", "t", "t", "t; drop", None)),
        )
        values += (rng.choice(queries),)
        row = {"request_id": request_id, "received_at": hours_after_start(0)}
        if request_id % 2:
            row |= dict(
                zip(("db_name", "table_name", "query_text"), values, strict=True)
            )
        else:
            extra_params = [("Query", "x"), ("table", "u"), (None, "y")]
            params = [
                *zip(("database", "table", "query"), values, strict=True),
                *extra_params,
            ]
            params = [
                {"name": name, "value": value}
                for name, value in rng.sample(params, len(params))
            ]
            row |= {
                "action_group": "",
                "db_name": "unused",
                "params": params if request_id % 20 else None,
            }
        rows += [row] * rng.choice((1, 1, 2))
    return rows


def _generate_model_replies(rng: random.Random) -> list[dict]:
    rows = []
    for reply_id in range(60):
        location = rng.choice((None, *LOCATIONS))
        section_text = rng.choice(
            (
                f"Calm at {location}.",
                "[INSERT date]",
                "```json",
                "",
                "Yyyy-mm-DD \N{LINE SEPARATOR}",
            )
        )
        text = "\n\n\n".join(
            f"{heading}\n\n{section_text}"
            for heading in rng.choice((HEADINGS, HEADINGS, HEADINGS[::-1]))
        )
        invalid_contents = ((), ({}, {"text": text}), ({"text": ""},), ({"text": 5},))
        invalid_bodies = (
            None,
            *(make_reply_body(*blocks) for blocks in invalid_contents),
        )
        valid_bodies = (
            make_reply_body({"text": text}, {"text": "second"}),
            make_reply_body({"text": text}),
            make_reply_body({"text": " "}),
        )
        body = rng.choice(
            (*invalid_bodies, valid_bodies[1][:-1])
            if location == "Nowhere" or reply_id % 3 == 0
            else valid_bodies
        )
        row = {
            "reply_id": reply_id,
            "location_name": location,
            "received_at": hours_after_start(rng.choice((0, 24))),
            "body": body,
        }
        rows += [row] * rng.choice((1, 2))
    return rows


def _make_index_bands() -> list[dict]:
    bands = (
        ("gaps", "PM2.5", 0, 10, 0, 50),
        ("gaps", "PM2.5", 15, 40, 51, 300),
        ("gaps", "PM2.5", 0, 40, 7, 8),
        ("gaps", "PM2.5", 41, 50, 101, 150),
        ("gaps", "O3", 0, 100, 0, 100),
        ("gaps", "O3", 100, math.inf, 100, 500),
        ("gaps", "pm10", 0, 10, 0, 900),
        ("ozone only", "O3", 0, 60, 0, 50),
        ("broken", "CO", 5, 5, 0, 50),
        ("broken", "NO2", 0, 50, math.nan, 50),
    )
    column_names = ARCHIVE_SCHEMAS["index_bands"].names
    return [
        dict(zip(column_names, (band_id, *band), strict=True))
        for band_id, band in enumerate(bands)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate five days of data for a small network, covering the feeds' known data quality issues and other edge cases."""
    rng = random.Random(seed)
    readings = _generate_sensor_readings(rng)
    source_objects, landed_objects = _generate_objects(rng, readings)
    return {
        "sensor_readings": readings,
        "source_objects": source_objects,
        "landed_objects": landed_objects,
        "gas_snapshots": _generate_gas_snapshots(rng),
        "gas_responses": _generate_gas_responses(rng),
        "sql_requests": _generate_sql_requests(rng),
        "model_replies": _generate_model_replies(rng),
        "monitor_hours": [
            {
                "location_name": location,
                "hour_timestamp": hours_after_start(step // 3),
                "pm2_5": rng.choice((20, 25, -999, None, math.nan)),
            }
            for location in ("Depot, Gate B", "depot, gate b ", "Nowhere", "Unknown")
            for step in range(3 * DURATION_HOURS)
        ],
        "device_checks": [
            {
                "check_id": check_id,
                "name": rng.choice((None, f"node-{check_id % 15}")),
                "check_date": hours_after_start(rng.randrange(DURATION_HOURS)).date(),
                "faulty": rng.choice((True, False, None)),
            }
            for check_id in range(200)
        ],
        "health_tips": [
            {
                "tip_id": 9 - index,
                "aqi_health_category": category,
                "topic": "exposure",
                "tip": f'Tip "{index}" é %s',
            }
            for index, category in enumerate(
                ("Moderate", "Moderate", "Unhealthy", "Good", "Hazardous")
            )
        ],
        "index_bands": _make_index_bands(),
    }


def write_file(folder: str | Path, name: str, content: str) -> Path:
    """Write a file under a local directory, creating parent directories as needed."""
    path = Path(str(folder).removeprefix("file:"), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def make_snapshot_json(hours: float, indent: int | None = None, **columns) -> str:
    """Build a gas snapshot in the bronze JSON format."""
    row = gas_row(hours, **columns)
    return json.dumps({name: row[name] for name in BRONZE_GAS.names}, indent=indent)
