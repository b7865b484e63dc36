"""Readers and writers for raw files in the bronze layer.

Readers take their input files as a DataFrame of `object_key` values, so no process holds the full listing.
Tasks read files in chunks split on record boundaries, so a file can be of any size.
"""

import codecs
import csv
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    explode,
    from_json,
    lit,
    split,
    substring,
    when,
)

from hazeline.functions.json_values import is_object, parse_json_document
from hazeline.operators.csv_records import parse_records_by_header
from hazeline.schemas import (
    BRONZE_GAS,
    BRONZE_SENSOR,
    LONG,
    SENSOR_COLUMNS,
    STRING,
    extend_schema,
)
from hazeline.sources.exports import CSV_DIALECT
from hazeline.sources.objects import FolderStore
from hazeline.sources.paths import StoragePath
from hazeline.sources.tables import build_partitioned_writer

LANDED_GAS = extend_schema(BRONZE_GAS, object_key=STRING, poll_id=LONG)

# Catalog read options for the sensor folder: CSV with a common header, or one row per file.
_CSV_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
UNIFORM_CSV_OPTIONS = {**_CSV_FILE_OPTIONS, **CSV_DIALECT, "enforceSchema": "false"}
WHOLE_TEXT_CSV_OPTIONS = {**_CSV_FILE_OPTIONS, "wholetext": "true"}

PIECE_BYTES = 4 << 20

_HEADER_LINE = re.compile(rb"(?:\xef\xbb\xbf)?+(?:\r?\n)*+[^\n]*\n|")
# Matches a line break between two top-level objects, which cannot occur inside a valid JSON document.
_JSON_OBJECT_BOUNDARY = r"(?<=\})[ \t\r]*+\n\s*+(?=\{)"
_UP_TO_LAST_OBJECT = re.compile(f"(?s).*{_JSON_OBJECT_BOUNDARY}|".encode())


def _iter_chunks(
    file: pa.NativeFile, find_last_boundary: Callable[[bytes], int]
) -> Iterator[bytes]:
    buffer = file.read(PIECE_BYTES)
    while block := file.read(PIECE_BYTES):
        boundary = find_last_boundary(buffer)
        yield buffer[:boundary]
        buffer = buffer[boundary:] + block
    yield buffer


def _iter_csv_chunks(_: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    """Yield CSV chunks, each starting with the file's header."""
    header = b""
    for chunk in _iter_chunks(file, lambda buffer: buffer.rfind(b"\n") + 1):
        yield pa.record_batch([pa.array([header + chunk], pa.binary())], ["body"])
        header = header or _HEADER_LINE.match(chunk)[0]


def _iter_json_chunks(key: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(
        file, lambda buffer: _UP_TO_LAST_OBJECT.match(buffer).end()
    ):
        body = pa.array([chunk.removeprefix(codecs.BOM_UTF8)], pa.binary())
        yield pa.record_batch([pa.array([key], pa.string()), body], ["file", "body"])


def _parse_uniform_csv(key: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    """Parse a CSV file with the standard header, padding or truncating rows with the wrong field count."""
    if (
        not file.read(1024).removeprefix(codecs.BOM_UTF8).strip(b"\r\n")
        and file.tell() == file.size()
    ):
        return
    file.seek(0)
    schema = pa.schema(dict.fromkeys(SENSOR_COLUMNS, pa.string()))
    ragged_rows = []
    batches = arrow_csv.open_csv(
        file,
        arrow_csv.ReadOptions(
            use_threads=False, block_size=PIECE_BYTES, column_names=SENSOR_COLUMNS
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True,
            invalid_row_handler=lambda row: ragged_rows.append(row) or "skip",
        ),
        arrow_csv.ConvertOptions(column_types=schema, check_utf8=False),
    )
    first_batch = next(iter(batches), None)
    if (
        not first_batch
        or tuple(column[0].as_py().lower() for column in first_batch.columns)
        != SENSOR_COLUMNS
    ):
        raise ValueError(f"{key} does not have the standard header.")
    yield first_batch.slice(1)
    yield from batches
    if ragged_rows:
        records = csv.DictReader((row.text for row in ragged_rows), SENSOR_COLUMNS)
        yield pa.RecordBatch.from_pylist(list(records), schema)


def read_sensor_csv(
    store: FolderStore, keys_df: DataFrame, uniform_headers: bool = False
) -> DataFrame:
    """Read the sensor columns from the given CSV files as strings.

    Columns are resolved from each file's own header. If all files have the standard header, `uniform_headers`
    selects a parser that supports multiline quoted fields and fails on a header mismatch.
    """
    if uniform_headers:
        return store.parse(keys_df, _parse_uniform_csv, BRONZE_SENSOR.toDDL())
    chunks_df = store.parse(keys_df, _iter_csv_chunks, "body binary")
    return parse_records_by_header(chunks_df.select(col("body").cast("string"))).drop(
        "record_no"
    )


def read_gas_json(store: FolderStore, keys_df: DataFrame) -> DataFrame:
    """Read gas snapshots from the given pretty-printed JSON or JSON Lines files.

    Text that is not a JSON object does not affect other records. Each corrupt line produces a row with its
    raw text in `broken`, which is null for valid snapshots. Every row includes its source `file`.
    """
    text, snapshot = col("text"), col("snapshot")
    fragments_df = store.parse(
        keys_df, _iter_json_chunks, "file string, body binary"
    ).select(
        "file",
        explode(split(col("body").cast("string"), _JSON_OBJECT_BOUNDARY)).alias("text"),
    )
    is_single_record = ~text.contains("\n") | parse_json_document(text).isNotNull()
    # `from_json` also flags a type mismatch as corrupt, but the other fields remain usable.
    is_corrupt = when(
        snapshot["_corrupt_record"].isNotNull(), ~is_object(parse_json_document(text))
    )
    return (
        fragments_df.withColumn(
            "text",
            explode(
                when(is_single_record, array(text)).otherwise(split(text, "\r?\n"))
            ),
        )
        .filter(btrim(text, lit(" \t\r\n")) != "")
        .withColumn(
            "snapshot",
            from_json(text, extend_schema(LANDED_GAS, _corrupt_record=STRING)),
        )
        .select(
            "file",
            when(is_corrupt, text).alias("broken"),
            *(f"snapshot.{name}" for name in LANDED_GAS.names),
        )
    )


def write_bronze_json(snapshots_df: DataFrame, path: str) -> None:
    """Append snapshots to bronze as JSON Lines, partitioned by ingest date."""
    dated_df = snapshots_df.withColumn("ingest_date", substring("ingested_at", 1, 10))
    build_partitioned_writer(dated_df, "ingest_date").mode("append").json(
        path, ignoreNullFields=False
    )


def read_landed_gas(
    spark: SparkSession, path: str, days: list[str] | None = None
) -> DataFrame:
    """Read `write_bronze_json` output for all or selected ingest dates, including keys and superseded versions."""
    root = StoragePath(spark, path)
    partitions = [name for name in root.names() if name.startswith("ingest_date=")]
    partition_paths = [
        str(root / name)
        for name in partitions
        if days is None or name.removeprefix("ingest_date=") in days
    ]
    return spark.read.schema(LANDED_GAS).json(partition_paths)
