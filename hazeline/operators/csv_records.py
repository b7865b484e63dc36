"""Parse sensor CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files by position, which silently swaps values when a
device reorders its columns. This module resolves columns by name from each file's own header.
Each input row is one file, with its content in `body`. Multiline fields are not supported.

The steps are SQL expressions, so that a catalog view can parse files in exactly the same way as the jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.schemas import SENSOR_COLUMNS, SENSOR_HEADER

# Matches a quoted or unquoted field and its trailing comma.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _fields(line_expr: str) -> str:
    """Build SQL that splits a line into unquoted fields. Most lines have no quotes and need only a plain split."""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    matches = f"regexp_extract_all({line_expr} || ',', r'{_FIELD_PATTERN}')"
    unquoted = (
        f"""transform({matches}, field -> IF(field LIKE '"%"', {unescaped}, field))"""
    )
    return f"""IF(contains({line_expr}, '"'), {unquoted}, split({line_expr}, ','))"""


# Strip the byte-order mark from the body.
_CONTENT_EXPR = r"IF(startswith(body, '\uFEFF'), substr(body, 2), body)"
_LINES_EXPR = rf"array_remove(split(replace({_CONTENT_EXPR}, '\r\n', '\n'), '\n'), '')"
# A missing column gets position -1, for which `get` returns null.
_POSITIONS_EXPR = ", ".join(
    f"int(array_position(header, '{name}')) - 1" for name in SENSOR_HEADER
)

_SPLIT_STEPS = (
    [f"{_LINES_EXPR} AS lines"],
    [
        f"{_fields('get(lines, 0)')} AS header",
        "slice(lines, 2, size(lines)) AS records",
    ],
)
_RECORD_STEPS = (
    *_SPLIT_STEPS,
    [f"array({_POSITIONS_EXPR}) AS positions", "records"],
    # With a plain explode, Spark would split every body a second time to filter out empty files first.
    ["positions", "posexplode_outer(records) AS (place, line)"],
    ["positions", "place", f"{_fields('line')} AS fields"],
    [
        "place + 1 AS record_no",
        *(
            f"get(fields, positions[{i}]) AS {name}"
            for i, name in enumerate(SENSOR_COLUMNS)
        ),
    ],
)


def _apply_steps(df: DataFrame, steps: Sequence[list[str]]) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name != "body"]
    for step in steps:
        df = df.selectExpr(*passthrough_columns, *step)
    return df


def filter_csv_files(objects: DataFrame) -> DataFrame:
    """Keep the objects whose key ends in `.csv`."""
    return objects.filter(col("object_key").endswith(".csv"))


def split_files(files: DataFrame) -> DataFrame:
    """Replace `body` with `header` (the unquoted column names) and `records` (the remaining non-empty lines).

    The header is null for a file with no lines.
    """
    return _apply_steps(files, _SPLIT_STEPS)


def parse_records_by_header(files: DataFrame) -> DataFrame:
    """Return one row per record, with the file's other columns, `record_no` and the sensor columns as raw strings.

    Header names are case-sensitive, and a duplicate name resolves to its first occurrence. Missing
    columns and missing trailing fields are null.
    """
    return _apply_steps(files, _RECORD_STEPS).filter("record_no IS NOT NULL")


def build_records_query(relation: str) -> str:
    """Build an SQL query over a table of files that returns the sensor columns of `parse_records_by_header`."""
    for step in _RECORD_STEPS:
        relation = f"(SELECT {', '.join(step)} FROM {relation})"
    return f"SELECT {', '.join(SENSOR_COLUMNS)} FROM {relation} WHERE record_no IS NOT NULL"
