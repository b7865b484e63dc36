"""Helpers for comparing Spark and DuckDB results over the same archive."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.queries.definitions import get_definition_sql
from hazeline.sources.archive import ARCHIVE_SCHEMAS


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each archive table registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ARCHIVE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def normalize_table(table: pa.Table) -> pa.Table:
    """Cast the table to a schema with naive UTC timestamps, a single string type and nullable columns."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
            else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | list[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that `actual` and `expected` have the same schema and rows, ignoring row order."""
    actual_table = normalize_table(
        actual if isinstance(actual, pa.Table) else actual.toArrow()
    )
    if isinstance(expected, list):
        records = [
            dict(zip(actual_table.column_names, row, strict=True)) for row in expected
        ]
        expected = pa.Table.from_pylist(records, actual_table.schema)
    expected_table = normalize_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table), strict=True
    ):
        if actual_row != expected_row:
            mismatched_columns = [
                name
                for name in actual_row
                if not _values_match(actual_row[name], expected_row[name], tolerance)
            ]
            assert (
                not mismatched_columns
            ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run a SQL definition and return its rows as input for a brute-force check."""
    return normalize_table(
        run_duckdb_query(data_dir, get_definition_sql(name))
    ).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts with naive UTC timestamps."""
    return normalize_table(df.toArrow()).to_pylist()


def list_data_files(folder: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each non-hidden file under a local directory."""
    root = Path(folder.removeprefix("file:"))
    file_stats = {
        path.relative_to(root): path.stat()
        for path in root.rglob("*")
        if path.is_file()
    }
    visible_paths = (
        path
        for path in file_stats
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {
        str(path): (file_stats[path].st_size, file_stats[path].st_mtime_ns)
        for path in visible_paths
    }
