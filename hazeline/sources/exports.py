"""Readers and writers for CSV exports and published reports.

An export folder stores each version in an `edition=<name>` subfolder. A version is written to a hidden
staging folder and replaces the previous one only once the write completes, even if it has no rows. The
previous version is moved to the `_retired` folder.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from hazeline.schemas import STRING, schema_of
from hazeline.sources.paths import RETIRED_DIR, StoragePath

CURRENT_VERSION = "current"

# RFC 4180 CSV, so commas, quotes, line breaks and leading or trailing whitespace survive a round trip.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_folder(
    parent: StoragePath, name: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a staging folder, then rename the folder to `name` if the write succeeds.

    If the rename fails, the previous folder is restored.
    """
    staging_dir = parent / f"_draft-{uuid.uuid4().hex}"
    target_dir = parent / name
    backup_dir = parent / RETIRED_DIR / uuid.uuid4().hex / name
    try:
        write(str(staging_dir))
        if target_dir.exists():
            target_dir.move_to(backup_dir)
        staging_dir.move_to(target_dir)
    except BaseException:
        if backup_dir.exists() and not target_dir.exists():
            backup_dir.move_to(target_dir)
        staging_dir.remove()
        raise


def _find_version_folders(spark: SparkSession, path: str, version: str) -> list[str]:
    """Return a list containing the version's folder, or an empty list if it does not exist."""
    folder = StoragePath(spark, path) / f"edition={version}"
    return [str(folder)] if folder.exists() else []


def write_result_csv(df: DataFrame, path: str, version: str = CURRENT_VERSION) -> None:
    """Write `df` as CSV with a header. An empty DataFrame produces a header-only file."""
    publish_folder(
        StoragePath(df.sparkSession, path),
        f"edition={version}",
        df.write.options(**CSV_DIALECT).csv,
    )


def read_result_csv(
    spark: SparkSession, path: str, columns: list[str], version: str = CURRENT_VERSION
) -> DataFrame:
    """Read a CSV export with all columns as strings. Nulls become empty strings."""
    reader = spark.read.options(**CSV_DIALECT).schema(
        schema_of(**dict.fromkeys(columns, STRING))
    )
    return reader.csv(_find_version_folders(spark, path, version)).fillna("")


def write_report_json(reports_df: DataFrame, path: str) -> None:
    """Publish reports as JSON Lines, replacing the previous version and leaving non-ASCII text unescaped.

    A null or empty `text` fails the job and leaves the previous reports in place.
    """
    validated_text = when(col("text") != "", col("text")).otherwise(
        raise_error(lit("A report has no text."))
    )
    writer = reports_df.withColumn("text", validated_text).write
    publish_folder(
        StoragePath(reports_df.sparkSession, path),
        f"edition={CURRENT_VERSION}",
        writer.json,
    )


def read_report_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the currently published reports."""
    return spark.read.schema(schema).json(
        _find_version_folders(spark, path, CURRENT_VERSION)
    )
