"""Object storage key helpers for prefixes, day folders and bronze landing keys."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    regexp_substr,
    substr,
    try_to_timestamp,
    when,
)

DAY_FOLDER_FORMAT = "dd-MM-yyyy"
MAX_PREFIX_LENGTH = 900


def normalize_prefix(prefix: str) -> str:
    """Trim whitespace and leading slashes, and ensure a trailing slash. An empty prefix stays empty."""
    normalized = prefix.strip().lstrip("/")
    normalized = f"{normalized.removesuffix('/')}/" if normalized else ""
    if len(normalized) > MAX_PREFIX_LENGTH:
        raise ValueError(f"A prefix may have at most {MAX_PREFIX_LENGTH} characters.")
    return normalized


def format_day_folder(day: date | None) -> str:
    """Return the relative folder for `day`, or an empty string (all days) if it is None."""
    return f"{day:%d-%m-%Y}/" if day else ""


def rebase_key(key: Column, source_prefix: str, dest_prefix: str) -> Column:
    """Strip `source_prefix` from a key, if present, and prepend `dest_prefix`."""
    relative_key = when(
        key.startswith(source_prefix), substr(key, lit(len(source_prefix) + 1))
    ).otherwise(key)
    return concat(lit(dest_prefix), relative_key)


def parse_folder_date(key: Column, prefix: str) -> Column:
    """Parse the date from the day folder directly under `prefix`; null if missing or invalid."""
    relative_key = when(key.startswith(prefix), substr(key, lit(len(prefix) + 1)))
    folder = regexp_substr(
        relative_key, lit(r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}(?=/)")
    )
    return try_to_timestamp(folder, lit(DAY_FOLDER_FORMAT)).cast("date")


def build_landing_key(prefix: str, site_id: Column, polled_at: Column) -> Column:
    """Build the object key for a gas snapshot, unique per site and minute."""
    day_and_minute = date_format(
        polled_at, f"'/'{DAY_FOLDER_FORMAT}'/weather_'HH-mm'.json'"
    )
    return concat(lit(prefix), site_id.cast("string"), day_and_minute)
