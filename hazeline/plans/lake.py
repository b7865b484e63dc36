"""Storage layout and table definitions for the lake's layers."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from hazeline.functions.keys import normalize_prefix
from hazeline.schemas import (
    DATE,
    GOLD_AQI,
    INT,
    LONG,
    SILVER_GAS,
    SILVER_SENSOR,
    STRING,
    TIMESTAMP,
    schema_of,
)
from hazeline.scratch import create_scratch_folder
from hazeline.session import configure
from hazeline.sources.catalog import Catalog, quote_identifier
from hazeline.sources.objects import FolderStore, prefix_to_path
from hazeline.sources.paths import StoragePath
from hazeline.sources.tables import NULL_PARTITION, Table

FAILED_POLLS = schema_of(
    poll_id=LONG,
    site_id=LONG,
    polled_at=TIMESTAMP,
    status=INT,
    reason=STRING,
    http_status=INT,
    date=DATE,
)
CORRUPT_GAS = schema_of(file=STRING, broken=STRING, date=DATE)
EXPIRIES = schema_of(feed=STRING, rows=LONG, date=DATE)

_NAME_LOCK = threading.RLock()


@dataclass(frozen=True)
class Lake:
    """A data lake, defined by its root folder, a prefix for each layer, and its catalog database.

    By default, sensor files are assumed to be many small uploads, each with its own header.
    Set `uniform_headers` if all files have the standard header. Quoted fields may then span
    multiple lines, and a load fails on a header mismatch.
    """

    spark: SparkSession
    root: str
    database: str = "air_lake"
    uniform_headers: bool = False
    bronze_sensor_prefix: str = "bronze/sensor"
    bronze_gas_prefix: str = "bronze/gas"
    silver_sensor_prefix: str = "silver/sensor"
    silver_gas_prefix: str = "silver/gas"
    gold_prefix: str = "gold/aqi"

    def __post_init__(self) -> None:
        configure(self.spark)
        # Fully qualify the root so that Spark, its catalog and file copy tasks all resolve the same path.
        object.__setattr__(self, "root", StoragePath(self.spark, self.root).qualified())

    @classmethod
    def temporary(cls, spark: SparkSession, uniform_headers: bool = False) -> Lake:
        """Create an empty lake on shared scratch storage, with a unique database name."""
        root = create_scratch_folder(spark, "lake")
        return cls(spark, root, f"scratch_lake_{root[-12:]}", uniform_headers)

    @classmethod
    @contextmanager
    def temporary_as(cls, spark: SparkSession, database: str) -> Iterator[Lake]:
        """Yield a temporary lake with the named database, which is dropped on exit. A lock serializes callers.

        Raises `ValueError` if the database already exists, so existing tables are never read or overwritten.
        """
        lake = cls(spark, create_scratch_folder(spark, "lake"), database)
        with _NAME_LOCK:
            if not lake.catalog.create():
                raise ValueError(
                    f"The database {database} exists already. Choose another name."
                )
            try:
                yield lake
            finally:
                spark.sql(f"DROP DATABASE {quote_identifier(database)} CASCADE")

    def close_before(self, cutoff_date: date) -> None:
        """Permanently close all dates before `cutoff_date`, marking their gold partitions as final."""
        (self.gold.journal / "closed_before" / cutoff_date.isoformat()).write_text("")

    def first_open_date(self) -> str | None:
        """Return the cutoff before which all dates are closed, or None if no dates are closed."""
        return max((self.gold.journal / "closed_before").names(), default=None)

    def open_dates(self, partitions: Iterable[str]) -> list[str]:
        """Return the given date partitions that are still open. The null partition is always open."""
        cutoff = self.first_open_date() or ""
        return [
            partition
            for partition in partitions
            if partition == NULL_PARTITION or partition >= cutoff
        ]

    def is_closed(self) -> Column:
        """Return a predicate that is true for rows whose `date` is closed."""
        return (col("date") < lit(self.first_open_date()).cast("date")).eqNullSafe(True)

    def folder(self, prefix: str) -> str:
        """Resolve a prefix to its folder path under the lake root."""
        return f"{self.root}/{normalize_prefix(prefix)}".rstrip("/")

    @property
    def bronze_sensor(self) -> str:
        return self.folder(prefix_to_path(normalize_prefix(self.bronze_sensor_prefix)))

    @property
    def bronze_gas(self) -> str:
        return self.folder(prefix_to_path(normalize_prefix(self.bronze_gas_prefix)))

    @property
    def objects(self) -> FolderStore:
        """An object store view of the lake, in which keys start with the layer prefixes."""
        return FolderStore(self.spark, self.root, escaped=True)

    @property
    def failed_polls(self) -> Table:
        return Table(self.spark, self.folder("logs/failed_polls"), FAILED_POLLS)

    @property
    def broken_gas(self) -> Table:
        """Quarantined gas file lines that are not valid JSON objects, partitioned by load date."""
        return Table(self.spark, self.folder("quarantine/broken_gas"), CORRUPT_GAS)

    @property
    def late_sensor(self) -> Table:
        """Late-arriving sensor readings whose date was already closed."""
        return Table(self.spark, self.folder("quarantine/late_sensor"), SILVER_SENSOR)

    @property
    def late_gas(self) -> Table:
        """Late-arriving gas observations whose date was already closed."""
        return Table(self.spark, self.folder("quarantine/late_gas"), SILVER_GAS)

    @property
    def expiry_log(self) -> Table:
        """Per-feed counts of the rows removed from silver when a date was closed."""
        return Table(self.spark, self.folder("logs/expired"), EXPIRIES)

    @property
    def silver_sensor(self) -> Table:
        return Table(self.spark, self.folder(self.silver_sensor_prefix), SILVER_SENSOR)

    @property
    def silver_gas(self) -> Table:
        return Table(self.spark, self.folder(self.silver_gas_prefix), SILVER_GAS)

    @property
    def gold(self) -> Table:
        return Table(self.spark, self.folder(self.gold_prefix), GOLD_AQI)

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.database, self.folder("catalog"))
