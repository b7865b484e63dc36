"""Register lake folders in the Spark catalog. Tables are external, so the catalog never owns their files."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.sources.paths import StoragePath
from hazeline.sources.tables import NULL_PARTITION, Table


def quote_identifier(*parts: str) -> str:
    """Build a dotted SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableLayout:
    """The location, format, schema, partitioning and read options of an external table."""

    path: str
    format: str
    schema: StructType
    partition_column: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def as_sql(self) -> str:
        """Return the DDL clauses that follow the table name in `CREATE TABLE`."""
        clauses = [
            f"({self.schema.toDDL()}) USING {self.format} LOCATION {_quote_literal(self.path)}"
        ]
        if self.options:
            option_pairs = (
                f"{quote_identifier(key)} {_quote_literal(value)}"
                for key, value in self.options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(option_pairs)})")
        if self.partition_column:
            clauses.append(
                f"PARTITIONED BY ({quote_identifier(self.partition_column)})"
            )
        return " ".join(clauses)


def discover_parquet(
    spark: SparkSession, path: str, cache_path: StoragePath
) -> TableLayout:
    """Infer a Parquet folder's schema from its file footers and detect its partition column.

    Results are cached at `cache_path`, so later calls read only new or modified partitions.
    """
    cache = json.loads(cache_path.read_text() or "{}") if cache_path.exists() else {}
    schema = StructType.fromJson(cache["schema"]) if cache else StructType()
    mtimes = StoragePath(spark, path).modification_times()
    if changed_paths := [
        f"{path}/{name}"
        for name, mtime in mtimes.items()
        if cache.get("times", {}).get(name) != mtime
    ]:
        inferred_schema = (
            spark.read.option("basePath", path)
            .parquet(*changed_paths, mergeSchema=True)
            .schema
        )
        schema = StructType(
            list(
                {column.name: column for column in (*schema, *inferred_schema)}.values()
            )
        )
        cache_path.write_text(
            json.dumps({"schema": schema.jsonValue(), "times": mtimes})
        )
    partition_column, is_partitioned, _ = min(mtimes).partition("=")
    ordered_schema = StructType(
        sorted(schema, key=lambda column: column.name == partition_column)
    )
    return TableLayout(
        path, "parquet", ordered_schema, partition_column if is_partitioned else None
    )


def discover_csv(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> TableLayout:
    """Infer a CSV folder's schema from the files' common header. All columns are strings."""
    return TableLayout(
        path, "csv", spark.read.options(**options).csv(path).schema, options=options
    )


@dataclass(frozen=True)
class Catalog:
    """A database in the session catalog, created lazily at `location`."""

    spark: SparkSession
    database: str
    location: str

    def exists(self) -> bool:
        """Return whether the database exists. Without a metastore, every session starts with an empty catalog."""
        return self.spark.catalog.databaseExists(quote_identifier(self.database))

    def create(self) -> bool:
        """Create the database if it does not exist. At most one concurrent caller gets `True`."""
        if self.exists():
            return False
        try:
            self.spark.sql(
                f"CREATE DATABASE {quote_identifier(self.database)} LOCATION {_quote_literal(self.location)}"
            )
        except AnalysisException as error:
            if error.getCondition() != "SCHEMA_ALREADY_EXISTS":
                raise
            return False
        return True

    def name_of(self, name: str) -> str:
        """Return a table's quoted, database-qualified name for use in SQL."""
        return quote_identifier(self.database, name)

    def table(self, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.name_of(name))

    def register_table(self, name: str, table: Table) -> None:
        """Register a lake table using its declared schema."""
        self.register_folder(
            name,
            TableLayout(table.path, "parquet", table.schema, table.partition_column),
        )

    def register_folder(self, name: str, layout: TableLayout) -> None:
        """Register a folder as an external table and sync its partitions.

        A table whose definition is unchanged is not recreated, so it stays available to readers.
        """
        qualified_name = self.name_of(name)
        definition = layout.as_sql()
        if self._declared_as(qualified_name) != definition:
            if not (folder := StoragePath(self.spark, layout.path)).exists():
                folder.make_folder()
            self.create()
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} {definition} COMMENT {_quote_literal(definition)}"
            )
        if layout.partition_column:
            self._match_partitions(qualified_name, layout.path, layout.partition_column)
        self.spark.catalog.refreshTable(qualified_name)

    def update_if_registered(self, name: str, table: Table) -> None:
        """Sync a table's partitions and refresh its file listing if it is registered."""
        if self.exists() and _quote_literal(table.path) in (
            self._declared_as(self.name_of(name)) or ""
        ):
            self._match_partitions(
                self.name_of(name), table.path, table.partition_column
            )
            self.spark.catalog.refreshTable(self.name_of(name))

    def register_view(self, name: str, query: str) -> None:
        """Create or replace a view over registered tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(name)} AS {query}")

    def _declared_as(self, qualified_name: str) -> str | None:
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        metadata = self.spark.catalog.getTable(qualified_name)
        if metadata.tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table, so replacing it could delete data."
            )
        return metadata.description

    def _match_partitions(self, qualified_name: str, path: str, column: str) -> None:
        """Sync catalog partitions with storage. Unlike `MSCK REPAIR TABLE`, this lists only the top-level folder."""

        def format_partition_spec(folder: str) -> str:
            value = folder.partition("=")[2]
            return f"PARTITION ({quote_identifier(column)} = {'NULL' if value == NULL_PARTITION else _quote_literal(unquote(value))})"

        catalog_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        storage_partitions = {
            folder
            for folder in StoragePath(self.spark, path).names()
            if folder.startswith(f"{column}=")
        }
        if new_partitions := sorted(storage_partitions - catalog_partitions):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(map(format_partition_spec, new_partitions))}"
            )
        if stale_partitions := sorted(catalog_partitions - storage_partitions):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} DROP IF EXISTS {', '.join(map(format_partition_spec, stale_partitions))}"
            )
