"""Nightly job that discovers the lake's tables from their files and registers them in the catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from hazeline.operators.csv_records import build_records_query
from hazeline.parallel import run_concurrently
from hazeline.plans.lake import Lake
from hazeline.plans.refresh import GOLD_TABLE, append_feeds, build_gold
from hazeline.schemas import BRONZE_SENSOR, STRING, schema_of
from hazeline.sources.archive import Archive
from hazeline.sources.bronze import UNIFORM_CSV_OPTIONS, WHOLE_TEXT_CSV_OPTIONS
from hazeline.sources.catalog import (
    TableLayout,
    discover_csv,
    discover_parquet,
    quote_identifier,
)
from hazeline.sources.paths import StoragePath

BRONZE_TABLE = "bronze_sensor"

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, is_partition boolean,"
    " table_rows bigint, filled_rows bigint, partitions bigint"
)


def crawl(lake: Lake) -> dict[str, str | None]:
    """Register each non-empty lake folder in the catalog, including any new columns and partitions.

    Returns a mapping of table name to partition column. Unless the lake has uniform headers,
    `bronze_sensor` is a view that resolves each file's columns by name.
    """
    spark = lake.spark
    tables = {
        "silver_sensor": lake.silver_sensor,
        "silver_gas": lake.silver_gas,
        GOLD_TABLE: lake.gold,
    }
    folders = {BRONZE_TABLE: lake.bronze_sensor} | {
        name: table.path for name, table in tables.items()
    }

    def discover_layout(name: str, path: str) -> TableLayout | None:
        if not StoragePath(spark, path).names():
            return None
        if name != BRONZE_TABLE:
            return discover_parquet(spark, path, tables[name].journal / "crawled.json")
        if lake.uniform_headers:
            return discover_csv(spark, path, UNIFORM_CSV_OPTIONS)
        return TableLayout(
            path, "text", schema_of(body=STRING), options=WHOLE_TEXT_CSV_OPTIONS
        )

    layouts = run_concurrently(
        spark, *(partial(discover_layout, name, path) for name, path in folders.items())
    )
    layouts_by_table = {
        name: layout for name, layout in zip(folders, layouts, strict=True) if layout
    }
    for name, layout in layouts_by_table.items():
        if layout.format == "text":
            lake.catalog.register_folder(f"{name}_files", layout)
            lake.catalog.register_view(
                name, build_records_query(lake.catalog.name_of(f"{name}_files"))
            )
        else:
            lake.catalog.register_folder(name, layout)
    return {name: layout.partition_column for name, layout in layouts_by_table.items()}


def build_lake_from_archive(lake: Lake, archive: Archive) -> None:
    """Build silver and gold from an archive and register all four tables, using its raw rows as bronze."""
    append_feeds(
        lake,
        archive.table("sensor_readings"),
        archive.table("gas_snapshots"),
        "archive",
    )
    raw_path = StoragePath(lake.spark, archive.data_dir) / "sensor_readings.parquet"

    def register_inputs() -> None:
        lake.catalog.register_folder(
            BRONZE_TABLE, TableLayout(raw_path.qualified(), "parquet", BRONZE_SENSOR)
        )
        lake.catalog.register_table("silver_sensor", lake.silver_sensor)
        lake.catalog.register_table("silver_gas", lake.silver_gas)

    run_concurrently(lake.spark, partial(build_gold, lake), register_inputs)


def _describe(
    df: DataFrame, table_name: str, partition_column: str | None
) -> DataFrame:
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        column = col(quote_identifier(field.name))
        column_stats.append(
            struct(
                lit(field.name.lower()).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.name == partition_column).alias("is_partition"),
                count("*").alias("table_rows"),
                (
                    count_if(column != "")
                    if field.dataType == STRING
                    else count(column)
                ).alias("filled_rows"),
            )
        )
    # Wrap the column in a struct so that the distinct count includes the null partition.
    partition_count = (
        count_distinct(struct(partition_column)) if partition_column else lit(0)
    )
    stats_df = df.agg(
        array(*column_stats).alias("columns"),
        partition_count.cast("long").alias("partitions"),
    )
    return stats_df.select(
        lit(table_name).alias("table_name"), inline("columns"), "partitions"
    )


def describe_tables(lake: Lake, crawled_tables: dict[str, str | None]) -> DataFrame:
    """Profile each crawled table in one scan, returning a row per column with its type and non-empty count."""
    profiles = [
        _describe(lake.catalog.table(name), name, column)
        for name, column in crawled_tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, profiles)
        if profiles
        else lake.spark.createDataFrame([], _DESCRIPTION_SCHEMA)
    )
