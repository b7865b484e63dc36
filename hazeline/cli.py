"""Run air-quality data lake jobs, or a predefined query on an archive."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.summary import newest_aqi, newest_gas
from hazeline.plans.adhoc import RequestRefusedError, serve_request
from hazeline.plans.compaction import compact
from hazeline.plans.crawl import crawl
from hazeline.plans.fetch import fetch_feeds
from hazeline.plans.lake import Lake
from hazeline.plans.refresh import refresh_lake
from hazeline.plans.repair import repair_lake
from hazeline.plans.reporting import publish_daily_reports
from hazeline.plans.retention import expire_silver
from hazeline.queries.registry import all_queries
from hazeline.session import start_session
from hazeline.sources.gas_service import live_service, build_polls
from hazeline.sources.objects import FolderStore
from hazeline.sources.tables import NULL_PARTITION

PREVIEW_ROWS = 20


def _preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=40)


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.database, args.uniform_headers)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hourly: copy new sensor files into bronze and poll the gas service."""
    polls = build_polls(spark.read.parquet(args.sites), datetime.now(UTC))
    source = FolderStore(spark, args.source)
    _preview(
        fetch_feeds(
            _open_lake(spark, args),
            source,
            args.source_prefix,
            polls,
            live_service(args.gas_url),
            args.day,
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Every eight hours: load new bronze files into silver and bring gold up to date."""
    print("Rebuilt dates:", ", ".join(refresh_lake(_open_lake(spark, args))) or "none")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """At midnight: summarise the last 24 hours and publish a report for each location."""
    lake = _open_lake(spark, args)
    tips = spark.read.parquet(args.tips)
    summaries = lake.folder("summaries")
    reports = lake.folder("reports")
    _preview(
        publish_daily_reports(lake.gold.read(), tips, summaries, reports, args.as_of)
    )


def _latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest AQI and gas concentrations."""
    lake = _open_lake(spark, args)
    for table, get_latest in ((lake.gold, newest_aqi), (lake.silver_gas, newest_gas)):
        dates = [
            partition for partition in table.partitions() if partition != NULL_PARTITION
        ]
        _preview(get_latest(table.read(dates[-1:] or None)))


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Nightly: discover the lake's tables and register them for SQL."""
    print("Registered tables:", ", ".join(crawl(_open_lake(spark, args))) or "none")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Periodically: compact small files in both silver tables."""
    lake = _open_lake(spark, args)
    for table in (lake.silver_sensor, lake.silver_gas):
        print(f"Compacted in {table.path}:", ", ".join(compact(table)) or "nothing")


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Periodically: reconcile the lake with sensor files modified or deleted at the source."""
    source = FolderStore(spark, args.source)
    dates = repair_lake(
        _open_lake(spark, args), source, args.source_prefix, args.allow_empty_source
    )
    print("Repaired dates:", ", ".join(dates) or "none")


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Periodically: drop expired date partitions from silver and freeze their gold data."""
    print(
        "Expired dates:",
        ", ".join(expire_silver(_open_lake(spark, args), args.keep_from)) or "none",
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one read-only SQL query on the lake and save its result as CSV."""
    lake = _open_lake(spark, args)
    if not lake.catalog.exists():
        crawl(lake)
    try:
        results_folder = lake.folder("results")
        result = serve_request(
            spark,
            lake.database,
            args.table,
            args.query,
            results_folder,
            args.day,
            args.time_limit,
        )
    except RequestRefusedError as request_error:
        raise SystemExit(f"Refused: {request_error}") from request_error
    except TimeoutError as timeout_error:
        raise SystemExit(str(timeout_error)) from timeout_error
    _preview(result.rows)
    print(
        f"{result.row_count} rows of {', '.join(result.columns)} are in {result.path}"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on an archive folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _preview(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, requires_lake: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="the lake's root folder"
            )
            subparser.add_argument(
                "--database",
                default=Lake.database,
                help="the database that names its tables",
            )
            subparser.add_argument(
                "--uniform-headers",
                action="store_true",
                help="all sensor files have one header",
            )
        return subparser.add_argument

    add_argument = add_command("fetch", _fetch)
    add_argument(
        "--source", required=True, help="the root of the sensor operator's store"
    )
    add_argument(
        "--source-prefix",
        default="",
        help="the prefix under which that store has its day folders",
    )
    add_argument(
        "--day",
        type=date.fromisoformat,
        help="import only this day's folder, as 2025-01-31",
    )
    add_argument(
        "--sites",
        required=True,
        help="a Parquet table of site_id, site_latitude and site_longitude",
    )
    add_argument("--gas-url", required=True, help="the endpoint of the gas service")

    add_command("refresh", _refresh)

    add_argument = add_command("report", _report)
    add_argument(
        "--tips",
        required=True,
        help="a Parquet table of tip_id, aqi_health_category and tip",
    )
    add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the end of the 24 hours, in UTC; now by default",
    )

    add_command("latest", _latest)
    add_command("crawl", _crawl)
    add_command("compact", _compact)

    add_argument = add_command("repair", _repair)
    add_argument(
        "--source", required=True, help="the root of the sensor operator's store"
    )
    add_argument(
        "--source-prefix",
        default="",
        help="the prefix under which that store has its day folders",
    )
    add_argument(
        "--allow-empty-source",
        action="store_true",
        help="withdraw every file if that store has none",
    )

    add_argument = add_command("expire", _expire)
    add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the first date that stays open",
    )

    add_argument = add_command("sql", _sql)
    add_argument("query", help="the query, in which {table} and {date} are filled in")
    add_argument("--table", default="gold_aqi", help="what {table} stands for")
    add_argument("--day", type=date.fromisoformat, help="what {date} stands for")
    add_argument(
        "--time-limit",
        type=float,
        help="the seconds after which the query is cancelled",
    )

    add_argument = add_command("query", _query, requires_lake=False)
    add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_argument("--data", required=True, help="the archive folder")
    add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without it, a preview is printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(start_session(), args)
