"""Read-only SQL on the lake, for analysts and for a chat agent that generates its own queries.

Requests cannot modify the lake. This is not a sandbox: they can read anything the session can access.
"""

import re
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions.rendering import format_value
from hazeline.scratch import materialize_with_metrics
from hazeline.sources.catalog import quote_identifier
from hazeline.sources.exports import CSV_DIALECT, publish_folder
from hazeline.sources.paths import StoragePath

TIME_LIMIT_SECONDS = 60.0

# Matches the nodes of an analysed plan that let a query execute arbitrary code.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(?:ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)
_DATABASE_LOCK = threading.Lock()
_POLL_SECONDS = 0.1


class RequestRefusedError(ValueError):
    """Raised before execution when a request is incomplete or is not a single read-only query."""


class UnresolvedQueryError(RequestRefusedError):
    """Raised when a syntactically valid query references an unknown table, column or function."""


@dataclass(frozen=True)
class Request:
    """A query, the values of its `{table}` and `{date}` placeholders, and its timeout in seconds."""

    table: str
    query: str
    day: date | None = None
    time_limit: float = TIME_LIMIT_SECONDS


@dataclass(frozen=True)
class QueryResult:
    """The result of a request, with all values formatted as strings, and the `path` of its CSV files."""

    columns: list[str]
    row_count: int
    path: str
    rows: DataFrame


@dataclass(frozen=True)
class Response:
    """The outcome of a request: status 200 with an `answer`, or a failure status with an `error`.

    The failure status is 400 for a refused request, 504 for a timeout, and 500 for any other error.
    """

    status: int
    answer: QueryResult | None = None
    error: str | None = None


def _require_argument(name: str, value: str | None) -> str:
    if not (value and value.strip()):
        raise RequestRefusedError(f"The {name} must not be blank.")
    return value.strip()


@contextmanager
def _use_database(spark: SparkSession, database: str) -> Iterator[None]:
    with _DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(quote_identifier(database))
        try:
            yield
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


def run_sql(
    spark: SparkSession, database: str, table: str, query: str, day: date | None = None
) -> DataFrame:
    """Substitute `{table}` and `{date}` in a query, validate it and return its lazily evaluated result."""
    database = _require_argument("database", database)
    table = _require_argument("table", table)
    statement = _require_argument("query", query)
    if day:
        statement = statement.replace("{date}", day.isoformat())
    statement = statement.replace(
        "{table}",
        table if re.fullmatch(r"\w+", table, re.ASCII) else quote_identifier(table),
    )
    with _use_database(spark, database):
        # DESCRIBE QUERY accepts exactly one query, so commands, inserts and multiple statements fail to parse.
        try:
            spark.sql(f"DESCRIBE QUERY {statement}")
        except ParseException as error:
            raise RequestRefusedError(
                "Only a single, well-formed read query is allowed."
            ) from error
        except AnalysisException as error:
            raise UnresolvedQueryError(
                f"The query does not fit the lake: {error.getMessage()}"
            ) from error
        result_df = spark.sql(statement)
    # Avoid `explain`: it runs the optimiser, which would evaluate functions on constant rows before this check.
    if _EXTERNAL_CODE_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise RequestRefusedError("A query must not run scripts or Java methods.")
    return result_df


def stringify_result(df: DataFrame) -> DataFrame:
    """Format all values as strings, preserving nulls, column order and column names, including duplicates."""
    positional_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    string_columns = (
        format_value(col(field.name), field.dataType) for field in positional_df.schema
    )
    return positional_df.select(*string_columns).toDF(*df.columns)


def _deduplicate_column_names(columns: list[str]) -> list[str]:
    """Append underscores to duplicate column names, which joins can produce but the CSV writer rejects."""
    unique_names: list[str] = []
    for name in columns:
        while name.lower() in map(str.lower, unique_names):
            name += "_"
        unique_names.append(name)
    return unique_names


@contextmanager
def _time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """On timeout, cancel the block's Spark jobs, wait for them to stop, and raise `TimeoutError`."""
    sc = spark.sparkContext
    tag = f"request-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly: a query can run several jobs, and the timeout may occur between two of them.
        while not finished.wait(_POLL_SECONDS if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    def has_running_jobs() -> bool:
        tracker = sc.statusTracker()
        jobs = filter(
            None,
            map(tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)),
        )
        return any(job.status == "RUNNING" for job in jobs)

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)
        if timed_out.is_set():
            while has_running_jobs():
                time.sleep(_POLL_SECONDS)
                sc.cancelJobsWithTag(tag)
            raise TimeoutError(
                f"The request took longer than {seconds:g} seconds and was cancelled."
            )


def serve_request(
    spark: SparkSession,
    database: str,
    table: str,
    query: str,
    results_path: str,
    day: date | None = None,
    time_limit: float | None = None,
) -> QueryResult:
    """Execute a request once and write its full result as CSV to a new folder under `results_path`.

    A query that exceeds `time_limit` seconds is cancelled and raises `TimeoutError` without publishing a result.
    """
    with _time_limit(spark, time_limit):
        result_df = stringify_result(run_sql(spark, database, table, query, day))
        materialized = materialize_with_metrics(
            result_df.toDF(*_deduplicate_column_names(result_df.columns)), "answer"
        )
    # A null in a single-column result would be written as an empty line, which CSV readers skip.
    export_df = (
        materialized.rows.fillna("")
        if len(result_df.columns) == 1
        else materialized.rows
    )
    folder_name = uuid.uuid4().hex
    publish_folder(
        StoragePath(spark, results_path),
        folder_name,
        export_df.write.options(**CSV_DIALECT).csv,
    )
    return QueryResult(
        result_df.columns,
        materialized.count,
        f"{results_path}/{folder_name}",
        materialized.rows,
    )


def serve_requests(
    spark: SparkSession, database: str, requests: Iterable[Request], results_path: str
) -> Iterator[Response]:
    """Serve requests sequentially, yielding a response for each. A failure does not affect later requests."""
    for request in requests:
        arguments = (
            request.table,
            request.query,
            results_path,
            request.day,
            request.time_limit,
        )
        try:
            response = Response(200, serve_request(spark, database, *arguments))
        except TimeoutError as error:
            response = Response(504, error=str(error))
        except (UnresolvedQueryError, PySparkException, Py4JJavaError) as error:
            response = Response(
                500, error=str(error).strip().partition("\n")[0] or repr(error)
            )
        except RequestRefusedError as error:
            response = Response(400, error=str(error))
        yield response
