"""Clients for the external service that reports current gas concentrations at given coordinates.

A service is any function that adds `http_status` and `body` to a DataFrame of polls. Both are null
if no response was received. A poll has `poll_id`, `site_id`, `site_latitude`, `site_longitude` and `polled_at`.
"""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit, xxhash64

from hazeline.functions.times import timestamp_literal
from hazeline.schemas import GASES

GasService = Callable[[DataFrame], DataFrame]
Fetch = Callable[[str], tuple[int, str]]

POLL_COLUMNS = ("poll_id", "site_id", "site_latitude", "site_longitude", "polled_at")
TIMEOUT_SECONDS = 30


def build_polls(sites_df: DataFrame, polled_at: datetime) -> DataFrame:
    """Build one poll per site at `polled_at`. `poll_id` is a deterministic hash of the site ID and timestamp."""
    polls_df = sites_df.withColumn("polled_at", timestamp_literal(polled_at))
    return polls_df.withColumn("poll_id", xxhash64("site_id", "polled_at")).select(
        *POLL_COLUMNS
    )


def recorded_service(responses: DataFrame) -> GasService:
    """Return a service that looks up each poll's logged response by `poll_id`."""
    return lambda polls_df: polls_df.join(
        responses.select("poll_id", "http_status", "body"), "poll_id", "left"
    )


def replayed_service(responses: DataFrame) -> DataFrame:
    """Act as a pass-through service for replaying a full log, where each row contains a poll and its response."""
    return responses.select(*POLL_COLUMNS, "http_status", "body")


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return the status code and body, including for HTTP error responses."""
    try:
        response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


def live_service(
    endpoint: str, fetch: Fetch = http_get, num_tasks: int = 8, calls_per_task: int = 4
) -> GasService:
    """Return a service that calls `endpoint` from executors, with concurrency up to `num_tasks * calls_per_task`."""

    def try_fetch(url: str) -> tuple[int | None, str | None]:
        try:
            return fetch(url)
        except (OSError, HTTPException):
            return None, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(try_fetch, batch["url"].to_pylist()))
                statuses = pa.array([status for status, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], pa.string())
                yield batch.drop_columns("url").append_column(
                    "http_status", statuses
                ).append_column("body", bodies)

    def fetch_responses(polls_df: DataFrame) -> DataFrame:
        url = format_string(
            "%s?latitude=%.6f&longitude=%.6f&current=%s",
            lit(endpoint),
            "site_latitude",
            "site_longitude",
            lit(",".join(GASES)),
        )
        requests_df = polls_df.repartition(num_tasks, "poll_id").withColumn("url", url)
        return requests_df.mapInArrow(
            fetch_partition, f"{polls_df.schema.toDDL()}, http_status int, body string"
        )

    return fetch_responses
