"""Parse gas service responses into snapshots and poll failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from hazeline.functions.json_values import (
    is_object,
    get_number,
    parse_json_document,
    get_string,
    get_variant,
)
from hazeline.functions.keys import build_landing_key
from hazeline.functions.rendering import format_iso_timestamp
from hazeline.schemas import BRONZE_GAS, GASES

# Possible values of the `failure` column.
TIMEOUT = "timeout"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

# The status recorded for a failed poll, regardless of the actual HTTP status.
FAILED_STATUS = 500


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with the snapshot fields and `failure`, which is null for a successful poll.

    A poll succeeds with a 2xx status and one JSON object whose `current` is missing or an object.
    Missing and wrongly typed fields are null.
    """
    document = col("document")
    current = col("current")
    status = col("http_status")
    failure = (
        when(status.isNull(), TIMEOUT)
        .when(~status.between(200, 299), HTTP_ERROR)
        .when(
            ~is_object(document) | (current.isNotNull() & ~is_object(current)), BAD_BODY
        )
    )
    return (
        responses.withColumn("document", parse_json_document(col("body")))
        .withColumn("current", get_variant(document, "$.current"))
        .withColumns(
            {
                "failure": failure,
                "ingested_at": format_iso_timestamp(col("polled_at")),
                "latitude": get_number(document, "$.latitude"),
                "longitude": get_number(document, "$.longitude"),
                "time": get_string(current, "$.time"),
                **{gas: get_number(current, f"$.{gas}") for gas in GASES},
            }
        )
        .drop("body", "document", "current")
    )


def extract_snapshots(poll_results: DataFrame, prefix: str) -> DataFrame:
    """Return the snapshot of each successful poll from `flatten_responses`, with its `object_key` and `poll_id`."""
    key = build_landing_key(prefix, col("site_id"), col("polled_at"))
    return poll_results.filter(col("failure").isNull()).select(
        key.alias("object_key"), "poll_id", *BRONZE_GAS.names
    )


def get_latest_per_key(snapshots: DataFrame) -> DataFrame:
    """Return the most recently polled snapshot per `object_key`, breaking ties by highest `poll_id`."""
    # ISO timestamp strings sort chronologically.
    order_columns = ["ingested_at", "poll_id"]
    value_columns = [
        name for name in snapshots.columns if name not in ("object_key", *order_columns)
    ]
    return (
        snapshots.groupBy("object_key")
        .agg(F.max(struct(*order_columns, *value_columns)).alias("latest"))
        .select("object_key", "latest.*")
        .select(*snapshots.columns)
    )


def extract_failures(poll_results: DataFrame) -> DataFrame:
    """Return a log entry for each failed poll from `flatten_responses`."""
    return poll_results.filter(col("failure").isNotNull()).select(
        "poll_id",
        "site_id",
        "polled_at",
        lit(FAILED_STATUS).alias("status"),
        col("failure").alias("reason"),
        "http_status",
        to_date("polled_at").alias("date"),
    )
