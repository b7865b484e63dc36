"""Report generation using a caller-supplied text model.

A model is any callable that maps a request to a response, both as decoded JSON. A request has `system`,
`messages` and `inferenceConfig`. A response has its generated text at `output.message.content[0].text`.
"""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hazeline.functions.aqi import WARNING_THRESHOLD
from hazeline.operators.report import (
    HEADING_BREAK,
    HEADINGS,
    MEAN_COLUMNS,
    SECTION_BREAK,
)
from hazeline.parallel import task_count

MAX_CONCURRENT_CALLS = 8

Message = dict[str, Any]
TextModel = Callable[[Message], Message]

# Sampling settings that keep reports short and grounded in the data.
INFERENCE_CONFIG = {"maxTokens": 2000, "temperature": 0.2, "topP": 0.9}

SYSTEM_PROMPT = f"""\
You write the daily air-quality report for the residents of one location.
You are given a JSON array of summaries: the location, the period, the dominant pollutant and mean indices.
occurrence_count says how often that pollutant was dominant. A difference is the location's mean minus the network's.
In the summary, name the dominant pollutant and say how the location compares with the network.
Answer in Markdown with these sections and nothing else: {", ".join(HEADINGS)}.
Put two line breaks after each heading and three between sections.
If a mean index is above {WARNING_THRESHOLD}, warn in bold, naming the location and those pollutants.
Otherwise say that the air is optimal. Suit the advice on preparation, symptoms and exposure to the level.
Use only the figures that you were given. Write no placeholders and no code blocks."""

_DATA_MARKER = "Write the report for this data: "


def build_request(payload: str) -> Message:
    """Build the model request for one location's report."""
    return {
        "system": [{"text": SYSTEM_PROMPT}],
        "messages": [{"role": "user", "content": [{"text": _DATA_MARKER + payload}]}],
        "inferenceConfig": INFERENCE_CONFIG,
    }


def offline_model(request: Message) -> Message:
    """Render the request's latest summary in the required report format. Used as a stub model for dry runs."""
    summary = json.loads(
        request["messages"][0]["content"][0]["text"].removeprefix(_DATA_MARKER)
    )[-1]
    location = summary["location_name"]
    elevated_pollutants = ", ".join(
        label
        for label, column in MEAN_COLUMNS.items()
        if float(summary[column]) > WARNING_THRESHOLD
    )
    means = ", ".join(
        f"{label} {summary[column]}" for label, column in MEAN_COLUMNS.items()
    )
    count_suffix = (
        f" ({summary['occurrence_count']} times)"
        if "occurrence_count" in summary
        else ""
    )
    network_comparison = f"The AQI differs by {summary['aqi_difference']} from the network's {summary['network_avg_aqi']}."
    section_bodies = (
        f"From {summary['start_date']} to {summary['end_date']} (UTC).",
        (
            f"**Warning for {location}: elevated {elevated_pollutants}.**"
            if elevated_pollutants
            else "Air quality is optimal."
        ),
        f"The dominant pollutant at {location} was {summary['dominant_pollutant']}{count_suffix}. Means: {means}. {network_comparison}",
        (
            "Sensitive people should limit exertion outdoors."
            if elevated_pollutants
            else "No precautions are needed."
        ),
    )
    text = SECTION_BREAK.join(
        heading + HEADING_BREAK + body
        for heading, body in zip(HEADINGS, section_bodies, strict=True)
    )
    return {"output": {"message": {"role": "assistant", "content": [{"text": text}]}}}


def invoke_model(
    payloads_df: DataFrame,
    model: TextModel,
    max_concurrency: int = MAX_CONCURRENT_CALLS,
) -> DataFrame:
    """Send each location's `payload` to the model, up to `max_concurrency` at a time, and return the response as `body`.

    A call that raises produces a null `body` and an `error`, so one failing location cannot make Spark
    retry the calls for the others. Every action on the result calls the model again, so materialize it first.
    Calls are I/O-bound, so tasks use multiple threads when `max_concurrency` exceeds the number of tasks.
    """
    num_tasks = min(max_concurrency, task_count(payloads_df.sparkSession))

    def try_invoke(payload: str) -> tuple[str | None, str | None]:
        try:
            return json.dumps(model(build_request(payload))), None
        except Exception as error:
            return None, repr(error)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_threads = len(
            range(TaskContext.get().partitionId(), max_concurrency, num_tasks)
        )
        for batch in batches:
            with ThreadPoolExecutor(num_threads) as pool:
                results = list(pool.map(try_invoke, batch["payload"].to_pylist()))
            bodies = pa.array([body for body, _ in results], pa.string())
            errors = pa.array([error for _, error in results], pa.string())
            yield pa.record_batch(
                {
                    "location_name": batch["location_name"],
                    "body": bodies,
                    "error": errors,
                }
            )

    requests_df = payloads_df.select("location_name", "payload").repartition(
        num_tasks, "location_name"
    )
    return requests_df.mapInArrow(
        process_partition, "location_name string, body string, error string"
    )
