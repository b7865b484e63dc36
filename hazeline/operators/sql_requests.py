"""Static validation of the ad-hoc SQL service's request log. No request is executed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from hazeline.functions.parsing import null_if_empty

# Maps each chat agent argument name to the equivalent column for direct callers.
_ARGUMENTS = {"database": "db_name", "table": "table_name", "query": "query_text"}

_WRITE_KEYWORDS = (
    "INSERT",
    "UPDATE",
    "DELETE",
    "MERGE",
    "DROP",
    "ALTER",
    "CREATE",
    "TRUNCATE",
)
_UNCLOSED_DELIMITER = r"""/\*|['"`]"""
# The last alternative captures an unclosed delimiter and consumes the rest of the input.
_COMMENT_OR_QUOTED = (
    rf"""(?s)--[^\n]*+|/\*.*?\*/|'[^']*+'|"[^"]*+"|`[^`]*+`|({_UNCLOSED_DELIMITER}).*"""
)


def _argument(name: str) -> Column:
    matching_params = F.filter("params", lambda param: param["name"] == name)
    value = when(col("action_group").isNull(), col(_ARGUMENTS[name])).otherwise(
        try_element_at(matching_params, lit(-1))["value"]
    )
    return null_if_empty(btrim(value, lit(" \t\r\n")))


def is_read_only(statement: Column) -> Column:
    """Check whether a statement is a single query with no write keywords outside comments and quotes."""
    stripped_sql = regexp_replace(statement, _COMMENT_OR_QUOTED, " $1")
    forbidden_pattern = (
        rf"{_UNCLOSED_DELIMITER}|;\s*+\S|(?<!\w)(?:{'|'.join(_WRITE_KEYWORDS)})(?!\w)"
    )
    return stripped_sql.rlike(
        rf"(?is)^(?=\W*+(?:SELECT|WITH)(?!\w))(?!.*?(?:{forbidden_pattern}))"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a status: `accepted`, `refused`, or `missing_<name>` for the first missing argument."""
    missing_status = coalesce(
        *(when(col(name).isNull(), f"missing_{name}") for name in _ARGUMENTS)
    )
    query_status = when(is_read_only(col("statement")), "accepted").otherwise("refused")
    return (
        requests.select(
            "request_id", *(_argument(name).alias(name) for name in _ARGUMENTS)
        )
        .withColumn(
            "statement",
            when(missing_status.isNull(), replace("query", lit("{table}"), "table")),
        )
        .select(
            "request_id",
            coalesce(missing_status, query_status).alias("status"),
            "statement",
        )
        .distinct()
    )
