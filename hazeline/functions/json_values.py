"""Strict parsing and field extraction for JSON from external services.

`from_json` is too permissive here: it coerces numbers to strings and cannot distinguish a
missing field from a null one. Variants preserve these distinctions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def parse_json_document(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one well-formed JSON value."""
    # Spark stops reading after the first value. Parse `[text, "checksum"]` and verify that the
    # checksum is the second element to rule out trailing content.
    checksum = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), checksum, lit('"]')))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == checksum
    # Use an array lookup because a conditional branch would parse `wrapped` a second time.
    return get(array(get_variant(wrapped, "$[0]")), when(is_single_value, 0))


def get_variant(document: Column, path: str) -> Column:
    """Return the variant at a case-sensitive path. A missing field is SQL null, but a JSON `null` is not."""
    return try_variant_get(document, path, "variant")


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object; false for null."""
    return value.try_cast("map<string, variant>").isNotNull()


def get_string(document: Column, path: str) -> Column:
    """Return the decoded JSON string at `path`, or null for any other type."""
    value = get_variant(document, path)
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def get_number(document: Column, path: str) -> Column:
    """Return the JSON number at `path`, or null for any other type."""
    value = get_variant(document, path)
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
