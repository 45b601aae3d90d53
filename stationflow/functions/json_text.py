"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    when,
)

from stationflow.functions.columns import bind


def parse_json_strict(
    text: Column, value_type: str, single_quotes: bool = False
) -> Column:
    """Parse ``text`` as ``value_type``, returning null unless the entire text is one valid value of that type.

    On its own, ``from_json`` ignores trailing content and returns partial results for corrupt
    values. Wrapping the text in an envelope object makes both errors detectable.
    """
    envelope = from_json(
        concat(lit('{"items":['), text, lit('],"closed":true}')),
        f"items array<{value_type}>, closed boolean, damaged string",
        {
            "columnNameOfCorruptRecord": "damaged",
            "allowNonNumericNumbers": "false",
            "allowSingleQuotes": str(single_quotes).lower(),
        },
    )
    return bind(
        envelope,
        lambda obj: when(
            obj["closed"] & obj["damaged"].isNull() & (size(obj["items"]) == 1),
            obj["items"][0],
        ),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is one JSON object. Its fields are validated and discarded."""
    return parse_json_strict(text, "struct<unread: string>").isNotNull()


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a string. Only strings cast to binary, and casting is cheaper than schema inference."""
    return value.try_cast("binary").isNotNull()


def json_kind(value: Column) -> Column:
    """Classify a variant as string, object, array, boolean, number, empty (JSON null) or missing (SQL null)."""
    return (
        when(value.isNull(), "missing")
        .when(is_variant_null(value), "empty")
        .when(value.try_cast("struct<unread: string>").isNotNull(), "object")
        .when(is_json_string(value), "string")
        .when(schema_of_variant(value).startswith("ARRAY"), "array")
        .when(json_boolean(value).isNotNull(), "boolean")
        .otherwise("number")
    )


def json_number(value: Column) -> Column:
    """Cast a numeric variant to double. Return null for other types, including quoted numbers and booleans."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_boolean(value: Column) -> Column:
    """Cast a boolean variant to boolean. Return null for other types, including strings and numbers."""
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))
