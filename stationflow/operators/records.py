"""Parse stored responses into records and rejects.

A body is a collection (``features``), a single feature or a plain object. If its first element has
non-empty ``properties``, each element's ``properties`` is used as its record; otherwise the element
itself is used. Each response is parsed within its own row, so unpacking needs no shuffle.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    forall,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    lit,
    ltrim,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    zeroifnull,
    zip_with,
)

from stationflow.functions.columns import bind
from stationflow.functions.json_text import (
    is_json_object,
    is_json_string,
    parse_json_strict,
)
from stationflow.schemas import QUANTITIES

_FIELDS = "map<string, string>"
_NESTED_FIELDS = ["address", *(quantity.field for quantity in QUANTITIES)]

REJECT_COLUMNS = (
    "run_ts",
    "response_id",
    "pos",
    "cause",
    "request_key",
    "url",
    "status",
    "reason",
    "rejected_text",
)


def is_accepted() -> Column:
    """Check whether a response's status is exactly 200. Timeouts have a null status and are not accepted."""
    return col("status").eqNullSafe(200)


def filter_accepted_responses(responses: DataFrame) -> DataFrame:
    """Keep the responses with status 200."""
    return responses.filter(is_accepted())


def explode_features(responses: DataFrame) -> DataFrame:
    """Explode each accepted, well-formed body into rows with ``pos`` and the JSON string ``element``.

    Use this when fields outside ``properties``, such as the geometry, are needed.
    """
    body = col("body")
    elements = when(is_json_object(body), body_elements(body))
    return (
        filter_accepted_responses(responses)
        .select("*", posexplode(elements).alias("pos", "element"))
        .drop("body")
    )


def body_elements(body: Column) -> Column:
    """Return the elements of a JSON object body as JSON strings, or null if ``features`` is not an array."""
    texts = from_json(body, "features array<string>")["features"]
    variants = from_json(body, "features array<variant>")["features"]
    # Parsing as string preserves key order but strips quotes from string values; the variant restores them.
    elements = zip_with(
        texts,
        coalesce(variants, array()),
        lambda text, variant: when(is_json_string(variant), to_json(variant)).otherwise(
            text
        ),
    )
    return when(array_contains(json_object_keys(body), "features"), elements).otherwise(
        array(body)
    )


def unwrap_properties(elements: Column, as_json: bool = False) -> Column:
    """Parse one body's elements into an array of outcomes, each either a record or a reject."""

    def parse_properties(element: Column) -> Column:
        return from_json(element, f"properties {_FIELDS}")["properties"]

    def parse_element(element: Column, unwrapped: Column) -> Column:
        record_json = when(
            unwrapped, get_json_object(element, "$.properties")
        ).otherwise(element)
        reject = _reject_outcome("record", coalesce(element, lit("null")))
        return bind(
            when(unwrapped, parse_properties(element)).otherwise(
                from_json(element, _FIELDS)
            ),
            lambda fields: when(fields.isNull(), reject).otherwise(
                _record_outcome(
                    (
                        record_json
                        if as_json
                        else _quote_ambiguous_strings(fields, record_json)
                    ),
                    unwrapped,
                )
            ),
        )

    def parse_elements(items: Column) -> Column:
        first_has_properties = coalesce(
            size(parse_properties(get(items, 0))) > 0, lit(False)
        )
        return bind(
            first_has_properties,
            lambda unwrapped: transform(
                items, lambda item: parse_element(item, unwrapped)
            ),
        )

    return bind(elements, parse_elements)


def unpack_responses(responses: DataFrame, as_json: bool = False) -> DataFrame:
    """Return one row per record or reject, keeping all response columns except the body.

    A record has ``pos``, ``unwrapped`` and ``record``. By default, ``record`` maps field names to strings
    in document order, with nested values as JSON; with ``as_json`` it is a single JSON string. A reject
    has ``rejected_text`` and a ``cause``: ``status`` or ``body`` for an entire response (``pos`` is then
    -1), or ``record`` for an element that does not yield an object.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    exploded = responses.select(
        *passthrough_cols,
        posexplode(_build_outcomes_column(as_json)).alias("pos", "outcome"),
    )
    is_response_reject = col("outcome.cause").isin("status", "body")
    return exploded.select(
        *passthrough_cols,
        when(is_response_reject, -1).otherwise(col("pos")).alias("pos"),
        "outcome.*",
    )


def select_records(unpacked: DataFrame) -> DataFrame:
    """Select the valid records from unpacked responses."""
    return unpacked.filter(col("cause").isNull()).drop("cause", "rejected_text")


def select_rejects(unpacked: DataFrame) -> DataFrame:
    """Select the rejects from unpacked responses."""
    return unpacked.filter(col("cause").isNotNull()).select(*REJECT_COLUMNS)


def read_records(responses: DataFrame, as_json: bool = False) -> DataFrame:
    """Parse responses into records, discarding rejects."""
    return select_records(
        unpack_responses(filter_accepted_responses(responses), as_json)
    )


def record_count_column() -> Column:
    """Return an expression that counts the valid records in a response."""
    records = F.filter(
        _build_outcomes_column(False), lambda outcome: outcome["cause"].isNull()
    )
    return zeroifnull(array_size(records)).cast("bigint")


def parse_page_summary(body: Column) -> Column:
    """Return ``struct<features, next_url>`` for a JSON object body, parsing once if it has the expected schema."""

    def build_summary(features: Column, next_url: Column) -> Column:
        count = zeroifnull(array_size(features)).cast("bigint")
        return struct(count.alias("features"), next_url.alias("next_url"))

    pagination = "pagination: struct<next: string>"
    fast_path = bind(
        parse_json_strict(
            body, f"struct<features: array<struct<unread: string>>, {pagination}>"
        ),
        lambda page: when(
            page.isNotNull(),
            build_summary(page["features"], page["pagination"]["next"]),
        ),
    )
    fallback = build_summary(
        from_json(body, "features array<string>")["features"],
        from_json(body, f"struct<{pagination}>")["pagination"]["next"],
    )
    return coalesce(fast_path, when(is_json_object(body), fallback))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


@cache
def _build_outcomes_column(as_json: bool) -> Column:
    """Build the expression for all outcomes of a response. Cached because it takes hundreds of JVM calls."""
    body = col("body")
    fallback = when(
        is_json_object(body), unwrap_properties(body_elements(body), as_json)
    )
    outcomes = coalesce(
        _parse_regular_collection(body, as_json),
        fallback.otherwise(array(_reject_outcome("body", body))),
    )
    return when(is_accepted(), outcomes).otherwise(
        array(_reject_outcome("status", body))
    )


def _parse_regular_collection(body: Column, as_json: bool) -> Column:
    """Parse a collection into outcomes in a single pass, provided every feature has properties.

    This fast path covers nearly all data. Any other body yields null and falls back to the general parser.
    """
    record_type = "string" if as_json else _FIELDS
    collection = parse_json_strict(
        body, f"struct<features: array<struct<properties: {record_type}>>>"
    )
    outcomes = bind(
        collection["features"]["properties"],
        lambda records: when(
            forall(
                records,
                lambda record: record.startswith('{"') if as_json else size(record) > 0,
            ),
            transform(records, lambda record: _record_outcome(record, lit(True))),
        ),
    )
    # Once its quotes are stripped, a string that starts with a brace would be mistaken for an object.
    return when(~body.contains('"{') & ~body.contains('" {'), outcomes)


def _quote_ambiguous_strings(fields: Column, record_json: Column) -> Column:
    """Quote string values that look like nested cells so they are not parsed as objects downstream."""

    def quote_if_ambiguous(name: Column, text: Column) -> Column:
        variant = from_json(record_json, "map<string, variant>")[name]
        is_ambiguous = (
            name.isin(_NESTED_FIELDS)
            & ltrim(text).startswith("{")
            & is_json_string(variant)
        )
        return when(is_ambiguous, to_json(variant)).otherwise(text)

    return transform_values(fields, quote_if_ambiguous)


def _record_outcome(record: Column, unwrapped: Column) -> Column:
    return _outcome_struct(unwrapped, record, lit(None), lit(None))


def _reject_outcome(cause: str, rejected_text: Column) -> Column:
    return _outcome_struct(lit(None), lit(None), lit(cause), rejected_text)


def _outcome_struct(
    unwrapped: Column, record: Column, cause: Column, rejected_text: Column
) -> Column:
    return struct(
        unwrapped.alias("unwrapped"),
        record.alias("record"),
        cause.alias("cause"),
        rejected_text.alias("rejected_text"),
    )
