"""Parse nested landing cells: addresses and quantities serialized as JSON or as Python dict literals.

A cell is well-formed if its entire text is a single such object. Tuples become lists, numeric and
keyword keys become strings, and lenient syntax such as ``21.`` or a trailing comma is accepted.

Only built-in column expressions are used, so all processing stays in the JVM. Cell parsing dominates
the cost of most jobs, so there are two fast paths: byte comparison for the common layouts and a regex
for other flat objects. Everything else falls back to the full parser. All paths give the same result.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    decode,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from stationflow.functions.columns import as_column, bind, empty_to_null
from stationflow.functions.json_text import json_number, parse_json_strict
from stationflow.schemas import ADDRESS_PARTS, QUALITY_FLAGS, Quantity

_NUMBER = r"-?+(?!0[0-9])[0-9]++(?:\.[0-9]++)?+"
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_IN_BRACES = r"(?s)\A\s*+\{.*\}\s*+\z"
_JSON_COMPATIBLE_TOKENS = r"""\A(?:"(?:[^"\\]++|\\["\\/bfnrtu])*+"|[^'"NTF]++)*+\z"""
_BARE_WORD_OR_REST = rf"""(?s)[A-Za-z]++|(?:{_QUOTED}|[^'"A-Za-z]++)++|."""
_PARENTHESIZED_TEXT_OR_REST = (
    rf"""(?s)\(\s*+(?:{_QUOTED})\s*+\)|{_QUOTED}|(?:[^'"(]++|\((?!\s*+['"]))++|."""
)
_LENIENT_SYNTAX_HINT = (
    r"""[(+]|(?<![0-9])\.|\.(?![0-9])|,\s*+[}\]]|[{,]\s*+[\w.-]++\s*+:"""
)
# Regex replacements that convert Python-only syntax to JSON, applied in order to text outside quotes.
_SYNTAX_REPLACEMENTS = (
    (r"(?<=[:,\[({\s])\(\s*+([\w.+-]++)\s*+\)", "$1 "),
    (r"([:,\[({]\s*+)\+\s*+(?=[0-9.])", "$1"),
    (r"(?<![0-9.])\.(?=[0-9])", "0."),
    (r"(?<=[0-9])\.(?![0-9])", ".0"),
    (r"([{,]\s*+)(-?[0-9][0-9.eE+-]*+|None|True|False)(?=\s*+:)", "$1'$2'"),
    (r"(\A|[^{\[(,\s])\s*+,\s*+(?=[}\])])", "$1"),
)
_ESCAPE_OR_REST = r"(?s)[^\\]++|\\U0000|\\U(?:000\p{XDigit}|0010)\p{XDigit}{4}|\\.?"
_LAST_PLAIN_VALUE = rf"""\A.*['"]value['"]: ?+({_NUMBER})?+"""
_KEYWORDS = {"None": "null", "True": "true", "False": "false"}
_SERIALIZERS = (repr, partial(json.dumps, separators=(",", ":")))


def parse_cell(cell: Column | str, value_type: str) -> Column:
    """Parse a cell as the Spark type ``value_type``, returning null if it is malformed."""
    cell = as_column(cell)
    normalized = when(
        cell.rlike(_LENIENT_SYNTAX_HINT), _normalize_syntax(cell)
    ).otherwise(cell)
    text = bind(
        normalized,
        lambda text: when(text.rlike(_JSON_COMPATIBLE_TOKENS), text).otherwise(
            _normalize_tokens(text)
        ),
    )
    return when(
        cell.rlike(_IN_BRACES), parse_json_strict(text, value_type, single_quotes=True)
    )


def cell_to_json(cell: Column | str) -> Column:
    """Convert a cell to equivalent strict JSON, or null if it is malformed. The conversion is idempotent."""
    cell = as_column(cell)
    double_quoted = replace(cell, lit("'"), lit('"'))
    return (
        when(cell.rlike(_flat_object_pattern("'")), double_quoted)
        .when(cell.rlike(_flat_object_pattern('"', *_KEYWORDS.values())), cell)
        .when(
            cell.rlike(_flat_object_pattern("'", "(?<= )None")),
            replace(double_quoted, lit(" None"), lit(" null")),
        )
        .otherwise(parse_cell(cell, "string"))
    )


def parse_address(cell: Column | str) -> Column:
    """Parse an address cell into a struct of street, locality, region and postal code, or null if malformed."""
    return parse_cell(
        cell, f"struct<{', '.join(f'{part}: string' for part in ADDRESS_PARTS)}>"
    )


def reading(cell: Column | str, quantity: Quantity) -> Column:
    """Extract ``value``, ignoring units. Return null if the cell is malformed or the value is not an unquoted number."""
    cell = as_column(cell)
    is_flat = cell.rlike(
        "|".join(
            [
                _flat_object_pattern("'", *_KEYWORDS),
                _flat_object_pattern('"', *_KEYWORDS.values()),
            ]
        )
    )
    return (
        _when_known_layout(cell, quantity, lambda value: value)
        .when(
            is_flat,
            empty_to_null(regexp_extract(cell, _LAST_PLAIN_VALUE, 1)).cast("double"),
        )
        .otherwise(_parse_any_quantity(cell)["value"])
    )


def parse_quantity(cell: Column | str, quantity: Quantity) -> Column:
    """Parse a quantity cell into ``struct<unitCode, value, qualityControl>``, or null if it is malformed."""
    cell = as_column(cell)
    unit = coalesce(*(when(cell.contains(unit), unit) for unit in quantity.units))
    flag = substring(cell.cast("binary"), -3, 1) if quantity.flagged else lit(None)

    def build_struct(value: Column) -> Column:
        return struct(
            unit.alias("unitCode"),
            value.alias("value"),
            flag.cast("string").alias("qualityControl"),
        )

    return _when_known_layout(cell, quantity, build_struct).otherwise(
        _parse_any_quantity(cell)
    )


def _parse_any_quantity(cell: Column) -> Column:
    return bind(
        parse_cell(
            cell, "struct<unitCode: string, value: variant, qualityControl: string>"
        ),
        lambda parsed: parsed.withField("value", json_number(parsed["value"])),
    )


def _when_known_layout(
    cell: Column, quantity: Quantity, build_result: Callable[[Column], Column]
) -> Column:
    """Start a ``when`` chain that returns ``build_result(value)`` for cells in one of the quantity's known layouts."""
    text = _extract_value_text(cell, quantity)
    is_null = text == when(cell.startswith("{'"), "None").otherwise("null")
    # Referencing the text twice in the first condition makes Spark evaluate it once for all branches.
    return when(
        text.rlike(rf"\A{_NUMBER}\z") | is_null,
        build_result(when(~is_null, text.cast("double"))),
    )


def _extract_value_text(cell: Column, quantity: Quantity) -> Column:
    """Extract the raw value text from a cell that starts with a known unit and ends with a known flag."""
    flag_fields = (
        [{"qualityControl": flag} for flag in QUALITY_FLAGS]
        if quantity.flagged
        else [{}]
    )
    cell_bytes = cell.cast("binary")
    size = octet_length(cell)
    candidates = []
    for serialize in _SERIALIZERS:
        suffixes = [
            serialize({"value": 0, **flag_field}).partition("0")[2]
            for flag_field in flag_fields
        ]
        has_known_suffix = reduce(or_, map(cell.endswith, suffixes))
        for unit in quantity.units:
            # Serialize a sample cell with 0 as a placeholder to find the text before and after the value.
            prefix = serialize({"unitCode": unit, "value": 0}).rpartition("0")[0]
            value_bytes = substring(
                cell_bytes, len(prefix) + 1, size - len(prefix + suffixes[0])
            )
            candidates.append(
                when(cell.startswith(prefix) & has_known_suffix, value_bytes)
            )
    return coalesce(*candidates).cast("string")


def _flat_object_pattern(quote: str, *keywords: str) -> str:
    """Build a regex for flat objects that can skip the full parser: their strings have no spaces, quotes or escapes."""
    value = "|".join([rf"{quote}[\w:.]*+{quote}", _NUMBER, *keywords])
    return rf"\A\{{(?:{quote}\w++{quote}: ?+(?:{value})(?:, ?+(?={quote})|\}}\z))++\z"


def _normalize_syntax(text: Column) -> Column:
    """Convert tuples, keys, numbers and commas to JSON syntax, leaving quoted strings unchanged."""

    def normalize(token: Column) -> Column:
        replaced = reduce(
            lambda acc, rule: regexp_replace(acc, *rule), _SYNTAX_REPLACEMENTS, token
        )
        is_quoted = token.contains("'") | token.contains('"')
        return when(is_quoted, btrim(token, lit("()"))).otherwise(
            translate(replaced, "()", "[]")
        )

    return array_join(
        transform(
            regexp_extract_all(text, lit(_PARENTHESIZED_TEXT_OR_REST), 0), normalize
        ),
        "",
    )


def _normalize_tokens(text: Column) -> Column:
    """Convert Python keywords and escape sequences to JSON, leaving quote characters unchanged."""
    for pattern, rewrite in (
        (_BARE_WORD_OR_REST, _keyword_to_json),
        (_ESCAPE_OR_REST, _escape_to_json),
    ):
        text = array_join(
            transform(regexp_extract_all(text, lit(pattern), 0), rewrite), ""
        )
    return text


def _keyword_to_json(token: Column) -> Column:
    # JSON keywords are invalid in a Python literal, so uppercase them to make the parser reject them.
    return (
        when(token == "None", "null")
        .when(token.isin("True", "False"), lower(token))
        .when(token.isin("null", "true", "false"), upper(token))
        .otherwise(token)
    )


def _escape_to_json(token: Column) -> Column:
    return (
        when(token == r"\x", r"\u00")
        .when(token == r"\U0000", r"\u")
        .when(token.startswith(r"\U00"), decode(unhex(token.substr(3, 8)), "UTF-32"))
        .otherwise(token)
    )
