"""Strict, lossless JSON parsing built on `from_json`.

This module works around two limitations of `from_json`. First, it stops after the first value and ignores
trailing content. To detect this, the input is parsed as the first element of an array whose second element
must be a known sentinel. Second, a string schema cannot distinguish `1` from `"1"`, or null from a missing
key. Where that matters, `tag_scalars` first encodes each scalar as a type-tagged string.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that a producer cannot forge the sentinel to hide trailing content.
_END_SENTINEL = f"end_{secrets.token_hex(12)}"

_STRING_TAIL = r'(?:[^"\\]++|\\.)*+'
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_FRACTION_AND_EXPONENT = r"(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(r"^[ \t\r\n]*+\z")


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON value."""
    return _has_end_sentinel(
        _parse_with_sentinel(text, StringType(), _END_SENTINEL), lambda last: last
    )


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level `keys` into a struct of tagged values. Return null unless `text` is exactly one JSON object."""
    parsed = _parse_with_sentinel(
        tag_scalars(text),
        _build_string_schema([*(f"|{key}" for key in keys), "end"]),
        {"end": _END_SENTINEL},
    )
    return F.when(_has_end_sentinel(parsed, lambda last: last["end"]), F.get(parsed, 0))


def member_text(parsed_object: Column, key: str) -> Column:
    """Extract a field from a `parse_object` result.

    Return strings unquoted, null for null or missing fields, and JSON text for any other value.
    """
    value = parsed_object[f"|{key}"]
    return F.when(value.startswith("|"), untag_string(value)).when(
        value != "null|", _untag_other(value)
    )


def tag_scalars(text: Column) -> Column:
    """Tag scalars by type: the string `"a"` becomes `"|a"`, and a number or literal such as `1.50` becomes `"1.50|"`.

    Well-formed JSON stays well-formed and malformed JSON stays malformed.
    """
    literal_pattern = (
        rf"(?<![^\s,:\[])({_INTEGER}{_FRACTION_AND_EXPONENT}|true|false|null)(?!\s*+:)"
    )
    return F.regexp_replace(text, rf'"({_STRING_TAIL})"|{literal_pattern}', '"$2|$1"')


def tagged_elements(tagged_json: Column) -> Column:
    """Return the tagged elements of an array, or null unless the input is exactly one JSON array."""
    parsed = _parse_with_sentinel(tagged_json, ArrayType(StringType()), [_END_SENTINEL])
    return F.when(
        _has_end_sentinel(parsed, lambda last: F.get(last, 0)), F.get(parsed, 0)
    )


def tagged_members(tagged_json: Column) -> Column:
    """Return tagged (key, value) pairs, including duplicate keys, or null unless the input is one JSON object."""
    parsed = _parse_with_sentinel(
        tagged_json, MapType(StringType(), StringType()), {_END_SENTINEL: _END_SENTINEL}
    )
    return F.when(
        _has_end_sentinel(parsed, lambda last: last[_END_SENTINEL]),
        F.map_entries(F.get(parsed, 0)),
    )


def tagged_fields(tagged_object: Column, keys: Sequence[str]) -> Column:
    """Extract `keys` into a struct of tagged values. A field is null only if its key is missing."""
    return F.from_json(
        tagged_object, _build_string_schema([f"|{key}" for key in keys])
    ).cast(_build_string_schema(keys))


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == "|", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )


def untag_string(value: Column) -> Column:
    """Strip the tag prefix from a tagged string or key."""
    return F.substr(value, F.lit(2))


def untag(value: Column) -> Column:
    """Convert a tagged value back to JSON text, preserving the original number formatting."""
    return F.when(value.startswith("|"), quote(untag_string(value))).otherwise(
        _untag_other(value)
    )


def quote(text: Column) -> Column:
    """Encode `text` as a JSON string, or as JSON `null` if it is null."""
    return _strip_brackets(F.to_json(F.array(text)))


def encode_object(values: Mapping[str, Column]) -> Column:
    """Serialize typed values as a single-line JSON object, including null fields."""
    fields = [value.alias(key) for key, value in values.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def assemble_object(
    encoded_fields: Mapping[str, Column], extra_fields: Column | None = None
) -> Column:
    """Build a JSON object from JSON-encoded values and the entries of the string map `extra_fields`.

    Null columns in `encoded_fields` are omitted.
    """
    parts = [
        F.concat(F.lit(json.dumps(key) + ":"), value)
        for key, value in encoded_fields.items()
    ]
    if extra_fields is not None:
        parts.append(
            F.when(F.size(extra_fields) > 0, _strip_brackets(F.to_json(extra_fields)))
        )
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _untag_other(value: Column) -> Column:
    nested_json = F.regexp_replace(
        value, rf'(")\|({_STRING_TAIL}")|"([^"|]++)\|"', "$1$2$3"
    )
    return F.when(value.endswith("|"), F.substring_index(value, "|", 1)).otherwise(
        nested_json
    )


def _build_string_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


def _parse_with_sentinel(
    text: Column, element_type: DataType, sentinel: object
) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{json.dumps(sentinel)}]")),
        ArrayType(element_type),
        _STRICT_JSON_OPTIONS,
    )


def _has_end_sentinel(
    parsed: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    return get_sentinel(F.get(parsed, 1)).eqNullSafe(_END_SENTINEL) & (
        F.size(parsed) == 2
    )


def _strip_brackets(text: Column) -> Column:
    return F.substr(text, F.lit(2), F.length(text) - 2)
