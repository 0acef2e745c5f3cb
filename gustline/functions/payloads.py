"""Parse message payloads. Each reading is a single UTF-8 JSON object."""

import json
import re
import uuid
from collections.abc import Sequence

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

from gustline.signals import WIRE_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_PLAIN_VALUE = "[0123456789 .:-]*"
# Matches when every colon is followed by a quote or, as in a time of day, preceded by a digit.
_ONLY_STRINGS = r'\A(?>[^:]*:(?:"|(?<=\d:)))*+[^:]*\z'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Arrays and objects keep their raw text up to this depth. Deeper values are stored as compact JSON.
_MAX_NESTING_DEPTH = 24
# Randomly generated per process so that producers cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex


def payload_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def split_plain_payload(payload: Column, fields: Sequence[str] = WIRE_FIELDS) -> Column:
    """Split a plain payload on quotes for ``extract_plain_fields``; return null for any other payload.

    A plain payload is the publisher's format for a valid reading: an optional ``turbine_id``, then ``fields`` in order,
    with no padding or escapes. This fast path covers nearly all payloads at a third of the cost of JSON parsing.
    """
    id_pattern, *field_patterns = (
        f'{re.escape(json.dumps(name, ensure_ascii=False))}:"{_PLAIN_VALUE}"'
        for name in ("turbine_id", *fields)
    )
    text = payload.cast("string")
    return F.when(
        text.rlike(rf"\A\{{(?:{id_pattern},)?{','.join(field_patterns)}\}}\z"),
        F.split(text, '"'),
    )


def extract_plain_fields(parts: Column, fields: Sequence[str] = WIRE_FIELDS) -> Column:
    """Extract the fields of a split plain payload into a struct, locating each by counting quotes from the end."""

    def extract_value(index: int) -> Column:
        quotes_after = sum(
            4 + later_field.count('"') for later_field in fields[index + 1 :]
        )
        return F.element_at(parts, -2 - quotes_after)

    return F.struct(
        *(extract_value(index).alias(field) for index, field in enumerate(fields))
    )


def parse_fields(payload: Column, fields: Sequence[str] = WIRE_FIELDS) -> Column:
    """Parse the named fields as strings. Pass the result to ``unwrap_fields``."""
    schema = StructType([StructField(field, StringType()) for field in fields])
    return _parse_with_sentinel(
        payload_text(_quote_bare_numbers(payload.cast("string"), fields)),
        schema,
        fields[0],
    )


def unwrap_fields(
    parsed: Column, payload: Column, fields: Sequence[str] = WIRE_FIELDS
) -> Column:
    """Return the parsed fields as a struct, or null if the payload was not exactly one JSON object."""
    values = (
        _extract_raw_value(F.get(parsed, 0)[field], payload, field).alias(field)
        for field in fields
    )
    return F.when(_is_single_object(parsed, fields[0]), F.struct(*values))


def parse_members(payload: Column) -> Column:
    """Parse all top-level members as strings. Pass the result to ``unwrap_members``."""
    return _parse_with_sentinel(
        payload_text(payload), MapType(StringType(), StringType()), "end"
    )


def unwrap_members(parsed: Column) -> Column:
    """Return the parsed members as a map, or null if the payload was not exactly one JSON object."""
    return F.when(_is_single_object(parsed, "end"), F.get(parsed, 0))


def _parse_with_sentinel(text: Column, schema: DataType, sentinel_key: str) -> Column:
    """Parse ``[<text>,<sentinel>]`` to detect content after the first value, which ``from_json`` would ignore."""
    suffix = F.lit(f",{json.dumps({sentinel_key: _END_SENTINEL})}]")
    return F.from_json(
        F.concat(F.lit("["), text, suffix), ArrayType(schema), _STRICT_JSON_OPTIONS
    )


def _is_single_object(parsed: Column, sentinel_key: str) -> Column:
    return (
        (F.size(parsed) == 2)
        & F.get(parsed, 0).isNotNull()
        & (F.get(parsed, 1)[sentinel_key] == _END_SENTINEL)
    )


def _extract_raw_value(value: Column, payload: Column, field: str) -> Column:
    """Extract the rare array or object value verbatim from a valid payload, since ``from_json`` reserializes it."""
    content = r"(?:" + _JSON_STRING + r'|[^"\[\]{}]++'
    nested = (
        rf"[\[{{]{content}|" * _MAX_NESTING_DEPTH
        + r"(?!)"
        + r")*+[\]}]" * _MAX_NESTING_DEPTH
    )
    key_pattern = "".join(map(_json_char_pattern, field))
    object_pattern = (
        rf'\A\s*+\{{(?:"{key_pattern}"\s*+:\s*+({nested}|)|{content})|{nested})*+\}}'
    )
    raw_value = F.nullif(
        F.regexp_extract(payload_text(payload), object_pattern, 1), F.lit("")
    )
    is_nested = value.startswith("[") | value.startswith("{")
    return F.coalesce(F.when(is_nested, raw_value), value)


def _quote_bare_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Quote bare numbers to preserve their raw text; ``from_json`` would normalize ``1e2`` to ``100.0``."""
    key_pattern = "|".join("".join(map(_json_char_pattern, field)) for field in fields)
    number_lookahead = r'(?=[^"]*+"\s*+:\s*+[-\d])'
    pattern = (
        rf'([{{,]\s*+"{number_lookahead}(?:{key_pattern})"\s*+:\s*+)({_JSON_NUMBER})'
    )
    # The regex replacement costs more than parsing, so skip it for payloads with only string values.
    return F.when(text.rlike(_ONLY_STRINGS), text).otherwise(
        F.regexp_replace(payload_text(text), pattern, '$1"$2"')
    )


def _json_char_pattern(character: str) -> str:
    literal = r"\\?/" if character == "/" else re.escape(character)
    return rf"(?:{literal}|\\u(?i:{ord(character):04x}))"
