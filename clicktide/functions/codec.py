"""Encode and decode event payloads, serialized as one JSON object per event.

    {"userId":"102","eventId":"7","eventType":"click","pageId":"home","timestamp":1742169857279}

A payload is well-formed if it starts with a strict JSON object that has only these fields, no
nested values and a valid timestamp. Trailing text is ignored, and duplicate keys resolve to the
last value.

Each payload is decoded by the cheapest of three paths that parses it correctly:

- *Canonical* payloads, formatted exactly as above, are split on quotes.
- *Simple* payloads, with known fields of the expected types in any layout, use ``from_json``.
- For all other payloads, ``from_json`` alone is too lenient: it reformats numbers and cannot
  distinguish a string from a nested value once both are read as text. Every scalar is therefore
  quoted before parsing, and the original strings are prefixed with a marker.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event column -> JSON field name, in serialization order.
TEXT_FIELDS = {
    "user_id": "userId",
    "event_id": "eventId",
    "event_type": "eventType",
    "page_id": "pageId",
}
TIME_FIELD = "timestamp"
MESSAGE_FIELDS = {**TEXT_FIELDS, "event_time_ms": TIME_FIELD}
MESSAGE_SCHEMA = (
    "userId string, eventId string, eventType string, pageId string, timestamp bigint"
)

# Rejection reasons in order of precedence. Only the first match is reported.
NOT_OBJECT = "not_object"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
NO_USER = "no_user"
MALFORMED_REASONS = (NOT_OBJECT, UNKNOWN_FIELD, BAD_VALUE)
REJECT_REASONS = (*MALFORMED_REASONS, NO_USER)

_SPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_SHORT_INTEGER = "(?:0|[1-9][0-9]{0,17})"

_CANONICAL_MEMBERS = "".join(
    f'"{name}":"{_UNESCAPED}*",' for name in TEXT_FIELDS.values()
)
_CANONICAL_PAYLOAD = rf'\A\{{{_CANONICAL_MEMBERS}"{TIME_FIELD}":{_SHORT_INTEGER}\}}\z'

_SIMPLE_MEMBER = (
    f"{_SPACE}(?:"
    f'"(?:{"|".join(TEXT_FIELDS.values())})"{_SPACE}:{_SPACE}"(?:{_UNESCAPED}++|{_ESCAPE})*+"|'
    f'"(?:{"|".join(MESSAGE_FIELDS.values())})"{_SPACE}:{_SPACE}(?:{_SHORT_INTEGER}|null)'
    f"){_SPACE}"
)
_SIMPLE_PAYLOAD = rf"\A{_SPACE}\{{{_SIMPLE_MEMBER}(?:,{_SIMPLE_MEMBER})*+\}}"

_OBJECT_START = rf'\A{_SPACE}\{{{_SPACE}["}}]'
# An unterminated string matches to the end of the input, so its contents are never read as numbers.
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"?'
_BARE_SCALAR = (
    r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)"
)
_END_OF_VALUE = rf"(?={_SPACE}[,}}\]])"
_NUMBER_PARTS = r"\A(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)"
_STRING_MARKER = "s"
_PARSED_COLUMN = "_parsed"
_CORRUPT_RECORD_COLUMN = "unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode_event() -> Column:
    """Serialize a row's five event fields to a JSON payload, including null fields."""
    fields = [F.col(column).alias(name) for column, name in MESSAGE_FIELDS.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_payloads(
    records: DataFrame, ignore_unknown_fields: bool = False
) -> DataFrame:
    """Parse ``payload`` and add the five event columns and a nullable rejection ``reason``."""
    parsed = records.select("*", _parse_non_canonical_payload(ignore_unknown_fields))
    return parsed.select("*", *_event_columns()).drop(_PARSED_COLUMN)


@cache
def _parse_non_canonical_payload(ignore_unknown_fields: bool) -> Column:
    """Build a generator that emits one row per payload: the parsed event, or null if canonical.

    The generator blocks predicate pushdown, so downstream filters do not make Spark re-parse the
    payload. Each parse result is likewise wrapped in a single-element array to evaluate it once.
    """

    def evaluate_once(parsed: Column, to_event: Callable[[Column], Column]) -> Column:
        return F.transform(F.array(parsed), to_event)

    payload = F.col("payload")
    simple_event = evaluate_once(
        F.from_json(payload, MESSAGE_SCHEMA), _event_from_message
    )
    fallback_event = evaluate_once(
        _extract_json_tokens(payload),
        lambda tokens: _event_from_tokens(payload, tokens, ignore_unknown_fields),
    )
    return F.explode_outer(
        F.when(payload.rlike(_CANONICAL_PAYLOAD), None)
        .when(payload.rlike(_SIMPLE_PAYLOAD), simple_event)
        .otherwise(fallback_event)
    ).alias(_PARSED_COLUMN)


@cache
def _event_columns() -> tuple[Column, ...]:
    """Build the event columns, extracting canonical fields separately to allow column pruning."""

    def split_part(delimiter: str, position: int) -> Column:
        return F.substring_index(
            F.substring_index("payload", delimiter, position), delimiter, -1
        )

    canonical_fields = {
        column: split_part('"', 4 * position)
        for position, column in enumerate(TEXT_FIELDS, start=1)
    }
    canonical_fields["event_time_ms"] = F.substring_index(
        split_part(":", -1), "}", 1
    ).try_cast("bigint")
    parsed = F.col(_PARSED_COLUMN)
    fields = [
        F.when(parsed.isNull(), value).otherwise(parsed[column]).alias(column)
        for column, value in canonical_fields.items()
    ]
    return (*fields, parsed["reason"].alias("reason"))


def _event_from_message(message: Column) -> Column:
    return F.struct(
        *[message[name].alias(column) for column, name in TEXT_FIELDS.items()],
        F.coalesce(message[TIME_FIELD], F.lit(0)).alias("event_time_ms"),
        F.when(message[TEXT_FIELDS["user_id"]].isNull(), NO_USER).alias("reason"),
    )


def _extract_json_tokens(payload: Column) -> Column:
    """Extract the known fields as a struct of raw tokens, prefixing strings with the marker.

    Returns null without parsing if the payload is clearly not a JSON object, because the parser is
    slowest on malformed input.
    """
    marked_json = F.regexp_replace(payload, _STRING, f'"{_STRING_MARKER}$1"')
    quoted_json = F.regexp_replace(
        marked_json, f"{_STRING}|{_BARE_SCALAR}{_END_OF_VALUE}", '"$1$2"'
    )
    field_names = [
        *(_STRING_MARKER + name for name in MESSAGE_FIELDS.values()),
        _CORRUPT_RECORD_COLUMN,
    ]
    tokens = F.from_json(
        quoted_json,
        ", ".join(f"{name} string" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )
    return F.when(payload.rlike(_OBJECT_START) & payload.contains("}"), tokens)


def _event_from_tokens(
    payload: Column, tokens: Column, ignore_unknown_fields: bool
) -> Column:
    text_tokens = {
        column: tokens[_STRING_MARKER + name] for column, name in TEXT_FIELDS.items()
    }
    time_ms = _parse_time_ms(tokens[_STRING_MARKER + TIME_FIELD])

    is_object = tokens.isNotNull() & tokens[_CORRUPT_RECORD_COLUMN].isNull()
    known_fields = F.lit(list(MESSAGE_FIELDS.values()))
    has_unknown_field = (
        F.size(F.array_except(F.json_object_keys(payload), known_fields)) > 0
    )
    has_bad_value = time_ms.isNull()
    for token in text_tokens.values():
        has_bad_value |= token.startswith("{") | token.startswith("[")

    reason = (
        F.when(~is_object, NOT_OBJECT)
        .when(F.lit(not ignore_unknown_fields) & has_unknown_field, UNKNOWN_FIELD)
        .when(has_bad_value, BAD_VALUE)
        .when(text_tokens["user_id"].isNull(), NO_USER)
    )
    return F.struct(
        *[
            _strip_string_marker(token).alias(column)
            for column, token in text_tokens.items()
        ],
        time_ms.alias("event_time_ms"),
        reason.alias("reason"),
    )


def _strip_string_marker(token: Column) -> Column:
    return F.when(
        token.startswith(_STRING_MARKER), F.substr(token, F.lit(2))
    ).otherwise(token)


def _parse_time_ms(token: Column) -> Column:
    """Parse a timestamp token, returning 0 if it is missing or null, and null if it is invalid."""
    is_integer = token.rlike(rf"\A{_STRING_MARKER}?[+-]?[0-9]++\z")
    return (
        F.when(token.isNull(), F.lit(0).cast("bigint"))
        .when(is_integer, _strip_string_marker(token).try_cast("bigint"))
        .when(token.rlike(r"\A-?[0-9]"), _truncate_to_long(token))
    )


def _truncate_to_long(number: Column) -> Column:
    """Truncate a JSON number to a long (null on overflow), using its digits to avoid rounding."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    num_integer_digits = F.length(digits) - F.length(fraction) + shift
    # Cap the width at 20 digits, which is already enough to overflow a long.
    width = F.greatest(F.least(num_integer_digits, F.lit(20.0)), F.lit(0.0)).cast("int")
    return F.concat(sign, F.lit("0"), F.rpad(digits, width, "0")).try_cast("bigint")
