"""Tests for event encoding and decoding. All payloads, including malformed ones, are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from clicktide import schemas
from clicktide.functions.codec import decode_payloads, encode_event
from clicktide.operators.decoding import (
    decode_records,
    rejected_records,
    select_valid_events,
)
from tests.support import T0, Event, archive, create_df, rows

VALID_PAYLOADS = {
    Event("u", 5, "click", "p", "e").payload(): ("u", "e", "click", "p", 5),
    Event("a:b}", 5, "", "{x}", ",").payload(): ("a:b}", ",", "", "{x}", 5),
    '{"pageId": "a\\tb\\u00e9", "userId": 70, "timestamp": 0}': (
        "70",
        None,
        None,
        "a\tbé",
        0,
    ),
    '{"userId":""}': ("", None, None, None, 0),
    ' \n{ "timestamp" : -7 ,\t"userId" : "u" } and more': ("u", None, None, None, -7),
    '{"userId":1.50,"eventId":1E3,"eventType":true,"pageId":-0}': (
        "1.50",
        "1E3",
        "true",
        "-0",
        0,
    ),
    '{"userId":"a","userId":"b","timestamp":null}': ("b", None, None, None, 0),
    '{"userId":{"a":1},"userId":"b"}': ("b", None, None, None, 0),
    r'{"user\u0049d":"\u00e9\n\"\\\ud83d\ude00"}': (
        'é\n"\\\U0001f600',
        None,
        None,
        None,
        0,
    ),
    r'{"userId":"{\"a\":1}","pageId":"[1,2]"}': ('{"a":1}', None, None, "[1,2]", 0),
    '{"userId":"s","eventId":"null","timestamp":"007"}': ("s", "null", None, None, 7),
    '{"userId":"u","timestamp":5.9}': ("u", None, None, None, 5),
    '{"userId":"u","timestamp":-5.9}': ("u", None, None, None, -5),
    '{"userId":"u","timestamp":1.25e2}': ("u", None, None, None, 125),
    '{"userId":"u","timestamp":9223372036854775807.9}': (
        "u",
        None,
        None,
        None,
        2**63 - 1,
    ),
}

REJECTED_PAYLOADS = {
    None: "not_object",
    "": "not_object",
    "null": "not_object",
    '"text"': "not_object",
    '[{"userId":"u"}]': "not_object",
    '{"userId":"u"': "not_object",
    '{"userId":"u",}': "not_object",
    "{'userId':'u'}": "not_object",
    '{"userId":"raw\ttab"}': "not_object",
    '{"userId":007}': "not_object",
    '{"userId":"u","timestamp":NaN}': "not_object",
    '{"userId":"u","extra":null}': "unknown_field",
    '{"USERID":"u"}': "unknown_field",
    '{"userId":[1],"extra":1}': "unknown_field",
    '{"userId":{"a":1}}': "bad_value",
    '{"pageId":[]}': "bad_value",
    '{"userId":"u","timestamp":true}': "bad_value",
    '{"userId":"u","timestamp":""}': "bad_value",
    '{"userId":"u","timestamp":"5.9"}': "bad_value",
    '{"userId":"u","timestamp":" 5"}': "bad_value",
    '{"userId":"u","timestamp":9223372036854775808}': "bad_value",
    '{"userId":"u","timestamp":1e400}': "bad_value",
    "{}": "no_user",
    '{"userId":"u","userId":null}': "no_user",
}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def reference_decode(payload: str) -> tuple | str:
    """Decode with Python's JSON parser and return the event fields or the rejection reason."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=reject_constant,
    )
    try:
        message, _ = decoder.raw_decode(payload.lstrip(" \t\r\n"))
    except ValueError:
        return "not_object"
    if not isinstance(message, dict):
        return "not_object"
    field_names = ("userId", "eventId", "eventType", "pageId", "timestamp")
    if message.keys() - field_names:
        return "unknown_field"
    *text_fields, timestamp = map(message.get, field_names)
    if any(isinstance(value, dict | list) for value in message.values()):
        return "bad_value"
    if not (
        timestamp is None
        or isinstance(timestamp, RawJsonNumber)
        or re.fullmatch("[+-]?[0-9]+", str(timestamp))
    ):
        return "bad_value"
    if not -(2**63) - 1 < Decimal(timestamp or 0) < 2**63:
        return "bad_value"
    text_fields = [
        json.dumps(text) if isinstance(text, bool) else text for text in text_fields
    ]
    # An unpaired surrogate cannot be encoded as UTF-8 and is replaced with a question mark.
    text_fields = [
        text and text.encode(errors="replace").decode() for text in text_fields
    ]
    return (
        "no_user"
        if text_fields[0] is None
        else (*text_fields, int(Decimal(timestamp or 0)))
    )


def make_topic_records(spark, payloads):
    return create_df(
        spark,
        schemas.TOPIC_SCHEMA,
        [(seq, 0, None, text, T0) for seq, text in enumerate(payloads)],
    )


def decode_with_spark(spark, payloads) -> dict:
    decoded_rows = decode_payloads(make_topic_records(spark, payloads)).collect()
    return {
        row.payload: row.reason or tuple(row[field] for field in schemas.EVENT_FIELDS)
        for row in decoded_rows
    }


def test_decodes_valid_edge_case_payloads(spark):
    assert decode_with_spark(spark, VALID_PAYLOADS) == VALID_PAYLOADS


def test_rejects_invalid_payloads_with_first_matching_reason(spark):
    assert decode_with_spark(spark, REJECTED_PAYLOADS) == REJECTED_PAYLOADS


def test_decoding_fuzzed_payloads_matches_reference(spark):
    rng, payloads = random.Random(0), set()
    seed_payloads = [
        payload for payload in (*VALID_PAYLOADS, *REJECTED_PAYLOADS) if payload
    ]
    while len(payloads) < 20_000:
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            replacement = rng.choice(["", *'{}[]",:\\ \n0159.eE-+su'])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 2) :]
        payloads.add(text)

    actual = decode_with_spark(spark, payloads)
    assert {
        text: actual[text]
        for text in payloads
        if actual[text] != reference_decode(text)
    } == {}


def test_every_record_is_either_valid_or_rejected(spark):
    decoded = decode_records(
        make_topic_records(spark, [*VALID_PAYLOADS, *REJECTED_PAYLOADS])
    )

    assert rows(select_valid_events(decoded), "arrival_seq") == [
        (seq,) for seq in range(len(VALID_PAYLOADS))
    ]
    assert (
        dict(rows(rejected_records(decoded), "payload", "reason")) == REJECTED_PAYLOADS
    )


def test_strict_decoding_error_identifies_malformed_record(spark):
    decoded = decode_records(
        make_topic_records(spark, ['{"userId":"u"}', "{oops"]), strict=True
    )

    with pytest.raises(PySparkException, match=r"arrival_seq 1 of partition 0: \{oops"):
        select_valid_events(decoded).select("user_id").collect()


def test_strict_decoding_skips_record_without_user_id(spark):
    decoded = decode_records(
        make_topic_records(spark, ["{}", '{"userId":"u"}']), strict=True
    )

    assert rows(select_valid_events(decoded), "user_id") == [("u",)]


def test_encoding_writes_nulls_and_uses_minimal_escaping(spark):
    event = Event(None, -3, 'q"\\/', "\b\t\n\f\r\x1b\x7fé\U0001f600", "")

    assert rows(archive(spark, [event]).select(encode_event())) == [
        (
            '{"userId":null,"eventId":"","eventType":"q\\"\\\\/",'
            '"pageId":"\\b\\t\\n\\f\\r\\u001B\x7fé\U0001f600","timestamp":-3}',
        )
    ]


def test_round_trip_preserves_very_long_values(spark):
    events = [Event("u", 1, page="p" * 300_000), Event("v", 2, page='\\"\n' * 100_000)]
    payloads = archive(spark, events).select(encode_event().alias("payload"))

    actual = rows(decode_payloads(payloads), *schemas.EVENT_FIELDS)
    assert actual == [event.fields() for event in events]
