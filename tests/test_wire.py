"""Tests for decoding and encoding JSON lines. All malformed lines are synthetic test data."""

import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    collect_row_multiset,
    make_event,
    events,
    make_df,
    make_event_line,
    make_log_lines_df,
    collect_rows,
)
from tillstream.functions.clock import parse_utc_timestamp
from tillstream.operators.quality import profile_fields
from tillstream.operators.trends import decode_interactions
from tillstream.operators.wire import EVENT_FIELDS, decode_events, encode_events
from tillstream.sources.tables import read_table


def make_raw_lines_df(spark, lines):
    return make_df(spark, "text STRING, line STRING", [(text, text) for text in lines])


def test_decode_accepts_only_single_valid_json_object_per_line(spark):
    valid_lines = [
        "{}",
        ' \t{"a":[1,{"b":null}]} ',
        '{"_seal":"1"}',
        '{"a":"}]"}',
        '{"a":1e400}',
    ]
    invalid_lines = [
        *(
            "",
            " ",
            "null",
            "42",
            '"x"',
            "[]",
            "[{}]",
            "{",
            "{}}",
            "{} x",
            "{}{}",
            "{},{}",
            "{},",
        ),
        *(
            "{'a':1}",
            "{a:1}",
            '{"a":1,}',
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\\q"}',
            '{"a":"\t"}',
        ),
        *("{}]", '{},{"_seal":"0"}]', "{} // note"),
    ]
    decoded_df = decode_events(make_raw_lines_df(spark, valid_lines + invalid_lines))
    assert sorted(collect_rows(decoded_df, "text")) == sorted(
        (text,) for text in valid_lines
    )


@pytest.fixture(scope="module")
def damaged():
    rng = random.Random(4)
    valid_lines = [
        "{}",
        '{"product_id":"a"}',
        '{"category":{"x":[1,null]},"quantity":[1,"2"]}',
        make_event_line(),
    ]
    fuzzed_lines = set()
    for _ in range(20_000):
        text = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            noise = rng.choice(
                [*"\"\\{}[],: \t'0-.e", "", "\\u", "\\q", "\x01", "null", "é"]
            )
            text = text[:position] + noise + text[position + rng.choice([0, 0, 1, 3]) :]
        fuzzed_lines.add(text)
    return fuzzed_lines


def is_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_decode_matches_strict_json_parser_on_fuzzed_lines(spark, damaged):
    decoded_rows = collect_rows(
        decode_events(make_raw_lines_df(spark, damaged)), "text"
    )
    assert {text for (text,) in decoded_rows} == set(filter(is_object, damaged))


def test_field_profile_matches_strict_json_parser_on_fuzzed_lines(spark, damaged):
    json_type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    expected = Counter(
        (key, json_type_names.get(type(value), "number"))
        for text in filter(is_object, damaged)
        for key, value in json.loads(text).items()
    )
    profile_df = profile_fields(
        make_log_lines_df(spark, [(0, text) for text in damaged])
    )
    profile_rows = collect_rows(profile_df, "field", "json_type", "lines")
    assert {
        (field, json_type): count for field, json_type, count in profile_rows
    } == expected


def test_string_fields_use_last_matching_top_level_key(spark):
    expected = {
        '{"product_id":" A\\"b\\\\ "}': ' A"b\\ ',
        '{"product_id" : 70}': "70",
        '{"product_id":""}': "",
        '{"product_id":"a","product_id":"b"}': "b",
        '{"product_id":"a","product_id":null}': None,
        '{"Product_id":"a"}': None,
        '{"context":{"product_id":"a"}}': None,
    }
    assert (
        dict(
            collect_rows(
                decode_events(make_raw_lines_df(spark, expected)), "text", "product_id"
            )
        )
        == expected
    )


def test_numeric_fields_accept_quoted_numbers_and_are_null_if_invalid(spark):
    cases = {
        "3": (3, 3.0),
        '" 12.50 "': (12, 12.5),
        "-2.75": (-2, -2.75),
        "1e3": (1000, 1000.0),
        "9223372036854775807": (2**63 - 1, 2.0**63),
        "9223372036854775808": (None, 2.0**63),
        "1e19": (None, 1e19),
    }
    invalid_numbers = ['""', '"12,50"', '"two"', '"NaN"', '"1d"', '"0x10"']
    invalid_numbers += ["true", "[1]", "1e400", "null"]
    cases.update(dict.fromkeys(invalid_numbers, (None, None)))
    expected = {
        f'{{"quantity":{text},"unit_price":{text}}}': pair
        for text, pair in cases.items()
    }
    decoded_rows = collect_rows(
        decode_events(make_raw_lines_df(spark, expected)),
        "text",
        "quantity",
        "unit_price",
    )
    assert {
        text: (quantity, price) for text, quantity, price in decoded_rows
    } == expected


def test_strict_decoding_fails_only_on_unparseable_values(spark):
    tolerated_df = make_raw_lines_df(
        spark,
        [
            make_event_line(quantity=""),
            make_event_line("shipment_update", event_time="soon"),
            "junk",
        ],
    )
    assert len(collect_rows(decode_events(tolerated_df, strict=True))) == 2
    assert len(collect_rows(decode_interactions(tolerated_df, strict=True))) == 1
    with pytest.raises(PySparkException, match="unreadable quantity: two"):
        decode_events(
            make_raw_lines_df(spark, [make_event_line(quantity="two")]), strict=True
        ).collect()
    with pytest.raises(PySparkException, match="unreadable event_time: soon"):
        decode_interactions(
            make_raw_lines_df(spark, [make_event_line(event_time="soon")]), strict=True
        ).collect()


def test_parse_utc_timestamp_accepts_only_strict_iso_format(spark):
    expected = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000, tzinfo=UTC),
        "1969-12-31T23:59:59.999999999Z": datetime(
            1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC
        ),
    }
    invalid_timestamps = [
        *(
            "2025-02-29T00:00:00Z",
            "2025-01-01T24:00:00Z",
            "2025-01-01T00:00:60Z",
            "2025-01-01",
        ),
        *(
            "2025-01-01T00:00:00",
            "2025-01-01T00:00:00+00:00",
            "2025-01-01 00:00:00Z",
            "",
        ),
        *(
            "2025-01-01T00:00:00.Z",
            "2025-01-01T00:00:00.1234567890Z",
            "2025-01-01T00:00:00Z\n",
        ),
    ]
    expected.update(dict.fromkeys(invalid_timestamps))
    parsed_df = make_raw_lines_df(spark, expected).select(
        "text", parse_utc_timestamp("text").alias("instant")
    )
    assert dict(collect_rows(parsed_df)) == expected


def test_encoding_is_compact_with_explicit_nulls(spark):
    purchase = make_event(
        "purchase", 0.0509, product_id='é"🎁\n', quantity=2, unit_price=51.0
    )
    assert collect_rows(encode_events(events(spark, [purchase])), "line") == [
        (
            '{"event_id":"e","event_type":"purchase","event_time":"2025-03-10T12:00:00.050Z",'
            '"user_id":"u","session_id":"s","product_id":"é\\"🎁\\n","category":"c","quantity":2,'
            '"unit_price":51.0,"order_id":null,"shipping_status":null}',
        )
    ]


def test_encode_decode_round_trip(spark, data_dir):
    events_df = read_table(spark, f"{data_dir}/sf0.01", "shop_events")
    decoded_df = decode_events(encode_events(events_df))
    actual_df = decoded_df.withColumn("event_time", parse_utc_timestamp("event_time"))
    expected_df = events_df.selectExpr(
        "* EXCEPT (event_time)",
        "timestamp_millis(unix_millis(event_time)) AS event_time",
    )
    assert collect_row_multiset(actual_df, *EVENT_FIELDS) == collect_row_multiset(
        expected_df, *EVENT_FIELDS
    )
