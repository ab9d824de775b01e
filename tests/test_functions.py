"""Tests for column expressions. The malformed JSON and timestamps are synthetic test data."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.functions.numbers import increase_by_rate, truncate_points
from rollbook.functions.payloads import is_json, json_value
from rollbook.functions.terms import is_term, term_from_timestamp
from rollbook.functions.text import folded, mentions, text_length
from rollbook.functions.times import (
    OPEN_END,
    parse_timestamp,
    resolve_run_time,
    timestamp_literal,
    format_timestamp,
    resolve_utc_time,
)
from rollbook.sources.inputs import create_dataframe


def assert_maps(spark, expression, expected, data_type="string"):
    """Assert that an expression over column ``x`` maps each key of ``expected`` to its value."""
    df = create_dataframe(spark, [(value,) for value in expected], f"x {data_type}")
    assert dict(df.select("x", expression).collect()) == expected


def test_folded_normalizes_only_case_and_trailing_spaces(spark):
    assert_maps(
        spark, folded("x"), {"ÁNA  ": "ána", " a": " a", "a\t": "a\t", None: None}
    )


def test_text_length_counts_code_points(spark):
    assert_maps(spark, text_length("x"), {"𠮷霧  ": 2, " a": 2, "": 0})


def test_mentions_treats_wildcards_as_literals(spark):
    assert_maps(
        spark, mentions("x", "D_TA"), {"metad_ta": True, "data": False, None: None}
    )


def test_term_validation_and_derivation_from_timestamp(spark):
    valid = dict.fromkeys(["24S1", "10S2", "24s1", "29S2  "], True)
    invalid = dict.fromkeys(
        ["2024S1", "30S1", "24S3", "85S20", " 24S1", "24S1\n", "２４S1"], False
    )
    assert_maps(spark, is_term("x"), valid | invalid | {None: None})
    boundary_cases = {datetime(2024, 6, 30, 23): "24S1", datetime(2024, 7, 1): "24S2"}
    assert_maps(spark, term_from_timestamp("x"), boundary_cases, "timestamp_ntz")


def test_scores_are_truncated_toward_zero(spark):
    expected = {Decimal("30.99"): 30, Decimal("-0.75"): 0, Decimal("-1.50"): -1}
    assert_maps(spark, truncate_points("x"), expected, "decimal(4,2)")


def test_increase_by_rate_is_exact_and_does_not_overflow(spark):
    expected = {0: 0, 1: 2, 100: 107, -10: -10, 32767: 35061, None: None}
    assert_maps(spark, increase_by_rate("x", Decimal("0.07")), expected, "smallint")


def test_timestamp_parsing_and_formatting_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Madrid"})
    valid = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-02-29 00:00:00.9999999": datetime(2024, 2, 29, 0, 0, 0, 999999),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-05-01",
        "2024-05-01 00:00:60",
        "2024-05-01T00:00:00",
    ]
    invalid += [
        "2024-05-01 00:00:00.12345678",
        "2024-05-01 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    assert_maps(spark, parse_timestamp("x"), valid | dict.fromkeys(invalid))
    assert_maps(
        spark,
        format_timestamp(timestamp_literal(OPEN_END)),
        {"": "9999-12-31 23:59:59.999999"},
    )
    dst_gap_case = {datetime(2024, 3, 31, 2, 30): "2024-03-31 02:30:00.000000"}
    assert_maps(spark, format_timestamp("x"), dst_gap_case, "timestamp_ntz")


def test_resolve_run_time_uses_argument_or_current_time():
    assert resolve_run_time(datetime(2024, 7, 1)) == datetime(2024, 7, 1)
    assert datetime.now() <= resolve_run_time() <= datetime.now()


def test_resolve_utc_time_converts_to_utc():
    assert resolve_utc_time(
        datetime.fromisoformat("2024-07-01T02:00+02:00")
    ) == datetime(2024, 7, 1)
    assert (
        datetime.now(UTC) <= resolve_utc_time().replace(tzinfo=UTC) <= datetime.now(UTC)
    )


def test_is_json_accepts_exactly_one_object_or_array(spark):
    valid = dict.fromkeys(
        ["{}", "[1]", ' \t{"a":[null]}\r\n', json.dumps(["é" * 50_000])], True
    )
    invalid = [
        "",
        "1",
        '"a"',
        "null",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "[1,]",
    ]
    invalid += ["{'a':1}", "[01]", "[NaN]", '["\t"]', "{}\f", "[" * 100_000]
    assert_maps(
        spark, is_json("x"), valid | dict.fromkeys(invalid, False) | {None: None}
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('[]{},:" 1', max_size=6), min_size=100, max_size=200))
def test_is_json_matches_python_parser(spark, fragments):
    def is_object_or_array(text):
        try:
            return isinstance(json.loads(text), list | dict)
        except ValueError:
            return False

    texts = [*fragments, *(f"[{fragment}]" for fragment in fragments)]
    assert_maps(spark, is_json("x"), {text: is_object_or_array(text) for text in texts})


def test_json_value_returns_only_scalars(spark):
    scalars = {
        '{"a":"\\u00f3"}': "ó",
        '{"a":7}': "7",
        '{"a":true}': "true",
        '{"a":"[1]"}': "[1]",
    }
    null_cases = [
        '{"a":[1]}',
        '{"a":{}}',
        '{"a":null}',
        '{"A":1}',
        '[{"a":1}]',
        '{"b":{"a":1}}',
    ]
    assert_maps(
        spark,
        json_value("x", "$.a"),
        scalars | {'{"a":""}': ""} | dict.fromkeys(null_cases),
    )


DEEPLY_NESTED_JSON = '[{"k":' * 20_000 + "[]" + "}]" * 20_000
LONG_NUMBER = "-" + "9" * 5_000
BEYOND_PARSER_LIMITS = [
    f'"z":{DEEPLY_NESTED_JSON}',
    f'"z":{LONG_NUMBER}',
    f'"{"z" * 100_000}":1',
    '"z":1,"z":2',
]


def test_is_json_handles_input_beyond_parser_limits(spark):
    valid = {f"{{{member}}}": True for member in BEYOND_PARSER_LIMITS} | {
        DEEPLY_NESTED_JSON: True
    }
    invalid = [
        DEEPLY_NESTED_JSON[:-1],
        DEEPLY_NESTED_JSON + "]",
        DEEPLY_NESTED_JSON[:-2] + "]}",
        f"{DEEPLY_NESTED_JSON},{DEEPLY_NESTED_JSON}",
    ]
    invalid.append(DEEPLY_NESTED_JSON.replace("[]", '[1,"k":2]'))
    assert_maps(spark, is_json("x"), valid | dict.fromkeys(invalid, False))


def test_is_json_fallback_matches_python_parser(spark):
    """A duplicate key makes Spark's parser reject every input, which forces the fallback."""
    rng = random.Random(1)
    valid = ['{"a":[1,{"b":{}},[]], "c":"]\\"{,:"}']
    valid += ['[[ ], {"a" :-1.5e+3,"b":null},true,"\\u00e9"]']
    expected = {}
    for _ in range(3_000):
        text = rng.choice(valid)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text))
            token = rng.choice([*'[]{},:" 0\\', "", '"k":'])
            text = text[:position] + token + text[position + rng.randrange(2) :]
        text = f'[{{"z":1,"z":2}},{text}]'
        try:
            expected[text] = bool(json.loads(text))
        except ValueError:
            expected[text] = False
    assert sum(expected.values()) > 100
    assert_maps(spark, is_json("x"), expected)


def test_json_value_handles_input_beyond_parser_limits_and_preserves_integer_literals(
    spark,
):
    cases = {
        '"\\n\\ud83d\\ude00[\\\\"': "\n😀[\\",
        LONG_NUMBER: LONG_NUMBER,
        "-0": "-0",
        '""': "",
    }
    cases |= {"false": "false", '"null"': "null", "null": None, '{"a":1}': None}
    expected = {
        f'{{"b":{{"a":2}},{member},"\\u0061" : {literal}}}': value
        for member in [*BEYOND_PARSER_LIMITS, '"z":"a"']
        for literal, value in cases.items()
    }
    assert_maps(
        spark,
        json_value("x", "$.a"),
        expected | {DEEPLY_NESTED_JSON: None, '{"a":0': None},
    )
    assert_maps(
        spark, json_value("x", "$.a.b"), {'{"c":{"b":1},"a":{"a":[],"b":-0}}': "-0"}
    )
