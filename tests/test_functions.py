"""Test column functions against known values and the standard library."""

import sys
from datetime import date
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pennant.functions.colours import DivergingScale
from pennant.functions.names import parse_name_date, snapshot_name, trailing_date
from pennant.functions.parsing import decimal_number, parse_json_object
from pennant.functions.uris import SVG_PREFIX, data_uri, logo_url


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def expected_uri(text: str) -> str:
    return SVG_PREFIX + quote(" ".join(text.split()), safe=" =:/;,()")


def test_parse_name_date_requires_exact_prefix_and_valid_date(spark):
    expected = {
        "day_20260612": date(2026, 6, 12),
        "day_20240229": date(2024, 2, 29),
        "day_20260229": None,
        "day_00000101": None,
        "day_2026061": None,
        "day_202606120": None,
        "day_20260612\n": None,
        "day_copy_20260612": None,
        "dayx20260612": None,
        "DAY_20260612": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda name: parse_name_date(name, "day_"), expected
        )
        == expected
    )


def test_trailing_date_ignores_prefix(spark):
    expected = {
        "a_copy_20260612": date(2026, 6, 12),
        "a_20260612_old": None,
        "a_": None,
    }
    assert evaluate_column_function(spark, trailing_date, expected) == expected


def test_snapshot_name_and_logo_url_formats(spark):
    day = date(2026, 1, 2)
    assert evaluate_column_function(
        spark, lambda value: snapshot_name(value, "day_"), [day], "date"
    ) == {day: "day_20260102"}
    expected = {"light": "base/light/Ab_l.svg", "dark": "base/dark/Ab_d.svg"}
    assert (
        evaluate_column_function(
            spark, lambda variant: logo_url(lit("base"), lit("Ab"), variant), expected
        )
        == expected
    )


def test_data_uri_matches_stdlib_encoding_for_every_code_point(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "a".join(characters[start : start + 50_000])
        for start in range(0, len(characters), 50_000)
    ]
    encoded = evaluate_column_function(spark, data_uri, texts)
    assert all(encoded[text] == expected_uri(text) for text in texts)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(" \t\x1f+*%~27EA=é", max_size=12), min_size=200, max_size=200))
def test_data_uri_treats_percent_escapes_as_literal_text(spark, texts):
    assert evaluate_column_function(spark, data_uri, texts) == {
        text: expected_uri(text) for text in texts
    }


def test_decimal_number_parses_only_decimal_strings(spark):
    valid = {"6": 6.0, ".617": 0.617, "6.": 6.0, "-2": -2.0, "1.0E21": 1e21}
    invalid = [
        "",
        "-",
        ".",
        "3-2",
        "61%",
        "6d",
        "NaN",
        "Infinity",
        "0x10",
        "1,000",
        "6\n",
        None,
    ]
    assert evaluate_column_function(
        spark, decimal_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic inputs, most of them deliberately malformed.
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"a": "text"}',
        '{"a": [1]}',
        '{"a": 1, "a": 2}',
        '{"b": {"misfit": 1}}',
    ]
    not_objects = [None, "", " ", "null", "1", '"a"', '""', "[]", "[{}]"]
    bad_syntax = ["{", "{'a': 1}", "{a: 1}", '{"a": 1,}']
    bad_values = ['{"a": NaN}', '{"a": tru}', '{"b": 01}', '{"b": "\n"}']
    trailing = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]}",
        "{},",
        '{}],"x":[1',
        '{}],"complete":true} <html>',
    ]
    trailing += ['{}],"items":[{},{}', '{},{"_seal":"1"}]}', '{}],"misfit":null,"x":[1']
    valid += ['{"a": [], "b": 1, "b": 2}', '{"_seal": {}}']
    invalid = not_objects + bad_syntax + bad_values + trailing
    parseable = evaluate_column_function(
        spark,
        lambda text: parse_json_object(text, "a: int").isNotNull(),
        valid + invalid,
    )
    assert parseable == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_colour_scale_interpolates_between_stops_and_rounds_half_up(spark):
    expected = {
        None: "#118DFF",
        0.2: "#118DFF",
        0.499: "#118DFF",
        0.4995: "#094780",
        0.5: "#000000",
        0.6: "#6B2328",
        0.7: "#D64550",
    }
    scale = DivergingScale()
    assert (
        evaluate_column_function(
            spark, lambda value: scale.colour(value, lit(0.7)), expected, "double"
        )
        == expected
    )
    assert evaluate_column_function(
        spark, lambda value: scale.colour(value, value), [0.5], "double"
    ) == {0.5: "#000000"}
