"""Tests for the JSON functions. The malformed documents are synthetic test data."""

from datetime import date
from decimal import Decimal

from mergewright.functions.json import (
    array_length,
    as_date,
    as_decimal,
    parse_json_strict,
    same_json,
    surely_same_json,
)
from tests.support import evaluate


def parse_variant_field(text):
    return parse_json_strict(text, "struct<v: variant>")["v"]


def test_as_decimal_preserves_precision_and_accepts_only_numbers_and_decimal_strings(
    spark,
):
    cases = {
        '{"v": 1234567890123456.12345678}': Decimal("1234567890123456.12345678"),
        '{"v": "-12.50"}': Decimal("-12.5"),
        '{"v": 0.000000005}': Decimal("0.00000001"),
        '{"v": 1.5e10}': Decimal("15000000000"),
        '{"v": 1, "v": 2}': Decimal(2),
        '{"other": {"a": 1, "a": 2}, "v": 3}': Decimal(3),
        **dict.fromkeys(
            [
                '{"v": "1e3"}',
                '{"v": " 1"}',
                '{"v": "1."}',
                '{"v": true}',
                '{"v": null}',
                '{"v": [1]}',
            ]
        ),
        **dict.fromkeys(
            ['{"V": 1}', '{"a": {"v": 1}}', '[{"v": 1}]', '{"v": 1e40}', "", None]
        ),
    }
    assert evaluate(
        spark,
        lambda text: as_decimal(parse_variant_field(text), "decimal(24,8)"),
        cases,
    ) == list(cases.values())


def test_malformed_json_yields_null_fields(spark):
    invalid = [
        '{"v": 1',
        '{"v": 1} x',
        '{"v": 1}}',
        '{"v": 1}, "z": 2',
        '{"v": 1,}',
        "{'v': 1}",
        '{"v": 1, "z": NaN}',
    ]
    assert evaluate(
        spark, lambda text: parse_variant_field(text).isNull(), invalid
    ) == [True] * len(invalid)


def test_as_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    texts = [
        '"2024-02-29"',
        '"2025-02-29"',
        '"2025-2-1"',
        '"2025-02-01T00:00:00"',
        '"2025"',
        '""',
        "20250201",
    ]
    actual = evaluate(
        spark,
        lambda text: as_date(parse_variant_field(text)),
        [f'{{"v": {text}}}' for text in texts],
    )
    assert actual == [date(2024, 2, 29)] + [None] * 6


def test_array_length_counts_elements_of_valid_arrays_only(spark):
    cases = {
        '[1, [2, 3], null, {"a": 1}]': 4,
        " [ ] ": 0,
        '{"a": [1]}': 0,
        '"[1]"': 0,
        "[1],[2]": 0,
        "[1,]": 0,
        "[1,2],null] x": 0,
        "[1,2], null ]": 0,
        "[1,null]": 2,
        None: 0,
    }
    assert evaluate(spark, array_length, cases) == list(cases.values())


def test_json_compares_by_value(spark):
    cases = {
        ('{"a":1,"b":{"c":[1,2]}}', '{"b": {"c": [1.0, 2e0]}, "a": 1}'): True,
        ('{"a":1,"a":2}', '{"a":2}'): True,
        ('"\\u00e9"', '"é"'): True,
        ("1e30", "1" + "0" * 30): True,
        ("{broken", "{broken"): True,
        (None, None): True,
        ('{"b":100.0,"a":-0.0}', '{"a": 0, "b": 100}'): True,
        ("[1] x", "[1]"): False,
        ("[1,2]", "[2,1]"): False,
        ("[1]", "[true]"): False,
        ("1", '"1"'): False,
        ("9007199254740993", "9007199254740992"): False,
        ('{"a":null}', "{}"): False,
        ("[NaN]", "[ NaN]"): False,
        ("null", None): False,
    }
    assert evaluate(spark, same_json, cases, "string;string") == list(cases.values())
    native_results = evaluate(spark, surely_same_json, cases, "string;string")
    assert all(
        actual in (None, expected)
        for actual, expected in zip(native_results, cases.values(), strict=True)
    )
    # Only invalid JSON, duplicate keys and text resembling an exponent fall back to Python.
    assert native_results.count(None) == 6
