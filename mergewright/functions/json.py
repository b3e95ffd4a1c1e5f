"""Parse and compare JSON stored in string columns."""

import json
from collections.abc import Iterable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    inline_outer,
    json_array_length,
    lit,
    regexp_extract_all,
    size,
    to_json,
    transform,
    try_parse_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_OR_DECIMAL_TEXT = (
    r'\A"?((?<!")-?[0-9][-+.0-9eE]*\z|-?[0-9]+(?:\.[0-9]+)?(?="\z))'
)
# Exponents, very long numbers and escaped surrogates, which a variant may not represent exactly.
_INEXACT_IN_VARIANT = r"[0-9][eE]|[0-9]{19}|\\u[dD]"
_DATE_TEXT = r'\A"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"\z'


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one valid JSON value of that type.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a null sentinel, which is the second element only if nothing follows the value. Text that
    could inject that sentinel itself must also parse as a single-element array without it.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    text = when(~text.rlike(r"null\s*+\]") | is_single_value, text)
    parsed = from_json(
        concat(lit("["), text, lit(",null]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the array to a lambda variable so it is parsed once but can be referenced several times.
    return transform(
        array(parsed), lambda pair: when((size(pair) == 2) & pair[1].isNull(), pair[0])
    )[0]


def members(text: Column, names: Iterable[str]) -> Column:
    """Extract each named top-level member as a variant column, null if missing. Use inside ``select``.

    A generator expression ensures each document is parsed once, even if downstream filters use the members.
    """
    fields = ", ".join(f"`{name}` variant" for name in names)
    return inline_outer(array(parse_json_strict(text, f"struct<{fields}>")))


def as_decimal(member: Column, data_type: str) -> Column:
    """Cast a JSON number or a decimal string such as ``"-12.50"`` to `data_type`; otherwise return null."""
    matches = regexp_extract_all(to_json(member), lit(_NUMBER_OR_DECIMAL_TEXT), 1)
    return get(matches, 0).try_cast(data_type)


def as_date(member: Column) -> Column:
    """Cast a valid ``"YYYY-MM-DD"`` member to a date; otherwise return null."""
    return get(regexp_extract_all(to_json(member), lit(_DATE_TEXT), 1), 0).try_cast(
        "date"
    )


def array_length(text: Column) -> Column:
    """Return the number of top-level elements if `text` is a JSON array, otherwise 0."""
    return coalesce(array_size(parse_json_strict(text, "array<string>")), lit(0))


def surely_same_json(left: Column, right: Column) -> Column:
    """Return the result of `same_json` where native Spark functions can determine it, otherwise null."""

    def canonicalize(text: Column) -> Column:
        is_variant_safe = (
            ~text.rlike(_INEXACT_IN_VARIANT)
            & parse_json_strict(text, "string").isNotNull()
        )
        return when(is_variant_safe, to_json(try_parse_json(text)))

    text_equal = when(left.eqNullSafe(right), True).when(
        left.isNull() | right.isNull(), False
    )
    return text_equal.otherwise(canonicalize(left) == canonicalize(right))


def same_json(left: Column, right: Column) -> Column:
    """Return true if two strings are equal, are both null, or encode the same JSON value.

    Key order, whitespace and number formatting are ignored, and duplicate keys use the last value. This runs
    a Python UDF, so use it only on rows where `surely_same_json` returns null.
    """

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_number(literal: str) -> tuple[Decimal]:
        # Wrap in a tuple so that 1 does not compare equal to true.
        return (Decimal(literal),)

    @arrow_udf("boolean")
    def json_equals_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=reject_constant,
        ).decode

        def json_equals(left_text: str | None, right_text: str | None) -> bool:
            try:
                return left_text is not None and decode(left_text) == decode(right_text)
            except (ValueError, ArithmeticError, RecursionError):
                return False

        return pa.array(
            map(json_equals, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.bool_(),
        )

    text_differs = left != right
    return left.eqNullSafe(right) | json_equals_udf(
        when(text_differs, left), when(text_differs, right)
    )
