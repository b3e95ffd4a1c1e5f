from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor, inf, nan

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from mergewright.functions.dates import micros_between, month_of
from mergewright.functions.keys import numeric_key
from mergewright.functions.numbers import rounded_ratio
from mergewright.functions.vectors import is_valid_vector, unit_vector
from mergewright.session import spark_settings
from tests.support import evaluate

MONEY = st.decimals(-(10**15), 10**15, places=2)


def test_numeric_key_accepts_only_ascii_digits_within_bigint_range(spark):
    assert evaluate(
        spark, numeric_key, ["7", "007", "0" * 30 + "7", str(2**63 - 1)]
    ) == [7, 7, 7, 2**63 - 1]
    malformed = [None, "", "x7", "-3", "+3", " 3", "3\n", "3.0", "٣", str(2**63)]
    assert evaluate(spark, numeric_key, malformed) == [None] * len(malformed)


@given(pairs=st.lists(st.tuples(MONEY, MONEY), min_size=50, max_size=100))
@example(
    pairs=[
        (Decimal(1), Decimal(20000)),
        (Decimal(-1), Decimal(20000)),
        (Decimal(1), Decimal(-20000)),
    ]
)
@example(pairs=[(Decimal("9999999999.99"), Decimal("200000000000000"))])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    def reference_ratio(numerator, denominator):
        if not denominator:
            return None
        ratio = Fraction(numerator) / Fraction(denominator)
        return Fraction(floor(abs(ratio) * 10**4 + Fraction(1, 2)), 10**4) * (
            -1 if ratio < 0 else 1
        )

    actual = evaluate(
        spark,
        lambda a, b: rounded_ratio(a, b, 25, 4),
        pairs,
        "decimal(25,2);decimal(25,2)",
    )
    assert actual == [reference_ratio(*pair) for pair in pairs]


def test_date_functions_ignore_session_time_zone_dst_gap(spark):
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        interval = (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 30, 0, 1))
        assert evaluate(
            spark, micros_between, [interval], "timestamp_ntz;timestamp_ntz"
        ) == [3_600_000_001]
        assert evaluate(spark, month_of, [datetime(2025, 4, 1)], "timestamp_ntz") == [
            date(2025, 4, 1)
        ]


@pytest.mark.parametrize("element", ["float", "double"])
def test_valid_vector_must_be_complete_finite_and_nonzero(spark, element):
    valid = [[0.0, -1e-40], [3e38, -3e38]]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    actual = evaluate(
        spark,
        lambda vector: is_valid_vector(vector, 2),
        valid + invalid,
        f"array<{element}>",
    )
    assert list(map(bool, actual)) == [True] * len(valid) + [False] * len(invalid)


def test_unit_vector_preserves_direction(spark):
    assert evaluate(spark, unit_vector, [[3.0, -4.0]], "array<float>") == [[0.6, -0.8]]
