"""Exact decimal arithmetic for money and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif

MONEY_TYPE = "decimal(25,2)"

_OPERAND_TYPE = "decimal(28,3)"


def sum_or_zero(amount: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return the quotient as ``decimal(precision, scale)``, rounded half away from zero.

    Decimal division already rounds, so rounding its result again can cause a double-rounding error. Using
    the remainder rounds only once. Operands may have up to three decimals. Division by zero returns null.
    """
    divisor = nullif(denominator.cast(_OPERAND_TYPE), lit(0))
    dividend = numerator.cast(_OPERAND_TYPE) * 10**scale
    remainder = dividend % divisor
    quotient = (dividend - remainder) / divisor + call_function(
        "div", remainder * 2, divisor
    )
    return (quotient.cast("decimal(29,0)") * Decimal(1).scaleb(-scale)).cast(
        f"decimal({precision},{scale})"
    )
