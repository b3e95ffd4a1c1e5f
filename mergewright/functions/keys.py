"""Helpers for keys stored as strings in one system and as numbers in another."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def is_digits(text: Column) -> Column:
    """Return true if `text` is non-empty and contains only ASCII digits, with no trailing newline."""
    return text.rlike(r"\A[0-9]+\z")


def numeric_key(text: Column) -> Column:
    """Cast a digits-only string to bigint, or return null. A plain cast also accepts signs and whitespace."""
    return when(is_digits(text), text.try_cast("bigint"))
