"""Predicates and column expressions for catalog exports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def is_object(area: str, object_kind: str) -> Column:
    """Return a predicate matching the given area and object kind, such as source tables."""
    return (col("area") == area) & (col("object_kind") == object_kind)


def max_key() -> Column:
    """Return the maximum value of a key column, or 0 for an empty table."""
    return coalesce("max_key", lit(0))


def counter_is_behind() -> Column:
    """Return a predicate matching key counters that would generate a duplicate key."""
    return col("counter_value") < max_key()
