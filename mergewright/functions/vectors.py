"""Arithmetic on embeddings stored as arrays of numbers, in double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    expr,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, or null if any element is null."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Return true if the vector has `dimensions` elements, all finite and at least one nonzero."""
    infinity = float("inf")
    # array_contains returns null if there is no match and an element is null. NaN sorts above all numbers.
    no_nulls = ~array_contains(vector, lit(infinity).cast("float"))
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (size(vector) == dimensions) & no_nulls & (max_abs > 0) & (max_abs < infinity)
    )


def unit_vector(vector: Column) -> Column:
    """L2-normalize a valid vector."""
    norms = array_repeat(sqrt(squared_norm(vector)), size(vector))
    return zip_with(vector, norms, lambda x, norm: try_divide(x, norm))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance."""
    return squared_norm(zip_with(left, right, lambda x, y: x - y))


def mean_vector(col_name: str, dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise mean of the vectors in `col_name`."""
    return expr(
        "array({})".format(
            ", ".join(f"avg(`{col_name}`[{index}])" for index in range(dimensions))
        )
    )
