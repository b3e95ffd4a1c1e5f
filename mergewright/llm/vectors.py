"""Embedding quantization and exact integer arithmetic for the vector operators."""

from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    raise_error,
    size,
    transform,
    when,
)

# Scores lie strictly between these values, so they can serve as sentinels for "unbounded".
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Shorter vectors count as this many components when sizing an index.
_MIN_PADDED_WIDTH = 16


def is_finite(embedding_col: str) -> Column:
    """Return true unless the embedding is null or has a null or non-finite component."""
    # array_contains returns null if there is no match and the array has a null element.
    has_infinity = array_contains(col(embedding_col).cast("array<double>"), inf)
    return coalesce(
        ~has_infinity & (_max_abs_component(embedding_col) < inf), lit(False)
    )


def quantize_embedding(embedding_col: str, scale: int) -> Column:
    """Quantize a finite embedding to bigints as floor(`scale` * component), raising an error on overflow."""
    overflows = (_max_abs_component(embedding_col) * scale >= 2.0**63) & is_finite(
        embedding_col
    )
    quantized = transform(
        embedding_col, lambda component: floor(component.cast("double") * scale)
    )
    return when(
        overflows, raise_error("a scaled component overflows a bigint")
    ).otherwise(quantized)


def padded_width(vector: Column | str) -> Column:
    """Return a vector's width in an index: its size rounded up to a power of two."""
    return F.pow(2, ceil(log2(greatest(size(vector), lit(_MIN_PADDED_WIDTH))))).cast(
        "long"
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray,
    dimensions: int | None = None,
    padding: float = 0,
) -> np.ndarray:
    """Stack vectors as matrix rows, padded or truncated to `dimensions` (default: the largest vector size)."""
    dimensions = dimensions or pc.max(pc.list_value_length(vectors)).as_py() or 1
    vectors = pc.list_slice(vectors, 0, dimensions)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = np.full((len(vectors), dimensions), padding, values.dtype)
    matrix[
        np.arange(dimensions)
        < pc.list_value_length(vectors).fill_null(0).to_numpy()[:, None]
    ] = values
    return matrix


def l2_norms(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2 norm of each vector, without truncation."""
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
    )
    squares = pc.list_flatten(vectors).to_numpy().astype(np.float64) ** 2
    return np.sqrt(np.bincount(row_indices, squares, len(vectors)))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of the rows of `left` and `right`, using the fastest exact dtype.

    Products that overflow a bigint are clamped to the nearest valid score, so they still rank correctly.
    """
    bound = np.sqrt(
        squared_norms(left).max(initial=0) * squared_norms(right).max(initial=0)
    )
    if bound < 2.0**52:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    if bound < 2.0**62:
        return left @ right.T
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(LOWEST + 1, HIGHEST - 1)
        .astype(np.int64)
    )


def checked_score(score_col: str) -> Column:
    """Validate a score from `exact_inner_products` before output, raising an error if it overflowed."""
    overflowed = col(score_col).isin(LOWEST + 1, HIGHEST - 1)
    error_message = "a score overflows a bigint"
    return (
        when(overflowed, raise_error(error_message))
        .otherwise(col(score_col))
        .alias(score_col)
    )


def _max_abs_component(embedding_col: str) -> Column:
    """Return the maximum absolute component, treating NaN as greater than any number."""
    components = col(embedding_col).cast("array<double>")
    return greatest(array_max(components), -array_min(components), lit(0.0))
