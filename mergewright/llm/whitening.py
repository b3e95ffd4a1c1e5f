"""PCA whitening: transform embeddings into uncorrelated coordinates with unit variance.

Forming a covariance matrix would square the condition number and lose the low-variance components. Instead,
each task reduces its centred rows, block by block, to the R factor of a QR decomposition, and the factors are
merged by tree reduction (TSQR; Demmel et al., 2012). Only the final factor is collected to the driver. R^T R is
the scatter matrix, so the SVD of R, computed by `bidiagonal`, gives the principal components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from mergewright.llm.bidiagonal import EPSILON, Bidiagonal
from mergewright.llm.frames import columns_except, ship_library
from mergewright.llm.vectors import is_finite, to_matrix
from mergewright.workspace import materialize_with_count

# An R factor with this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Scatter:
    """The mean and factored scatter matrix of `count` vectors.

    `triangle` is the R factor, so the covariance is R^T R / `count`. The mean is `origin` + `offset`; the two
    terms are stored separately because adding them would lose precision.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        *,
        padding: float = 0.0,
        block_values: int = 2**18,
        fan_in: int = 32,
    ) -> "Scatter":
        """Compute the scatter of all finite vectors in `column`.

        Rows are factored in blocks of about `block_values` values, and R factors are merged `fan_in` at a
        time. Vectors shorter than the longest are padded with `padding`. Rows are not deduplicated.
        """
        if fan_in < 2:
            raise ValueError("a merge needs at least two triangles")
        vectors = df.filter(is_finite(column)).select(
            col(column).cast("array<double>").alias("vector")
        )
        count, origin = _approximate_mean(vectors, padding)
        if not count:
            return cls(0, origin, origin, np.zeros((len(origin), len(origin))))
        r_factor = _merged(
            _compute_partition_r_factors(vectors, origin, padding, block_values),
            len(origin) + 1,
            fan_in,
        )
        # The leading column of ones absorbs the residual error of the approximate mean.
        return cls(count, origin, r_factor[0, 1:] / r_factor[0, 0], r_factor[1:, 1:])

    def covariance(self) -> np.ndarray:
        return self.triangle.T @ self.triangle / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model, centred on the mean `origin` + `offset`.

    The rows of `directions` are unit-length principal components, in descending order of `variances`.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    padding: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def coordinates(self, vectors: pa.Array) -> np.ndarray:
        centred = (
            to_matrix(vectors, len(self.origin), self.padding)
            - self.origin
            - self.offset
        )
        return centred @ self.directions.T / np.sqrt(self.variances)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so later vectors can be projected into the same space."""
        parts = [
            [self.count, self.total_variance, self.padding],
            self.origin,
            self.offset,
            self.variances,
        ]
        arrays = [np.asarray(part, np.float64) for part in (*parts, *self.directions)]
        table = pa.table({"part": np.arange(len(arrays)), "numbers": arrays})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model saved at `path`. The round trip is bit-exact."""
        arrays = (
            spark.read.parquet(path).toArrow().sort_by("part")["numbers"].to_numpy()
        )
        (count, total_variance, padding), origin, offset, variances, *directions = (
            arrays
        )
        directions = np.reshape(directions, (len(variances), len(origin)))
        return cls(
            int(count),
            origin,
            offset,
            directions,
            variances,
            float(total_variance),
            float(padding),
        )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    *,
    components: int | None = None,
    padding: float = 0.0,
) -> Whitening:
    """Fit a whitening model to `column`, keeping the top `components` principal components (default: all).

    Vectors that are null or have a null or non-finite element are skipped, short vectors are padded with
    `padding`, and rows are not deduplicated. Zero-variance components cannot be whitened and are dropped, so
    input with fewer than two distinct vectors yields none. Components with equal variance are still
    orthogonal. Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    scatter = Scatter.of(df, column, padding=padding)
    bidiagonal = Bidiagonal.of(scatter.triangle)
    singular_values = bidiagonal.singular_values()
    error_scale = max(
        singular_values[0], np.sqrt(scatter.count) * np.abs(scatter.offset).max()
    )
    top_values = singular_values[
        singular_values > 64 * EPSILON * len(singular_values) * error_scale
    ][:components]
    directions = bidiagonal.right_vectors(top_values)
    directions *= np.sign(
        np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
        )
    )
    variances = top_values**2 / max(scatter.count, 1)
    total_variance = float(np.trace(scatter.covariance()))
    return Whitening(
        scatter.count,
        scatter.origin,
        scatter.offset,
        directions,
        variances,
        total_variance,
        padding,
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add a ``whitened`` column of coordinates, which is null where the vector is null or not finite.

    Dimensions beyond those the model was fitted on are ignored. No shuffle is required.
    """
    ship_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        coordinates = broadcast_model.value.coordinates(vectors)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * coordinates.shape[1]
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    finite_vector = when(is_finite(column), col(column).cast("array<double>"))
    return df.select(
        *columns_except(df.columns, ["whitened"]),
        whiten_vectors(finite_vector).alias("whitened"),
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix."""
    scatter = Scatter.of(whitened_df.filter(size("whitened") > 0), "whitened")
    return (
        float(np.abs(scatter.covariance() - np.eye(len(scatter.origin))).max())
        if scatter.count
        else 0.0
    )


def exact_deviation(df: DataFrame, column: str, *, padding: int = 0) -> Column:
    """Compute sum((n x - S)^2) exactly for each integer vector x, where n is the vector count and S their sum.

    This equals n^2 times the squared distance from the mean. The result is null on bigint overflow.
    """
    count, sums = _sums(
        df.select(col(column).cast("array<decimal(20,0)>").alias("vector")), padding
    )
    # With S = n q + r, the terms of n (x - q) - r stay small however far the vectors are from zero.
    quotients, remainders = (
        [divmod(int(total), count or 1)[i] for total in sums] for i in (0, 1)
    )
    means = arrays_zip(
        _long_array_literal(quotients).alias("whole"),
        _long_array_literal(remainders).alias("rest"),
    )

    def compute_scaled_deviation(x: Column, mean: Column) -> Column:
        shifted = try_subtract(coalesce(x, lit(padding)), mean["whole"])
        return try_subtract(try_multiply(shifted, lit(count)), mean["rest"])

    deviations = zip_with(column, means, compute_scaled_deviation)
    return aggregate(
        deviations, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _sums(vectors: DataFrame, padding: float) -> tuple[int, list]:
    """Return the vector count and the per-dimension sums, always with at least one dimension."""
    entries = vectors.select(posexplode_outer("vector").alias("dimension", "value"))
    dimension = least(coalesce("dimension", lit(0)), lit(MAX_DIMENSIONS)).alias(
        "dimension"
    )
    stats = sorted(
        entries.groupBy(dimension)
        .agg(F.count("*"), F.count("value"), F.sum("value"))
        .collect()
    )
    if len(stats) > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of more than {MAX_DIMENSIONS} dimensions cannot be whitened"
        )
    count = stats[0][1] if stats else 0
    return count, [
        (total or 0) + (count - num_values) * padding
        for _, _, num_values, total in stats
    ] or [0]


def _approximate_mean(vectors: DataFrame, padding: float) -> tuple[int, np.ndarray]:
    count, sums = _sums(vectors, padding)
    return count, np.array(sums, np.float64) / max(count, 1)


def _compute_partition_r_factors(
    vectors: DataFrame, origin: np.ndarray, padding: float, block_values: int
) -> DataFrame:
    """Compute the R factor (``triangle``) of the rows ``[1, vector - origin]`` in each non-empty partition."""
    ship_library(vectors.sparkSession)
    block_rows = max(block_values // len(origin), len(origin))

    def iter_centred_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                centred = (
                    to_matrix(
                        batch["vector"][start : start + block_rows],
                        len(origin),
                        padding,
                    )
                    - origin
                )
                yield np.column_stack([np.ones(len(centred)), centred])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_r_factor(iter_centred_blocks(batches))

    return vectors.mapInArrow(reduce_partition, "triangle array<double>").withColumn(
        "branch", spark_partition_id()
    )


def _merged(r_factors: DataFrame, num_columns: int, fan_in: int) -> np.ndarray:
    """Tree-reduce the R factors, `fan_in` branches at a time, and collect the result to the driver."""

    def merge_r_factors(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            pc.list_flatten(batch["triangle"]).to_numpy().reshape(-1, num_columns)
            for batch in batches
        )
        for merged in _reduce_to_r_factor(blocks):
            yield merged.append_column("branch", pa.repeat(key[0], len(merged)))

    r_factors, num_rows = materialize_with_count(r_factors)
    while num_rows > num_columns:
        branches = r_factors.withColumn(
            "branch", expr(f"int(branch div {fan_in})")
        ).groupBy("branch")
        r_factors, num_rows = materialize_with_count(
            branches.applyInArrow(merge_r_factors, "triangle array<double>, branch int")
        )
    stacked = to_matrix(r_factors.toArrow()["triangle"], num_columns)
    return np.linalg.qr(
        np.vstack([stacked, np.zeros((num_columns - num_rows, num_columns))]), mode="r"
    )


def _reduce_to_r_factor(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the R factor of the stacked blocks, one record per matrix row. Block order does not matter."""
    r_factor = None
    for block in blocks:
        r_factor = np.linalg.qr(
            block if r_factor is None else np.vstack([r_factor, block]), mode="r"
        )
    if r_factor is not None:
        yield pa.record_batch(
            {"triangle": pa.array(list(r_factor), pa.list_(pa.float64()))}
        )
