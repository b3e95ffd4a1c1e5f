from fractions import Fraction
from math import inf, nan, prod

import numpy as np
import pytest

from mergewright.llm.bidiagonal import Bidiagonal
from mergewright.llm.jobs import whitening_report
from mergewright.llm.whitening import (
    MAX_DIMENSIONS,
    Scatter,
    exact_deviation,
    fit_whitening,
    identity_error,
    whiten,
)
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import assert_rows

RNG = np.random.default_rng(3)


def make_matrix_with_singular_values(values) -> np.ndarray:
    left, right = (
        np.linalg.qr(RNG.normal(size=(len(values),) * 2)).Q for _ in range(2)
    )
    return left @ np.diag(values) @ right


def make_glued_bidiagonal_matrix(num_blocks: int) -> np.ndarray:
    """Build a matrix from weakly coupled copies of a bidiagonal block with nearly equal singular value pairs."""
    diagonal = np.abs(np.arange(-10.0, 11)) + 1
    superdiagonal = np.append(np.ones(20), 1e-9)
    return np.diag(np.tile(diagonal, num_blocks)) + np.diag(
        np.tile(superdiagonal, num_blocks)[:-1], 1
    )


MATRICES = {
    "random": RNG.normal(size=(64, 64)),
    "large": RNG.normal(size=(200, 200)),
    "single": np.array([[-3.0]]),
    "identity": np.eye(9),
    "all tied": make_matrix_with_singular_values([2.0] * 40),
    "two ties": make_matrix_with_singular_values([5.0] * 7 + [1.0] * 9),
    "nearly tied": make_matrix_with_singular_values(1 + 1e-14 * np.arange(30)),
    "close": make_matrix_with_singular_values(1 + 1e-9 * np.arange(30)),
    "close pairs": make_glued_bidiagonal_matrix(1),
    "joined close pairs": make_glued_bidiagonal_matrix(4),
    "graded": make_matrix_with_singular_values(10.0 ** -np.arange(11)),
    "low rank": make_matrix_with_singular_values([3.0, 2.0] + [0.0] * 10),
    "zero columns": RNG.normal(size=(8, 8)) * [0, 1, 1, 0, 0, 1, 1, 0],
    "huge": RNG.normal(size=(6, 6)) * 1e200,
}


def vectors(spark, matrix, element_type: str = "double"):
    return create_small_dataframe(
        spark, enumerate(matrix), f"vec_id long, embedding array<{element_type}>"
    )


def coordinates(df) -> np.ndarray:
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


@pytest.mark.parametrize("name", MATRICES)
def test_svd_is_accurate_within_rounding_error(name):
    matrix = MATRICES[name]
    bidiagonal = Bidiagonal.of(matrix)
    values = bidiagonal.singular_values()
    assert np.allclose(values, np.linalg.svd(matrix).S, rtol=0, atol=1e-13 * values[0])
    significant_values = values[values > 1e-12 * values[0]]
    right_vectors = bidiagonal.right_vectors(significant_values)
    scaled = matrix / values[0]
    assert (
        np.abs(right_vectors @ right_vectors.T - np.eye(len(significant_values))).max()
        < 1e-13
    )
    assert (
        np.abs(
            scaled.T @ scaled @ right_vectors.T
            - right_vectors.T * (significant_values / values[0]) ** 2
        ).max()
        < 1e-12
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** -RNG.permutation(np.arange(0, 60, 5))
    values = Bidiagonal(diagonal, diagonal[1:] * 3, np.eye(12), 1.0).singular_values()
    assert prod(map(Fraction, values)) / prod(map(Fraction, diagonal)) == pytest.approx(
        1, rel=1e-14
    )


def test_tree_aggregation_matches_numpy_covariance_and_mean(spark):
    matrix = RNG.normal(size=(500, 7)) @ RNG.normal(size=(7, 7)) + 1e3
    scatter = Scatter.of(
        vectors(spark, matrix).repartition(7), "embedding", block_values=70, fan_in=2
    )
    assert np.allclose(scatter.covariance(), np.cov(matrix.T, bias=True), rtol=1e-11)
    assert np.allclose(scatter.origin + scatter.offset, matrix.mean(axis=0), rtol=1e-14)


def test_whitens_ill_conditioned_data(spark):
    matrix = (
        RNG.normal(size=(300, 4))
        @ make_matrix_with_singular_values([1, 1e-3, 1e-6, 1e-9])
        + 5
    )
    df = vectors(spark, matrix)
    whitened_df = whiten(df, fit_whitening(df))
    error = np.abs(np.cov(coordinates(whitened_df).T, bias=True) - np.eye(4)).max()
    assert error < 1e-5 and identity_error(whitened_df) == pytest.approx(
        error, abs=1e-13
    )


def test_equal_variances_yield_orthogonal_components(spark):
    df = vectors(spark, np.vstack([np.eye(6), -np.eye(6)]))
    assert identity_error(whiten(df, fit_whitening(df, components=4))) < 1e-13


def test_report_matches_reference_eigendecomposition(spark):
    matrix = RNG.integers(-40, 40, (200, 12)) * np.arange(1, 13) + 10**12
    report_df = whitening_report(
        vectors(spark, matrix, "long").toDF("vec_id", "vector"), components=5
    )
    actual = report_df.orderBy("vec_id", "component").toPandas()
    scaled_deviations = 200 * matrix - matrix.sum(axis=0)
    variances, eigenvectors = (
        part[..., ::-1]
        for part in np.linalg.eigh(scaled_deviations.T @ scaled_deviations / 200**3)
    )
    expected = scaled_deviations / 200 @ eigenvectors[:, :5] / np.sqrt(variances[:5])
    whitened = actual.whitened.to_numpy().reshape(200, 5)
    assert np.allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, rtol=0, atol=1e-11
    )
    assert np.allclose(
        actual.explained[:5], variances[:5] / variances.sum(), rtol=1e-12
    )
    assert list(actual.deviation[::5]) == list((scaled_deviations**2).sum(axis=1))
    assert list(actual.component[:5]) == [1, 2, 3, 4, 5] and set(actual.n) == {200}
    assert actual.identity_error.max() < 1e-12


def test_fit_excludes_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [2.0, 7.0]), (1, [2.0, 7.0]), (None, [0.0]), (3, [0.0, 7.0, 7.0])]
    invalid_rows = [(4, None), (5, [1.0, None]), (6, [nan]), (7, [-inf, 1.0])]
    df = create_small_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    df = with_conflicting_columns(df, "whitened", "vector", "triangle")
    result = whiten(df, fit_whitening(df, padding=7.0))
    expected = [
        (1, [1.0]),
        (1, [1.0]),
        (None, [-1.0]),
        (3, [-1.0]),
        *((vec_id, None) for vec_id, _ in invalid_rows),
    ]
    assert_rows(result.select("vec_id", "whitened"), expected)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("matrix", [[], [[]], [[1, 2]], [[3, 7]] * 9], ids=str)
def test_vectors_without_variance_have_no_components(spark, matrix):
    assert (
        whitening_report(
            vectors(spark, matrix, "long").toDF("vec_id", "vector")
        ).collect()
        == []
    )
    assert not len(
        fit_whitening(
            vectors(spark, [[x / 10 for x in row] for row in matrix])
        ).variances
    )


def test_exact_deviation_is_null_only_on_overflow(spark):
    for rows, expected in (([[2**62], [2**62 + 3]], 9), ([[0], [2**40]], None)):
        df = vectors(spark, rows, "long")
        assert_rows(df.select(exact_deviation(df, "embedding")), [(expected,)] * 2)


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(vectors(spark, [[1.0] * (MAX_DIMENSIONS + 1)]))
