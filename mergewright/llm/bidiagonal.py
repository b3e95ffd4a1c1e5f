"""Compute singular values and right singular vectors of a small square matrix by bidiagonalization.

Householder reflections give the upper bidiagonal B (Golub and Kahan, 1965). The differential qd algorithm
with shifts finds the eigenvalues of BᵀB to high relative accuracy without ever forming it (Fernando and
Parlett, 1994). A twisted factorization gives each eigenvector in linear time (Dhillon and Parlett, 2004).
"""

from dataclasses import dataclass
from math import isfinite, sqrt

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

_MAX_SWEEPS_PER_VALUE = 500
# Relative offset from a repeated eigenvalue, so inverse iteration favours none of its eigenvectors.
_SHIFT_PERTURBATION = 64 * EPSILON
_INVERSE_ITERATIONS = 3


@dataclass(frozen=True)
class Bidiagonal:
    """Bidiagonal B and orthogonal `rotation` such that the original matrix is U × `scale` B × `rotation`ᵀ."""

    diagonal: np.ndarray
    above: np.ndarray
    rotation: np.ndarray
    scale: float

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Bidiagonal":
        """Reduce a square matrix to upper bidiagonal form with alternating Householder reflections."""
        scale = float(np.abs(matrix).max()) or 1.0
        work = matrix / scale
        rotation = np.eye(len(matrix))
        for step in range(len(work) - 1):
            trailing = slice(step + 1, None)
            reflector = _householder_vector(work[step:, step])
            work[step:, step:] -= np.outer(reflector, reflector @ work[step:, step:])
            reflector = _householder_vector(work[step, trailing])
            work[step:, trailing] -= np.outer(
                work[step:, trailing] @ reflector, reflector
            )
            rotation[:, trailing] -= np.outer(
                rotation[:, trailing] @ reflector, reflector
            )
        return cls(np.diag(work).copy(), np.diag(work, 1).copy(), rotation, scale)

    def singular_values(self) -> np.ndarray:
        """Return all singular values in descending order."""
        eigenvalues = _dqds((self.diagonal**2).tolist(), (self.above**2).tolist())
        return self.scale * np.sqrt(sorted(eigenvalues, reverse=True))

    def right_vectors(self, singular_values: np.ndarray) -> np.ndarray:
        """Return one orthonormal row vector for each of the top `singular_values`, which must be positive."""
        eigenvectors = np.zeros((len(singular_values), len(self.diagonal)))
        for index, eigenvalue in enumerate((singular_values / self.scale) ** 2):
            basis = eigenvectors[:index]
            vector = _orthogonalize(
                _normalize(_TwistedFactorization(self, eigenvalue).null_vector()), basis
            )
            if np.linalg.norm(vector) < 0.9:
                # A repeated eigenvalue reproduced an earlier eigenvector, so fall back to inverse iteration.
                perturbed = _TwistedFactorization(
                    self, eigenvalue * (1 + _SHIFT_PERTURBATION)
                )
                vector = _orthogonalize(
                    np.random.default_rng(index).normal(size=len(vector)), basis
                )
                for _ in range(_INVERSE_ITERATIONS):
                    vector = _orthogonalize(_normalize(perturbed.solve(vector)), basis)
            eigenvectors[index] = _normalize(vector)
        return eigenvectors @ self.rotation.T


class _TwistedFactorization:
    """Factorization of BᵀB - shift * I, eliminating from both ends towards the row with the smallest pivot."""

    def __init__(self, matrix: Bidiagonal, shift: float):
        q = (matrix.diagonal**2).tolist()
        e = (matrix.above**2).tolist()

        def compute_pivot(entry: float, auxiliary: float) -> float:
            """Return the sum, replacing a near-zero pivot with a value on the order of the rounding error."""
            min_pivot = EPSILON * max(abs(entry), shift)
            return (
                entry + auxiliary if abs(entry + auxiliary) > min_pivot else min_pivot
            )

        stationary, forward_pivots = [-shift], []
        for row in range(len(e)):
            forward_pivots.append(compute_pivot(q[row], stationary[-1]))
            stationary.append(e[row] * stationary[-1] / forward_pivots[-1] - shift)
        progressive, backward_pivots = [q[-1] - shift], []
        for row in reversed(range(len(e))):
            backward_pivots.append(compute_pivot(e[row], progressive[-1]))
            progressive.append(q[row] * progressive[-1] / backward_pivots[-1] - shift)

        twist_pivots = np.add(stationary, progressive[::-1]) + shift
        self.twist = int(np.abs(twist_pivots).argmin())
        outer_pivots = [
            *forward_pivots[: self.twist],
            *backward_pivots[::-1][self.twist :],
        ]
        self.multipliers = (matrix.diagonal[:-1] * matrix.above / outer_pivots).tolist()
        self.pivots = np.insert(
            outer_pivots, self.twist, compute_pivot(0.0, twist_pivots[self.twist])
        )

    def null_vector(self) -> np.ndarray:
        """Return the corresponding eigenvector, assuming the shift is an eigenvalue."""
        return self.solve(np.arange(len(self.pivots)) == self.twist)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        # Each elimination step pairs a row with the adjacent row closer to the twist index.
        steps = [(row, row + 1, self.multipliers[row]) for row in range(self.twist)]
        steps += [
            (row, row - 1, self.multipliers[row - 1])
            for row in range(len(rhs) - 1, self.twist, -1)
        ]
        solution = rhs.astype(np.float64)
        for row, inner_row, multiplier in steps:
            solution[inner_row] -= multiplier * solution[row]
        solution /= self.pivots
        for row, inner_row, multiplier in reversed(steps):
            solution[row] -= multiplier * solution[inner_row]
        return solution


def _dqds(q: list[float], e: list[float]) -> list[float]:
    """Compute the eigenvalues of BᵀB from B's squared diagonal `q` and squared superdiagonal `e`."""
    eigenvalues = []
    blocks = [(q, e, 0.0)]
    sweeps_left = _MAX_SWEEPS_PER_VALUE * len(q)
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
        elif (split := _find_deflation_index(q, e, total_shift)) is not None:
            blocks += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        elif sweeps_left:
            sweeps_left -= 1
            shift = _laguerre_shift(q, e)
            # Rounding can push the shift past the smallest eigenvalue. Halve and retry; zero is always safe.
            while (new_qd := _dqds_sweep(q, e, shift)) is None:
                shift /= 2
            blocks.append((*new_qd, total_shift + shift))
        else:
            raise ArithmeticError("the singular values did not converge")
    return eigenvalues


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Return the qd array with all eigenvalues reduced by `shift`, or None if any would be negative."""
    new_q, new_e, d = [], [], q[0] - shift
    for q_next, e_i in zip(q[1:], e, strict=True):
        if d < 0:
            return None
        new_q.append(d + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        d = q_next * (d / new_q[-1]) - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _find_deflation_index(
    q: list[float], e: list[float], total_shift: float
) -> int | None:
    """Return the index of an entry of `e` that affects no eigenvalue beyond rounding error, or None."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e) - 1
    d = q[0]
    for index, e_i in enumerate(e):
        if e_i <= EPSILON**2 * (total_shift + d):
            return index
        d = q[index + 1] * (d / (d + e_i))
    return None


def _laguerre_shift(q: list[float], e: list[float]) -> float:
    """Return a tight lower bound on the smallest eigenvalue from the traces of the inverse and its square."""
    if not min(q):
        return 0.0
    size = len(q)
    inv_diagonal = 0.0
    off_diagonal = 0.0
    trace = 0.0
    trace_of_square = 0.0
    for q_i, e_prev in zip(q, [0.0, *e], strict=True):
        off_diagonal = e_prev / q_i * (off_diagonal + inv_diagonal * inv_diagonal)
        inv_diagonal = (1 + e_prev * inv_diagonal) / q_i
        trace += inv_diagonal
        trace_of_square += inv_diagonal * inv_diagonal + 2 * off_diagonal
    discriminant = size * trace_of_square - trace * trace
    if not isfinite(discriminant):
        return 0.0
    return (
        size
        / (trace + sqrt((size - 1) * max(discriminant, 0.0)))
        * (1 - 8 * size * EPSILON)
    )


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return v such that I - v vᵀ reflects `vector` onto the first axis, or zero if it is already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    reflector = _normalize(vector)
    reflector[0] += np.copysign(1.0, reflector[0])
    return sqrt(2) * _normalize(reflector)


def _normalize(vector: np.ndarray) -> np.ndarray:
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalize `vector` against the orthonormal rows of `basis`. A second pass corrects rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
