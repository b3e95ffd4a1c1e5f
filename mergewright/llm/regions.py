"""Top-level index over a forest of M-trees, used to route queries across the cluster.

Each vector is assigned to the *region* of its nearest centroid, and each region stores its covering radius.
Scores in a region are bounded above by both ``dot(q, centroid) + |q| * radius`` and ``|q| * max_norm``.
These bounds hold for any centroids, so centroids can be fitted on a sample: they affect the cost of a
search but never its result.
"""

from dataclasses import dataclass

import numpy as np

_REFINEMENT_ITERATIONS = 3
_ROUNDING_MARGIN = 1e-5


@dataclass(frozen=True)
class Regions:
    """Per-region metadata: `centre` (index into `centres`), `radius`, `longest` (max norm), `members`, `trees`."""

    centres: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    members: np.ndarray
    trees: np.ndarray

    def most_promising(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's region with the highest centroid score among those large enough for `k` hits."""
        return np.where(self.members > k, self._centre_scores(queries), -np.inf).argmax(
            axis=1
        )

    def can_reach(
        self, queries: np.ndarray, norms: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-region mask of where the score upper bound meets the query's minimum score."""
        norms = norms[:, None]
        upper_bounds = np.minimum(
            self._centre_scores(queries) + norms * self.radius, norms * self.longest
        )
        return (
            upper_bounds + _ROUNDING_MARGIN * norms * (self.radius + self.longest)
            >= min_scores[:, None]
        )

    def _centre_scores(self, queries: np.ndarray) -> np.ndarray:
        return (queries @ self.centres.T)[:, self.centre]


def choose_centres(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit at most `max_centroids` centroids using farthest-first seeding and k-means refinement."""
    points = sample.astype(np.float64)
    sq_norms = np.einsum("ij,ij->i", points, points)
    seeds = []
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < max_centroids and min_sq_dists.max() > 0:
        seeds.append(farthest := min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms - 2 * (points @ points[farthest]) + sq_norms[farthest],
        )
    centroids = points[seeds]
    for _ in range(_REFINEMENT_ITERATIONS):
        labels, _ = nearest_centres(points, np.sqrt(sq_norms), centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def nearest_centres(
    vectors: np.ndarray, norms: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and distance. `norms` are measured before truncation."""
    partial_sq_dists = np.einsum("ij,ij->i", centroids, centroids) - 2 * (
        vectors @ centroids.T
    )
    return partial_sq_dists.argmin(axis=1), np.sqrt(
        (norms**2 + partial_sq_dists.min(axis=1)).clip(0)
    )
