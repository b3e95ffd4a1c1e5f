"""An M-tree (Ciaccia et al., 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each stored vector is augmented with one coordinate that raises its
norm to the maximum norm (Bachrach et al., 2014). Queries have 0 in that coordinate, so the squared distance
is ``|q|^2 + max_norm^2 - 2 dot(q, x)`` and the nearest neighbours are the vectors with the highest scores.

Each page entry stores its distance to the page's parent, and each routing entry stores the covering radius
of its subtree. The triangle inequality uses these to prune entries without computing their distance to the
query. Distances are only used for pruning, with a margin for rounding error; scores are exact integers.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from mergewright.llm.vectors import exact_inner_products, squared_norms

NO_SCORE = np.iinfo(np.int64).min
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class Page:
    """The entries of one node. `targets` holds vector ids in a leaf, and child page numbers otherwise."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


@dataclass(frozen=True)
class MTree:
    """Pages indexed by page number (the root is 0), and the maximum squared norm of the stored vectors."""

    pages: list[Page]
    longest_squared: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load a non-empty set of vectors top-down into pages of at most `page_size` entries."""
        sq_norms = squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])

        def compute_distances(members: np.ndarray, pivot: int | None) -> np.ndarray:
            if pivot is None:
                return np.zeros(len(members))
            return np.linalg.norm(points[members] - points[pivot], axis=1)

        pages = []
        subtrees = [(np.arange(len(ids)), None)]
        for members, parent in subtrees:
            if len(members) <= page_size:
                entries = members
                targets = ids[members]
                radii = np.zeros(len(members))
            else:
                children = _cluster(points, members, page_size)
                entries = np.array([pivot for _, pivot in children])
                targets = len(subtrees) + np.arange(len(children))
                radii = np.array(
                    [compute_distances(*child).max() for child in children]
                )
                subtrees += children
            pages.append(
                Page(
                    len(members) <= page_size,
                    targets,
                    vectors[entries],
                    compute_distances(entries, parent),
                    radii,
                )
            )
        return cls(pages, float(sq_norms.max()))


class Search:
    """Best-first search of one tree for each query's top `k` scores, breaking ties by lowest id.

    Queries queued for the same page are processed as a batch. The priority queue first serves each query's
    greedy descent to its nearest leaf, then backtracks to the pages with the smallest distance lower bound.
    A query's results omit its entry in `excluded_ids` and any score below its entry in `min_scores`.
    """

    def __init__(
        self,
        tree: MTree,
        queries: np.ndarray,
        excluded_ids: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ):
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._own_ids = excluded_ids
        self._floors = (
            np.full(len(queries), NO_SCORE) if min_scores is None else min_scores
        )
        self._squares = squared_norms(queries) + tree.longest_squared
        self._queries = queries
        self._reach = self._reach_of(np.arange(len(queries)))
        self._queue, self._arrival = [], count()
        self._enqueue(
            False,
            0,
            np.arange(len(queries)),
            np.zeros(len(queries)),
            np.zeros(len(queries)),
        )
        while self._queue:
            is_backtrack, _, _, page_number, *query_batch = heapq.heappop(self._queue)
            self._read(tree.pages[page_number], is_backtrack, *query_batch)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of every hit."""
        is_hit = self.scores != NO_SCORE
        return np.nonzero(is_hit)[0], self.ids[is_hit], self.scores[is_hit]

    def _enqueue(
        self,
        is_backtrack: bool,
        page: int,
        queries: np.ndarray,
        bounds: np.ndarray,
        distances: np.ndarray,
    ):
        if len(queries):
            heapq.heappush(
                self._queue,
                (
                    is_backtrack,
                    bounds.min(),
                    next(self._arrival),
                    page,
                    queries,
                    bounds,
                    distances,
                ),
            )

    def _read(
        self,
        page: Page,
        is_backtrack: bool,
        queries: np.ndarray,
        bounds: np.ndarray,
        parent_dists: np.ndarray,
    ):
        search_radii = self._reach[queries]
        entry_bounds = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = (entry_bounds <= search_radii[:, None]) & (
            bounds <= search_radii
        )[:, None]
        queries = queries[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        if not len(queries):
            return
        query_vectors = self._queries[queries]
        vectors = page.vectors[entry_mask]
        self.computed += len(query_vectors) * len(vectors)
        if page.is_leaf:
            self._offer(
                queries,
                page.targets[entry_mask],
                exact_inner_products(query_vectors, vectors),
            )
            return
        distances = self._distances(
            self._squares[queries, None], query_vectors @ vectors.T.astype(np.float64)
        )
        bounds = distances - page.radii[entry_mask]
        nearest = distances.argmin(axis=1)
        for entry, child in enumerate(page.targets[entry_mask].tolist()):
            on_greedy_path = (nearest == entry) & (not is_backtrack)
            for child_is_backtrack, mask in (
                (False, on_greedy_path),
                (True, ~on_greedy_path),
            ):
                self._enqueue(
                    child_is_backtrack,
                    child,
                    queries[mask],
                    bounds[mask, entry],
                    distances[mask, entry],
                )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores into the running top k, and shrink the search radius of updated queries."""
        worst_score = self.scores[queries, -1:]
        worst_id = self.ids[queries, -1:]
        is_better = (scores > worst_score) | (
            (scores == worst_score) & (ids < worst_id)
        )
        is_better &= (ids != self._own_ids[queries, None]) & (
            scores >= self._floors[queries, None]
        )
        rows, columns = np.nonzero(is_better)
        if not len(rows):
            return
        updated = queries[np.unique(rows)]
        k = self.scores.shape[1]
        query_indices = np.append(np.repeat(updated, k), queries[rows])
        scores = np.append(self.scores[updated], scores[rows, columns])
        ids = np.append(self.ids[updated], ids[columns])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self._reach[updated] = self._reach_of(updated)

    def _reach_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can enter its top k."""
        sq_norms = self._squares[queries]
        thresholds = np.maximum(self.scores[queries, -1], self._floors[queries])
        return self._distances(sq_norms, thresholds) + _ROUNDING_MARGIN * np.sqrt(
            sq_norms
        )

    @staticmethod
    def _distances(sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt((sq_norms - 2.0 * scores).clip(0))


def _cluster(
    points: np.ndarray, members: np.ndarray, page_size: int
) -> list[tuple[np.ndarray, int]]:
    """Split `members` into (cluster, pivot) pairs by farthest-first traversal (Gonzalez, 1985)."""
    subset = points[members]
    fanout = min(page_size, 16, 2 * -(-len(members) // page_size))
    pivots, labels, min_distances = (
        [0],
        np.zeros(len(members), int),
        np.linalg.norm(subset - subset[0], axis=1),
    )
    while len(pivots) < fanout and min_distances.any():
        pivots.append(min_distances.argmax())
        distances = np.linalg.norm(subset - subset[pivots[-1]], axis=1)
        labels[distances < min_distances] = len(pivots) - 1
        min_distances = np.minimum(min_distances, distances)
    if np.bincount(labels).max() > 0.9 * len(members):
        # Split evenly, or the tree depth would grow linearly with the number of duplicates and outliers.
        return [
            (part, part[0])
            for part in np.array_split(
                members[np.lexsort((min_distances, labels))], fanout
            )
            if len(part)
        ]
    return [
        (members[labels == label], members[pivot]) for label, pivot in enumerate(pivots)
    ]
