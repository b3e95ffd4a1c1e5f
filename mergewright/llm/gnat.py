"""A geometric near-neighbour access tree (Brin, 1995) over integer vectors, searched by score window.

Each node has several split points, and each vector is assigned to the subtree of the nearest one, so
subtrees are separated by hyperplanes. Each split point stores its range of distances to the members of every
subtree, including its siblings'. A query's distances to the split points therefore bound its distance to
every vector in each subtree.

Since ``|q - x|^2 = |q|^2 + |x|^2 - 2 dot(q, x)``, the vectors whose inner product with q is in a window lie
in an annulus around q. A subtree is pruned if its distance range does not intersect that annulus. Distances
are used only for pruning, with a margin for rounding error; the leaves compute exact integer scores.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np

from mergewright.llm.vectors import HIGHEST, LOWEST, exact_inner_products, squared_norms

_ROUNDING_MARGIN = 1e-6
# A child with more than this fraction of a node's members indicates duplicates or outliers, so split evenly.
_IMBALANCE_THRESHOLD = 0.9


@dataclass(frozen=True)
class Points:
    """Vectors with their table row numbers, ids and labels."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Points":
        return Points(
            self.rows[index], self.ids[index], self.labels[index], self.vectors[index]
        )


@dataclass(frozen=True)
class ScoreWindows:
    """Inclusive score ranges from `lows` to `highs`. `owners` holds each window's query index."""

    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@dataclass(frozen=True)
class Split:
    """An internal node. Subtree j is node ``children[j]``. Its members have squared norms from
    ``shortest[j]`` to ``longest[j]``, and lie ``nearest[i, j]`` to ``farthest[i, j]`` from split point i.
    """

    vectors: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def reach(
        self, queries: np.ndarray, sq_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds for each query and subtree, using all split points."""
        distances = pairwise_distances(queries, sq_norms, self.vectors)
        margins = _ROUNDING_MARGIN * np.sqrt(squared_norms(self.vectors))
        min_dist = np.zeros((len(queries), len(self.children)))
        max_dist = np.full(min_dist.shape, np.inf)
        for distance, nearest, farthest, margin in zip(
            distances.T, self.nearest, self.farthest, margins
        ):
            distance = distance[:, None]
            np.maximum(
                min_dist,
                np.maximum(distance - farthest, nearest - distance) - margin,
                out=min_dist,
            )
            np.minimum(max_dist, distance + farthest + margin, out=max_dist)
        return min_dist, max_dist


Tree = list[Points | Split]


def pairwise_distances(
    vectors: np.ndarray, sq_norms: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the Euclidean distance from each vector to each point.

    `vectors` may be truncated to the points' dimension if `sq_norms` comes from the full vectors.
    """
    products = vectors.astype(np.float64) @ points.astype(np.float64).T
    return np.sqrt((sq_norms[:, None] + squared_norms(points) - 2 * products).clip(0))


def intersects_annulus(
    sq_norms: np.ndarray,
    score_bounds: tuple[np.ndarray, np.ndarray],
    dist_bounds: tuple[np.ndarray, np.ndarray],
    sq_norm_bounds: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Check whether a vector within `dist_bounds` and `sq_norm_bounds` can score within `score_bounds`."""
    (low, high), (min_dist, max_dist), (min_sq_norm, max_sq_norm) = (
        score_bounds,
        dist_bounds,
        sq_norm_bounds,
    )
    margin = _ROUNDING_MARGIN * np.sqrt(sq_norms + max_sq_norm)
    inner = (
        np.sqrt(
            (sq_norms + min_sq_norm - 2 * np.where(high == HIGHEST, np.inf, high)).clip(
                0
            )
        )
        - margin
    )
    outer = (
        np.sqrt(
            (sq_norms + max_sq_norm - 2 * np.where(low == LOWEST, -np.inf, low)).clip(0)
        )
        + margin
    )
    return (min_dist <= outer) & (max_dist >= inner) & (low <= high)


def choose_split_points(vectors: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to `max_points` distinct vectors, farthest-first, from three times as many candidates."""
    candidates = vectors[:: max(len(vectors) // (3 * max_points), 1)]
    sq_norms = squared_norms(candidates)
    selected = []
    min_dist = np.full(len(candidates), np.inf)
    while len(selected) < max_points and min_dist.max() > 0:
        selected.append(min_dist.argmax())
        min_dist = np.minimum(
            min_dist,
            pairwise_distances(candidates, sq_norms, candidates[selected[-1:]])[:, 0],
        )
        min_dist[selected[-1]] = 0
    return candidates[selected]


def build_tree(points: Points, degree: int, leaf_size: int) -> Tree:
    """Build a tree over non-empty `points` and return its nodes, with the root at index 0."""
    sq_norms = squared_norms(points.vectors)
    nodes = []
    subtrees = [np.arange(len(points.ids))]
    for members in subtrees:
        if len(members) <= leaf_size:
            nodes.append(points[members])
            continue
        fanout = min(degree, 2 * len(members) // leaf_size)
        split_points = choose_split_points(points.vectors[members], fanout)
        distances = pairwise_distances(
            points.vectors[members], sq_norms[members], split_points
        )
        assignments = distances.argmin(axis=1)
        groups = [
            np.flatnonzero(assignments == branch) for branch in np.unique(assignments)
        ]
        if max(map(len, groups)) > _IMBALANCE_THRESHOLD * len(members):
            groups = np.array_split(
                np.lexsort((distances.min(axis=1), assignments)),
                min(fanout, len(members)),
            )
        nodes.append(
            Split(
                split_points,
                children=len(subtrees) + np.arange(len(groups)),
                nearest=np.column_stack(
                    [distances[group].min(axis=0) for group in groups]
                ),
                farthest=np.column_stack(
                    [distances[group].max(axis=0) for group in groups]
                ),
                shortest=np.array([sq_norms[members[group]].min() for group in groups]),
                longest=np.array([sq_norms[members[group]].max() for group in groups]),
            )
        )
        subtrees += [members[group] for group in groups]
    return nodes


class WindowSearch:
    """Search one tree for the top `k` scores in each window, breaking ties by lower id.

    Candidates are points with the query's label, or with a different label if `same_label` is false. The
    query's own row is always excluded. Once a window has `k` hits, its lower bound rises to the k-th score,
    which narrows its annulus. Each window therefore descends to its most promising leaf first, and the
    remaining subtrees are rechecked afterwards.
    """

    def __init__(
        self,
        tree: Tree,
        queries: Points,
        windows: ScoreWindows,
        k: int,
        *,
        same_label: bool,
    ):
        self.scores = np.full((len(windows.owners), k), LOWEST)
        self.ids = np.full((len(windows.owners), k), HIGHEST)
        self.computed = 0
        self._queries = queries
        self._windows = windows
        self._same_label = same_label
        self._squares = squared_norms(queries.vectors)
        self._waiting = deque()
        self._visit(
            tree[0], np.flatnonzero(windows.lows <= windows.highs), descending=True
        )
        while self._waiting:
            node, descending, active_windows, dist_bounds, sq_norm_bounds = (
                self._waiting.popleft()
            )
            sq_norms = self._squares[windows.owners[active_windows]]
            intersects = intersects_annulus(
                sq_norms, self._bounds(active_windows), dist_bounds, sq_norm_bounds
            )
            self._visit(tree[node], active_windows[intersects], descending)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, id and score of every hit."""
        is_hit = self.scores != LOWEST
        return np.nonzero(is_hit)[0], self.ids[is_hit], self.scores[is_hit]

    def _bounds(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.maximum(self._windows.lows[windows], self.scores[windows, -1]),
            self._windows.highs[windows],
        )

    def _visit(
        self, node: Points | Split, windows: np.ndarray, descending: bool
    ) -> None:
        if not len(windows):
            return
        # Compute distances and scores once per query and share them across its windows.
        query_idx, owners = np.unique(
            self._windows.owners[windows], return_inverse=True
        )
        self.computed += len(query_idx) * len(node.vectors)
        if isinstance(node, Points):
            self._offer(node, windows, self._queries[query_idx], owners)
            return
        min_dist, max_dist = (
            bound[owners]
            for bound in node.reach(
                self._queries.vectors[query_idx], self._squares[query_idx]
            )
        )
        sq_norms = self._squares[query_idx][owners, None]
        bounds = self._bounds(windows[:, None])
        intersects = intersects_annulus(
            sq_norms, bounds, (min_dist, max_dist), (node.shortest, node.longest)
        )
        best = np.where(intersects, min_dist + max_dist, np.inf).argmin(axis=1)
        for i, child in enumerate(node.children):
            preferred = (best == i) & descending
            sq_norm_bounds = (node.shortest[i], node.longest[i])
            for is_preferred, enqueue in (
                (True, self._waiting.appendleft),
                (False, self._waiting.append),
            ):
                if (selected := intersects[:, i] & (preferred == is_preferred)).any():
                    dist_bounds = min_dist[selected, i], max_dist[selected, i]
                    enqueue(
                        (
                            child,
                            is_preferred,
                            windows[selected],
                            dist_bounds,
                            sq_norm_bounds,
                        )
                    )

    def _offer(
        self, leaf: Points, windows: np.ndarray, queries: Points, owners: np.ndarray
    ) -> None:
        """Merge a leaf's exact scores into each window's running top k."""
        eligible = (queries.labels[:, None] == leaf.labels) == self._same_label
        eligible &= queries.rows[:, None] != leaf.rows
        scores = exact_inner_products(queries.vectors, leaf.vectors)[owners]
        low, high = self._bounds(windows[:, None])
        is_better = eligible[owners] & (scores >= low) & (scores <= high)
        is_better &= (scores > self.scores[windows, -1:]) | (
            leaf.ids < self.ids[windows, -1:]
        )
        window_idx, point_idx = np.nonzero(is_better)
        if not len(window_idx):
            return
        changed = windows[np.unique(window_idx)]
        k = self.scores.shape[1]
        hit_windows = np.append(np.repeat(changed, k), windows[window_idx])
        scores = np.append(self.scores[changed], scores[window_idx, point_idx])
        ids = np.append(self.ids[changed], leaf.ids[point_idx])
        order = np.lexsort((ids, ~scores, hit_windows))
        top_k = order[
            np.searchsorted(hit_windows[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]
