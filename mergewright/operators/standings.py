"""Running top-k matches for one task's queries over a stream of point batches."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from mergewright.operators.vector_math import (
    DECIMALS,
    MATCH_SCHEMA,
    CellSummaries,
    iter_row_chunks,
    top_k_indices,
    to_tag_matrix,
    to_unit_matrix,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORED_COLUMNS = f"{MATCH_SCHEMA}, cosine double, held bigint"

# Points are ranked by score boost and split into tiers at these ranks, since fewer queries need each later tier.
_TIERS = (256, 1024, 4096)


def serialize_table(table: pa.Table) -> pa.Array:
    """Serialize a table to a single binary value in Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def deserialize_batch(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_py()).read_next_batch()


class TopKMatches:
    """Accumulates the top `k` points for each of `queries`, breaking ties by lowest id.

    Queries with the same tags are processed as a group. A point is pruned if its cell's cosine upper bound
    plus its *boost* (bonus and matching tag weights) is below every query's threshold, the k-th best score
    so far.

    Pairs are prefiltered in single precision, with a margin for rounding error, and the remaining candidates
    are rescored exactly.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        summaries: CellSummaries,
        k: int,
        exclude_self: bool,
        tag_weights: Sequence[float],
    ):
        self._ids = np.asarray(queries["id"])
        self._summaries = summaries
        self._k = k
        self._exclude_self = exclude_self
        self._weights = tag_weights
        self._wishes, group_ids, group_sizes = np.unique(
            to_tag_matrix(queries, len(tag_weights)),
            axis=0,
            return_inverse=True,
            return_counts=True,
        )
        self._wishers = np.split(
            np.argsort(group_ids.ravel(), kind="stable"), group_sizes.cumsum()[:-1]
        )
        self._units = to_unit_matrix(queries["vector"], summaries.centres.shape[1])
        # The trailing column of ones adds each point's bonus and tag boost to the dot product.
        self._rough = np.column_stack([self._units, np.ones(len(queries))]).astype(
            np.float32
        )
        self._best = np.full((len(queries), k), np.finfo(np.float32).min)
        self._floors = self._best[:, 0].copy()
        self._margin = 0.0
        self._kept = []

    def offer(self, points: pa.RecordBatch, passthrough_cols: Sequence[str]) -> None:
        """Update the top k from `points`, which must be sorted by ``cell``, retaining `passthrough_cols`."""
        unit_vectors = to_unit_matrix(points["vector"], self._units.shape[1])
        candidates = []
        count = 0
        for pairs in self._screen(points, unit_vectors):
            candidates.append(pairs)
            if (count := count + len(pairs[0])) > 2 * self._best.size:
                self._keep(candidates, points, unit_vectors, passthrough_cols)
                candidates, count = [], 0
        if candidates:
            self._keep(candidates, points, unit_vectors, passthrough_cols)

    def matches(self) -> list[pa.RecordBatch]:
        """Return the top matches as `SCORED_COLUMNS` plus the passthrough columns.

        Bit n of ``held`` is set if the point has the query's n-th tag.
        """
        if not self._kept:
            return []
        top_k = self._trimmed(0)
        return top_k.set_column(
            0, "query_id", pa.array(self._ids[np.asarray(top_k["row"])])
        ).to_batches(2**16)

    def _screen(
        self, points: pa.RecordBatch, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query indices, point indices, approximate scores and tag bitmasks of candidate pairs."""
        point_ids = np.asarray(points["id"])
        rounding_steps = unit_vectors.shape[1] + 4
        max_score = 1 + float(np.abs(points["bonus"]).max()) + sum(self._weights)
        self._margin = max(self._margin, rounding_steps * max_score * 2.0**-22)
        for query_idx, point_idx, boosts, tag_masks in self._visits(points):
            approx_vectors = np.column_stack([unit_vectors[point_idx], boosts]).astype(
                np.float32
            )
            for rows in (
                query_idx[chunk]
                for chunk in iter_row_chunks(len(query_idx), len(point_idx) + self._k)
            ):
                scores = self._rough[rows] @ approx_vectors.T
                if self._exclude_self:
                    scores[self._ids[rows, None] == point_ids[point_idx]] = -np.inf
                has_candidates = scores.max(axis=1) + self._margin >= self._floors[rows]
                rows = rows[has_candidates]
                scores = scores[has_candidates]
                top_k = np.partition(
                    np.hstack([self._best[rows], scores]), -self._k, axis=1
                )[:, -self._k :]
                self._best[rows], self._floors[rows] = top_k, top_k[:, 0]
                row, column = np.divmod(
                    np.flatnonzero(scores >= top_k[:, :1] - self._margin),
                    len(point_idx),
                )
                yield rows[row], point_idx[column], scores[row, column], tag_masks[
                    column
                ]

    def _visits(self, points: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of query indices, point indices, boosts and tag bitmasks.

        Each block pairs queries that have the same tags with points that may reach their score thresholds.
        """
        cells, offsets, sizes = np.unique(
            points["cell"], return_index=True, return_counts=True
        )
        summaries = self._summaries.of_cells(cells)
        for query_group, (boosts, tag_masks) in zip(self._wishers, self._gains(points)):
            for rows in (
                query_group[chunk]
                for chunk in iter_row_chunks(len(query_group), len(cells))
            ):
                bounds = summaries.bounds(self._units[rows]) + self._margin
                point_idx = np.flatnonzero(
                    boosts
                    >= (self._floors[rows, None] - bounds).min(axis=0).repeat(sizes)
                )
                max_bounds = bounds.max(axis=1)
                for tier in filter(
                    len, np.split(point_idx[np.argsort(-boosts[point_idx])], _TIERS)
                ):
                    if len(
                        query_idx := rows[
                            max_bounds + boosts[tier[0]] >= self._floors[rows]
                        ]
                    ):
                        yield query_idx, tier, boosts[tier], tag_masks[tier]

    def _gains(self, points: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query tag group, yield every point's score boost and bitmask of matching tags."""
        tags = np.asarray(points["tags"].flatten())
        bonuses = np.asarray(points["bonus"], dtype=np.float64)
        order = np.argsort(tags)
        parent_idx = np.asarray(points["tags"].value_parent_indices())[order]
        starts, ends = (
            np.searchsorted(tags[order], self._wishes, side)
            for side in ("left", "right")
        )
        for group_id in range(len(self._wishes)):
            boosts = bonuses.copy()
            tag_masks = np.zeros(len(points), np.int64)
            for tag_idx, weight in enumerate(self._weights):
                point_idx = parent_idx[
                    starts[group_id, tag_idx] : ends[group_id, tag_idx]
                ]
                boosts[point_idx] += weight
                tag_masks[point_idx] |= 1 << tag_idx
            yield boosts, tag_masks

    def _keep(
        self,
        candidates: list[tuple],
        points: pa.RecordBatch,
        unit_vectors: np.ndarray,
        passthrough_cols: Sequence[str],
    ) -> None:
        query_idx, point_idx, approx_scores, tag_masks = map(
            np.concatenate, zip(*candidates)
        )
        is_candidate = approx_scores + self._margin >= self._floors[query_idx]
        query_idx, point_idx, tag_masks = (
            query_idx[is_candidate],
            point_idx[is_candidate],
            tag_masks[is_candidate],
        )
        cosines = np.zeros(len(query_idx))
        for chunk in iter_row_chunks(len(query_idx), unit_vectors.shape[1]):
            cosines[chunk] = np.einsum(
                "ij,ij->i",
                self._units[query_idx[chunk]],
                unit_vectors[point_idx[chunk]],
            )
        scores = cosines + np.asarray(points["bonus"])[point_idx]
        for tag_idx, weight in enumerate(self._weights):
            scores += weight * (tag_masks >> tag_idx & 1)
        scored = {
            "row": query_idx,
            "neighbor_id": points["id"].take(point_idx),
            "similarity": scores.round(DECIMALS),
            "cosine": cosines,
            "held": tag_masks,
        }
        self._kept.append(
            pa.table(
                scored
                | {name: points[name].take(point_idx) for name in passthrough_cols}
            )
        )
        if sum(map(len, self._kept)) > 2 * self._best.size:
            self._kept = [self._trimmed(1.25 * self._best.size)]

    def _trimmed(self, max_unsorted_rows: float) -> pa.Table:
        """Return the buffered pairs that still meet their query's score threshold.

        If more than `max_unsorted_rows` remain, also break ties to keep only the top k per query.
        """
        candidates = pa.concat_tables(self._kept)
        thresholds = self._floors[np.asarray(candidates["row"])]
        candidates = candidates.filter(
            np.asarray(candidates["similarity"]) + self._margin >= thresholds
        )
        if len(candidates) <= max_unsorted_rows:
            return candidates
        sort_keys = (
            np.asarray(candidates[name])
            for name in ("row", "neighbor_id", "similarity")
        )
        return candidates.take(top_k_indices(*sort_keys, self._k))
