"""Dot-product kernels for sparse vector search, run on Arrow batches in executor tasks.

Each row stores its non-zero dimensions in ascending order in ``slots``, with the corresponding ``values``.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from mergewright.operators.vector_math import (
    DECIMALS,
    Batch,
    iter_row_chunks,
    highest,
    top_k_indices,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dense matrix multiplication is cheaper for slots shared by more than 1 in _PAIRS_PER_SHARING pairs.
# It is used for at most _MAX_COMMON_SLOTS slots.
_PAIRS_PER_SHARING, _MAX_COMMON_SLOTS = 600, 256
# Allows for float32 rounding error in the scores.
_SCORE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Entries:
    """L2-normalized vectors in compressed sparse row (CSR) layout, with the row offsets in `starts`."""

    starts: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: Batch) -> "Entries":
        sizes = np.asarray(pc.list_value_length(batch["slots"]))
        rows = np.repeat(np.arange(len(batch)), sizes)
        values = np.asarray(pc.list_flatten(batch["values"]), dtype=np.float64)
        normalized = values / np.sqrt(np.bincount(rows, values**2))[rows]
        return cls(
            np.append(0, sizes.cumsum()),
            rows,
            np.asarray(pc.list_flatten(batch["slots"])),
            normalized,
        )

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `rows` and the flat entry index for every entry of the selected rows."""
        return _expand_ranges(self.starts, rows)

    def tails(self, slot_counts: np.ndarray) -> np.ndarray:
        """Return the fraction of a row's squared norm from each entry onward, ordered by ascending `slot_counts`."""
        order = np.argsort(
            self.rows * (slot_counts.max() + 1) + slot_counts[self.slots], kind="stable"
        )
        # Use fixed-point integers so that the sums do not depend on which batch a row is in.
        weights = np.rint(self.values[order] ** 2 * 2**30).astype(np.int64)
        tails = np.empty(len(order))
        prefix_sums = weights.cumsum() - weights
        tails[order] = 1 - (prefix_sums - prefix_sums[self.starts[self.rows]]) / 2**30
        return tails


def to_sparse_batch(batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    """Convert a batch of ``id`` and dense ``vector`` columns to ``id``, ``slots`` and ``values``."""
    dense_values = np.asarray(pc.list_flatten(batch["vector"]))
    nonzero_indices = np.flatnonzero(dense_values != 0)
    offsets = np.searchsorted(nonzero_indices, np.arange(len(batch) + 1) * dimensions)
    slots = pa.ListArray.from_arrays(
        offsets, (nonzero_indices % dimensions).astype(np.int32)
    )
    values = pa.ListArray.from_arrays(offsets, dense_values[nonzero_indices])
    return pa.record_batch({"id": batch["id"], "slots": slots, "values": values})


def find_sparse_matches(
    queries: Batch, points: Batch, k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` points for each query by exact cosine similarity, excluding self-matches."""
    query_entries = Entries.of(queries)
    point_entries = Entries.of(points)
    query_ids = np.asarray(queries["id"])
    point_ids = np.asarray(points["id"])
    for rows, scores in _compute_approximate_scores(
        query_entries, point_entries, dimensions
    ):
        query_indices, point_indices = np.divmod(
            np.flatnonzero(_top_candidate_mask(scores, k + 1)), len(points)
        )
        query_matrix, (row_indices, entry_indices) = np.zeros(
            (len(rows), dimensions)
        ), query_entries.places(rows)
        query_matrix[row_indices, query_entries.slots[entry_indices]] = (
            query_entries.values[entry_indices]
        )
        row_indices, entry_indices = point_entries.places(point_indices)
        products = (
            query_matrix[query_indices[row_indices], point_entries.slots[entry_indices]]
            * point_entries.values[entry_indices]
        )
        matches = (
            query_ids[rows[query_indices]],
            point_ids[point_indices],
            np.bincount(row_indices, products).round(DECIMALS),
        )
        matches = [column[matches[0] != matches[1]] for column in matches]
        yield pa.record_batch(
            matches, names=["query_id", "neighbor_id", "similarity"]
        ).take(top_k_indices(*matches, k))


def _compute_approximate_scores(
    queries: Entries, points: Entries, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each chunk of `queries` and their float32 dot products with all `points`."""
    num_queries = len(queries.starts) - 1
    num_points = len(points.starts) - 1
    query_slot_counts, point_slot_counts = (
        np.bincount(side.slots, minlength=dimensions) for side in (queries, points)
    )
    common_slots = np.argsort(-query_slot_counts * point_slot_counts, kind="stable")[
        :_MAX_COMMON_SLOTS
    ]
    common_slots = common_slots[
        (query_slot_counts * point_slot_counts)[common_slots] * _PAIRS_PER_SHARING
        > num_queries * num_points
    ]
    dense_indices = np.full(dimensions, -1)
    dense_indices[common_slots] = np.arange(len(common_slots))

    is_common = dense_indices[points.slots] >= 0
    point_matrix = np.zeros((len(common_slots), num_points), np.float32)
    point_matrix[dense_indices[points.slots[is_common]], points.rows[is_common]] = (
        points.values[is_common]
    )
    rare_indices = np.flatnonzero(~is_common)
    rare_indices = rare_indices[np.argsort(points.slots[rare_indices], kind="stable")]
    posting_offsets = np.searchsorted(
        points.slots[rare_indices], np.arange(dimensions + 1)
    )
    rare_rows = points.rows[rare_indices]
    rare_values = points.values[rare_indices].astype(np.float32)

    for row_slice in iter_row_chunks(num_queries, max(num_points // 4, dimensions)):
        rows = np.arange(*row_slice.indices(num_queries))
        row_indices, entry_indices = queries.places(rows)
        slots = queries.slots[entry_indices]
        values = queries.values[entry_indices].astype(np.float32)
        query_matrix = np.zeros((len(rows), dimensions), np.float32)
        query_matrix[row_indices, slots] = values
        scores = query_matrix[:, common_slots] @ point_matrix
        for entry_slice in iter_row_chunks(
            len(slots), int(np.diff(posting_offsets).max())
        ):
            query_entry_indices, posting_indices = _expand_ranges(
                posting_offsets, slots[entry_slice]
            )
            score_indices = (row_indices[entry_slice] * num_points)[
                query_entry_indices
            ] + rare_rows[posting_indices]
            np.add.at(
                scores.reshape(-1),
                score_indices,
                values[entry_slice][query_entry_indices] * rare_values[posting_indices],
            )
        yield rows, scores


def _top_candidate_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting each row's top `k` scores plus a few extra, usually without sorting the row."""
    num_stripes = 16 * k
    if scores.shape[1] >= num_stripes:
        truncated = scores[:, : scores.shape[1] // num_stripes * num_stripes]
        stripe_maxima = truncated.reshape(len(scores), -1, num_stripes).max(axis=1)
        mask = (
            scores
            >= np.partition(stripe_maxima, -k, axis=1)[:, [-k]] - _SCORE_TOLERANCE
        )
        if np.count_nonzero(mask) <= 4 * k * len(scores):
            return mask
    return highest(scores, 2 * k)


def _expand_ranges(
    offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the range ``offsets[i]:offsets[i + 1]`` for each ``i`` in `selected`.

    Returns each element's index into `selected` and its flat index.
    """
    sizes = offsets[selected + 1] - offsets[selected]
    range_indices = np.repeat(np.arange(len(selected)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (offsets[selected] - sizes.cumsum() + sizes)[range_indices],
    )
